"""Estimate asking prices with a robust ridge regression of log unit price on location, category, size and time."""

import warnings

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offermill.functions.offers import is_positive, is_priced, places, unit_price
from offermill.models.holdout import TEST, TRAIN, age_in_days, split_by_age
from offermill.operators.skew import lookup_small
from offermill.registry import job
from offermill.session import materialize, create_local_table
from offermill.sources.inputs import Data, read_table
from offermill.sources.stores import current_listings
from offermill.sources.workspace import Workspace

# Feature hashing needs no vocabulary, so unseen and missing locations fall back to their parent regions.
NUM_HASHED_FEATURES = 2**16

# Regularization strength: a location or project with about this many listings has its effect shrunk by half.
PRIOR_LISTINGS = 2.0

# Huber loss threshold: listings with a larger absolute residual in log unit price are weighted inversely to it.
# This limits the influence of data entry errors, while uniformly cheap or expensive markets are fitted normally.
HUBER_DELTA = 0.3
IRLS_ITERATIONS = 2

FIT_REPORT_SCHEMA = (
    "train_rows bigint, used_prior boolean, iterations int, converged boolean"
)


@job
def price_estimate(
    spark: SparkSession,
    data: Data,
    out: str | None = None,
    *,
    test_days: int = 60,
    max_iterations: int = 200,
    prior_unit_price: float = 0.05,
) -> DataFrame:
    """Train on all older priced listings and estimate the asking price of every listing with an area.

    The model is saved and reloaded before scoring. Writes the estimates and the median relative error on
    listings from the last ``test_days``, alongside that of a baseline using each category's median unit price.
    With no training data, falls back to ``prior_unit_price``, in billions per m². The ``price_model_fit`` table
    records whether the fallback was used and whether the fit converged within ``max_iterations``.
    """
    store = read_table(spark, data, "listing_store")
    workspace = Workspace(spark, out)
    input_columns = (
        "real_estate_type",
        "detail_location",
        "project",
        "price",
        "area",
        "no_bedroom",
    )
    age = age_in_days(store)
    features = _feature_columns(age)
    role = F.when(is_priced(), split_by_age(age, test_days)).otherwise("unpriced")
    listings = current_listings(store, *input_columns).filter(is_positive("area"))
    listings = materialize(
        listings.withColumns({**features, "role": role}).drop("detail_location")
    )

    fitted, report = _fit(
        listings.filter(F.col("role") == TRAIN),
        list(features),
        max_iterations,
        prior_unit_price,
    )
    workspace.snapshot("price_model_fit").replace(
        create_local_table(spark, [report], FIT_REPORT_SCHEMA)
    )
    model = PipelineModel.load(
        workspace.snapshot("price_model").replace_with(fitted.save)
    )
    log_price = F.col("prediction") + F.log("area")
    # Clamp the log price to prevent underflow or overflow in exp.
    estimate = F.exp(F.least(F.greatest(log_price, F.lit(-700.0)), F.lit(700.0)))
    scored = model.transform(listings).select(
        "url", "role", "category", "price", "area", estimate.alias("estimate")
    )
    scored = workspace.snapshot("price_estimates").replace(scored)
    workspace.snapshot("price_model_errors").replace(_evaluate(scored))
    return scored.select("url", "role", "price", "estimate")


def _feature_columns(age: Column) -> dict[str, Column]:
    location = places()
    return {
        "category": F.col("real_estate_type"),
        "province": location["province"],
        "district": F.concat_ws(",", location["district"], location["province"]),
        "ward": F.concat(
            location["ward"],
            F.lit(","),
            location["district"],
            F.lit(","),
            location["province"],
        ),
        "project": F.col("project"),
        "bedrooms": F.col("no_bedroom").cast("string"),
        "size_class": F.round(F.log2("area")).cast("string"),
        "years_ago": age / 365,
    }


def _fit(
    train: DataFrame, features: list[str], max_iterations: int, prior: float
) -> tuple[PipelineModel, tuple]:
    """Fit by iteratively reweighted least squares and return the model and a ``FIT_REPORT_SCHEMA`` row."""
    labelled = train.select(*features, (F.log("price") - F.log("area")).alias("label"))
    if not (train_count := labelled.count()):
        warnings.warn(
            f"no priced listing is old enough to learn from; assuming {prior} per m²"
        )
        labelled = labelled.agg(
            *(F.first(name).alias(name) for name in features),
            F.log(F.lit(prior)).alias("label"),
        )
    hasher = FeatureHasher(
        numFeatures=NUM_HASHED_FEATURES, inputCols=features, outputCol="features"
    )
    ridge = LinearRegression(
        regParam=PRIOR_LISTINGS / max(train_count, 1),
        standardization=False,
        weightCol="weight",
    )
    pipeline = Pipeline(stages=[hasher, ridge.setMaxIter(max_iterations).setTol(1e-3)])
    fitted = pipeline.fit(labelled.withColumn("weight", F.lit(1.0)))
    huber_weight = HUBER_DELTA / F.greatest(
        F.abs(F.col("label") - F.col("prediction")), F.lit(HUBER_DELTA)
    )
    for _ in range(IRLS_ITERATIONS):
        fitted = pipeline.fit(
            fitted.transform(labelled).select(
                *labelled.columns, huber_weight.alias("weight")
            )
        )
    iterations = fitted.stages[-1].summary.totalIterations
    if iterations >= max_iterations:
        warnings.warn(
            f"the price model has not converged after {max_iterations} iterations"
        )
    return fitted, (
        train_count,
        not train_count,
        iterations,
        iterations < max_iterations,
    )


def _evaluate(scored: DataFrame) -> DataFrame:
    train = scored.filter(F.col("role") == TRAIN)
    median_unit_price = F.percentile_approx(unit_price(), 0.5)
    category_medians = train.groupBy("category").agg(
        median_unit_price.alias("median_unit")
    )
    test = lookup_small(
        scored.filter(F.col("role") == TEST), category_medians, ["category"], "left"
    )
    baseline = (
        F.col("area")
        * F.coalesce("median_unit", train.agg(median_unit_price).scalar())
        / 1000
    )

    def median_relative_error(estimate_column: str) -> Column:
        return F.percentile_approx(
            F.abs(F.col(estimate_column) / F.col("price") - 1), 0.5
        )

    return test.withColumn("baseline", baseline).agg(
        F.count("*").alias("test_rows"),
        median_relative_error("estimate").alias("model_error"),
        median_relative_error("baseline").alias("baseline_error"),
    )
