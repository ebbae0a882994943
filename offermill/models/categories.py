"""Predict property categories for ads with a naive Bayes text classifier trained on labelled listings."""

import warnings

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offermill.functions.json import string_at
from offermill.functions.vietnamese import word_hashes
from offermill.models.holdout import TEST, TRAIN, age_in_days, split_by_age
from offermill.operators.records import labelled_union
from offermill.registry import job
from offermill.session import materialize
from offermill.sources.inputs import Data, read_ad_store, read_table
from offermill.sources.stores import current_ads, current_listings
from offermill.sources.workspace import Workspace

NUM_TERM_FEATURES = 2**15


@job
def ad_category_classify(
    spark: SparkSession, data: Data, out: str | None = None, *, test_days: int = 60
) -> DataFrame:
    """Train a text classifier on older listings and predict the property category of every offer.

    The model is saved and reloaded before scoring. Writes a predictions table and a confusion matrix
    for the listings from the last ``test_days``.
    """
    store = read_table(spark, data, "listing_store")
    workspace = Workspace(spark, out)
    listings = current_listings(
        store, "real_estate_type", "title", "description"
    ).select(
        F.col("url").alias("offer_id"),
        split_by_age(age_in_days(store), test_days).alias("role"),
        F.col("real_estate_type").alias("actual_type"),
        word_hashes(F.col("title")).alias("title"),
        word_hashes(F.col("description")).alias("body"),
    )
    ads = current_ads(read_ad_store(spark, data)).select(
        F.col("list_id").cast("string").alias("offer_id"),
        F.lit("apply").alias("role"),
        F.lit(None).cast("string").alias("actual_type"),
        word_hashes(string_at("document", "$.ad.subject")).alias("title"),
        word_hashes(string_at("document", "$.ad.body")).alias("body"),
    )
    output_columns = ["site", "offer_id", "role", "actual_type"]
    offers = materialize(
        labelled_union("site", {"listing": listings, "ad": ads}).select(
            *output_columns, _extract_terms()
        )
    )

    train = offers.filter(F.col("role") == TRAIN)
    label_indexer = StringIndexer(inputCol="actual_type", outputCol="label").fit(train)
    if not label_indexer.labels:
        warnings.warn(
            "no listing is old enough to learn from; no category is predicted"
        )
        return offers.select(
            *output_columns, F.lit(None).cast("string").alias("predicted_type")
        )
    fitted = _build_classifier(label_indexer.labels).fit(label_indexer.transform(train))
    model = PipelineModel.load(
        workspace.snapshot("category_model").replace_with(fitted.save)
    )
    scored = workspace.snapshot("offer_categories").replace(
        model.transform(offers).select(*output_columns, "predicted_type")
    )
    confusion_groups = scored.filter(F.col("role") == TEST).groupBy(
        "actual_type", "predicted_type"
    )
    workspace.snapshot("category_model_confusion").replace(
        confusion_groups.agg(F.count("*").alias("listings"))
    )
    return scored


def _extract_terms() -> Column:
    """Combine body unigrams with title unigrams and bigrams. Bigrams capture multi-syllable Vietnamese names."""
    unigrams = F.transform("title", lambda word: F.hash(word))
    bigrams = F.transform(
        "title", lambda word, index: F.hash(word, F.get("title", index + 1))
    )
    return F.concat("body", unigrams, bigrams).alias("terms")


def _build_classifier(categories: list[str]) -> Pipeline:
    stages = [
        HashingTF(
            numFeatures=NUM_TERM_FEATURES,
            binary=True,
            inputCol="terms",
            outputCol="features",
        ),
        NaiveBayes(smoothing=0.1, rawPredictionCol="", probabilityCol=""),
        IndexToString(
            inputCol="prediction", outputCol="predicted_type", labels=categories
        ),
    ]
    return Pipeline(stages=stages)
