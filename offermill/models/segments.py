"""Market segmentation using k-means on standardised log area and log unit price.

Mistyped prices are outliers that trap k-means in poor local optima, so many initialisations are needed. These
run on a grid summary of bounded size; only the best result is refined on the full dataset.
"""

import warnings

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offermill.functions.offers import is_priced
from offermill.registry import job
from offermill.session import materialize, create_local_table
from offermill.sources.inputs import Data, read_table
from offermill.sources.stores import current_listings
from offermill.sources.workspace import Workspace

MODEL_SCHEMA = "segment int, x double, y double, x_mean double, x_scale double, y_mean double, y_scale double"

# Grid cells are 0.1 standard deviations wide at the mean and widen outwards. Even 10^12 listings,
# which must lie within 10^6 standard deviations, occupy fewer than 300 x 300 cells.
CELLS_PER_STDDEV = 10
NUM_INITS = 20
MAX_ITERATIONS_PER_INIT = 100

# The centres have converged when a pass reassigns at most this fraction of the listings.
CONVERGENCE_TOLERANCE = 0.005


@job
def market_segments(
    spark: SparkSession,
    data: Data,
    out: str | None = None,
    *,
    segments: int = 6,
    max_passes: int = 100,
) -> DataFrame:
    """Cluster priced listings into segments by area (x) and unit price (y).

    Writes the cluster centres and scaling parameters to a table that ``assign_segments`` uses for new listings.
    The table also records whether the centres ``converged`` within ``max_passes`` over the listings.
    """
    listings = current_listings(
        read_table(spark, data, "listing_store"), "price", "area"
    )
    priced = materialize(listings.filter(is_priced()).select("url", "price", "area"))
    scaler_params = _fit_scaler(priced)
    points = _standardise(priced, *scaler_params)
    centres, converged = _refine_centres(
        points, _initialise_centres(points, segments), segments, max_passes
    )
    if not converged:
        warnings.warn(f"the segments have not converged after {max_passes} passes")
    rows = [
        (segment_id, float(x), float(y), *scaler_params)
        for segment_id, (x, y) in enumerate(centres)
    ]
    fitted = create_local_table(spark, rows, MODEL_SCHEMA).withColumn(
        "converged", F.lit(converged)
    )
    model = Workspace(spark, out).snapshot("segment_model").replace(fitted)
    return assign_segments(priced, model).select("url", "x", "y", "segment")


def assign_segments(listings: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``x``, ``y`` and the nearest ``segment`` from a saved model to listings with a price and an area."""
    centres = sorted(model.collect())
    scaler_params = centres[0][3:7] if centres else (0.0, 0.0, 0.0, 0.0)
    nearest = _nearest_centre(
        [(centre.x, centre.y) for centre in centres] or [(0.0, 0.0)]
    )
    return _standardise(listings, *scaler_params).withColumn(
        "segment", nearest["segment"]
    )


def _log_features() -> tuple[Column, Column]:
    return F.log("area"), F.log(F.lit(1000.0)) + F.log("price") - F.log("area")


def _fit_scaler(priced: DataFrame) -> tuple[float, ...]:
    """Return the mean and standard deviation of both log features, treating floating-point noise as zero."""
    stats = priced.agg(
        *(
            agg_func(feature)
            for feature in _log_features()
            for agg_func in (F.avg, F.stddev_pop)
        )
    ).first()
    return tuple(value if value and abs(value) > 1e-12 else 0.0 for value in stats)


def _standardise(
    listings: DataFrame, x_mean: float, x_scale: float, y_mean: float, y_scale: float
) -> DataFrame:
    log_area, log_unit_price = _log_features()
    return listings.withColumns(
        {
            "x": (log_area - x_mean) / x_scale if x_scale else F.lit(0.0),
            "y": (log_unit_price - y_mean) / y_scale if y_scale else F.lit(0.0),
        }
    )


def _nearest_centre(centres: list) -> Column:
    """Return a struct with the squared ``distance`` to the nearest centre and that centre's ``segment``."""
    candidates = (
        F.struct(
            ((F.col("x") - x) ** 2 + (F.col("y") - y) ** 2).alias("distance"),
            F.lit(segment_id).alias("segment"),
        )
        for segment_id, (x, y) in enumerate(centres)
    )
    return F.array_min(F.array(*candidates))


def _initialise_centres(points: DataFrame, segments: int) -> list:
    cell_keys = (F.floor(F.asinh(axis) * CELLS_PER_STDDEV) for axis in "xy")
    grid = points.groupBy(*cell_keys).agg(
        F.avg("x").alias("x"), F.avg("y").alias("y"), F.count("*").alias("weight")
    )
    cells = np.array(sorted(grid.select("x", "y", "weight").collect()))
    if len(cells) <= segments:
        return [(x, y) for x, y, _ in cells.tolist()]
    rng = np.random.default_rng(0)
    return min(
        _weighted_kmeans(cells[:, :2], cells[:, 2], segments, rng)
        for _ in range(NUM_INITS)
    )[1]


def _weighted_kmeans(
    cells: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, list]:
    """Run weighted k-means on the grid from one k-means++ initialisation and return the cost and centres."""

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return ((cells[:, None] - centres) ** 2).sum(axis=2)

    centres, sampling_weights = np.empty((0, 2)), weights
    for _ in range(k):
        centres = np.vstack(
            [centres, rng.choice(cells, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * squared_distances(centres).min(axis=1)
    labels = None
    for _ in range(MAX_ITERATIONS_PER_INIT):
        previous_labels = labels
        labels = squared_distances(centres).argmin(axis=1)
        if np.array_equal(previous_labels, labels):
            break
        for segment_id in np.unique(labels):
            centres[segment_id] = np.average(
                cells[labels == segment_id],
                axis=0,
                weights=weights[labels == segment_id],
            )
    return float(weights @ squared_distances(centres).min(axis=1)), sorted(
        centres.tolist()
    )


def _refine_centres(
    points: DataFrame, centres: list, segments: int, max_passes: int
) -> tuple[list, bool]:
    """Run Lloyd's algorithm until few listings are reassigned. Return the centres and whether they converged.

    A missing or empty segment is reinitialised at the listing farthest from its assigned centre.
    """
    for _ in range(max_passes if centres else 0):
        nearest = _nearest_centre(centres)
        farthest = F.max(F.struct(nearest["distance"], "x", "y"))
        cluster_stats = sorted(
            points.groupBy(nearest["segment"])
            .agg(F.avg("x"), F.avg("y"), farthest)
            .collect()
        )
        means = [(x, y) for _, x, y, _ in cluster_stats]
        distance, *outlier = max(stats[3] for stats in cluster_stats)
        if len(means) < segments and distance > 1e-20:
            centres = [*means, outlier]
            continue
        reassigned = (nearest["segment"] != _nearest_centre(means)["segment"]).cast(
            "int"
        )
        if points.agg(F.avg(reassigned)).first()[0] <= CONVERGENCE_TOLERANCE:
            return centres, True
        centres = means
    return centres, not centres
