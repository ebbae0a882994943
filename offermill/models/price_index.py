"""A repeat-listing price index based on Bailey, Muth and Nourse's repeat-sales regression (1963)."""

from collections.abc import Callable
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offermill.functions.columns import constant_array
from offermill.functions.offers import is_positive, publication_day
from offermill.registry import job
from offermill.session import materialize, create_local_table
from offermill.sources.inputs import Data, read_table
from offermill.sources.stores import listing_versions


@job
def repeat_listing_index(
    spark: SparkSession, data: Data, *, max_local_pairs: int = 1_000_000
) -> DataFrame:
    """Fit a monthly asking-price index to reposts of the same listing, controlling for changes in the property mix.

    Reposts that more than halve or double the price are dropped as data entry errors. The earliest month is the
    base (100), and months not connected to it by reposts are omitted. Up to ``max_local_pairs`` month pairs are
    solved on the driver; larger inputs use Spark jobs and give the same result.
    """
    versions = listing_versions(
        read_table(spark, data, "listing_store"), "price"
    ).withColumn("day", publication_day())
    valid_versions = versions.filter(F.col("day").isNotNull() & is_positive("price"))
    valid_versions = valid_versions.withColumn(
        "month", F.year("day") * 12 + F.month("day") - 1
    )
    # A URL has one version per day, so window partition size is bounded by the date range.
    url_window = Window.partitionBy("url").orderBy("day")
    pairs = valid_versions.withColumns(
        {f"earlier_{name}": F.lag(name).over(url_window) for name in ("month", "price")}
    )
    earlier_price = F.col("earlier_price")
    valid_pairs = pairs.filter(
        (F.col("earlier_month") < F.col("month"))
        & F.col("price").between(earlier_price / 2, earlier_price * 2)
    )
    # Least squares needs only these aggregates: two rows per month pair, regardless of store size.
    log_change = F.log(F.col("price") / earlier_price)
    bidirectional_edges = F.array(
        _edge("month", "earlier_month", log_change),
        _edge("earlier_month", "month", -log_change),
    )
    aggregates = (F.count("*").alias("pairs"), F.sum("change").alias("change"))
    edges = materialize(
        valid_pairs.select(F.inline(bidirectional_edges))
        .groupBy("month", "other")
        .agg(*aggregates)
    )
    return create_local_table(
        spark,
        _solve_normal_equations(edges, max_local_pairs),
        "published_month date, pairs bigint, price_index double",
    )


def _edge(month_column: str, neighbour_column: str, log_change: Column) -> Column:
    return F.struct(
        F.col(month_column).alias("month"),
        F.col(neighbour_column).alias("other"),
        log_change.alias("change"),
    )


def _solve_normal_equations(edges: DataFrame, max_local_pairs: int) -> list[tuple]:
    """Solve the normal equations by preconditioned conjugate gradients on the Laplacian of the month graph.

    The solver is matrix-free. Vectors have one entry per month, so their size is bounded by the date range.
    """
    totals = (
        edges.groupBy("month")
        .agg(F.count("*"), F.sum("pairs"), F.sum("change"))
        .toArrow()
        .sort_by("month")
    )
    months, neighbour_counts, pair_counts, log_changes = (
        column.to_numpy() for column in totals.columns
    )
    if not len(months):
        return []
    adjacency_matvec = _build_adjacency_operator(
        edges, months, in_memory=neighbour_counts.sum() <= 2 * max_local_pairs
    )
    connected = months == months[0]
    while (frontier := (adjacency_matvec(connected * 1.0) > 0) & ~connected).any():
        connected |= frontier

    free_mask = connected & (months > months[0])
    log_index = np.zeros(len(months))
    residual = log_changes * free_mask
    direction = residual / pair_counts
    error = initial_error = residual @ direction
    while error > 1e-26 * initial_error:
        laplacian_product = (
            pair_counts * direction - adjacency_matvec(direction)
        ) * free_mask
        step = error / (direction @ laplacian_product)
        log_index = log_index + step * direction
        residual = residual - step * laplacian_product
        error, previous_error = residual @ (residual / pair_counts), error
        direction = residual / pair_counts + error / previous_error * direction
    index_rows = zip(
        months[connected].tolist(),
        pair_counts[connected].tolist(),
        (100 * np.exp(log_index[connected])).tolist(),
    )
    return [
        (date(month // 12, month % 12 + 1, 1), count, index)
        for month, count, index in index_rows
    ]


def _build_adjacency_operator(
    edges: DataFrame, months: np.ndarray, in_memory: bool
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that multiplies the month graph's adjacency matrix, weighted by pair count, by a vector."""

    def distributed_matvec(vector: np.ndarray) -> np.ndarray:
        neighbour_value = constant_array(
            np.bincount(months, vector).tolist(), "double"
        )[F.col("other")]
        return (
            edges.groupBy("month")
            .agg(F.sum(F.col("pairs") * neighbour_value))
            .toArrow()
            .sort_by("month")[1]
            .to_numpy()
        )

    if not in_memory:
        return distributed_matvec
    edge_table = edges.toArrow()
    row_indices, column_indices = (
        np.searchsorted(months, edge_table[endpoint].to_numpy())
        for endpoint in ("month", "other")
    )
    pair_counts = edge_table["pairs"].to_numpy()
    return lambda vector: np.bincount(row_indices, pair_counts * vector[column_indices])
