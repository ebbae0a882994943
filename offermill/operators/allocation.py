"""Allocates a visit budget across any number of sources to minimise the delay in discovering new content."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offermill.operators.ordered import with_window_columns, running_sum


def allocate_visits(
    sources: DataFrame, rate: Column, cost: Column, extra_budget: float
) -> Column:
    """Return the visits per source, at least 1 each, that minimise the sum of ``rate`` / visits.

    cost: the positive cost of one visit to a source.
    extra_budget: the budget left after one visit to each source. It is fully spent unless all rates are 0.

    At the optimum, visits = max(1, scale * sqrt(rate / cost)), with one scale factor shared by all sources.
    Assuming that only sources above a given rate / cost threshold get extra visits, the budget determines the scale.
    A wrong threshold overestimates it, so the true scale is the minimum over all thresholds. This needs only two
    running sums and no iterative search. ``sources`` should be materialized.
    """
    if extra_budget < 0:
        raise ValueError(
            f"the budget lacks {-extra_budget:g} for one visit to every source"
        )
    by_ratio = sources.filter(rate > 0).groupBy((-rate / cost).alias("order"))
    ratio_costs = by_ratio.agg(F.sum(cost).alias("cost"), F.lit(0).alias("all"))
    sums = {
        "freed": running_sum(F.col("cost")),
        "weight": running_sum(F.col("cost") * F.sqrt(-F.col("order"))),
    }
    scale_df = with_window_columns(ratio_costs, ["all"], ["order"], sums).select(
        F.min((extra_budget + F.col("freed")) / F.col("weight"))
    )
    return F.greatest(F.lit(1.0), (scale_df.first()[0] or 0.0) * F.sqrt(rate / cost))
