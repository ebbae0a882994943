"""Time-based train/test split for evaluating models on unseen offers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offermill.functions.dates import DAY, MICROS

TRAIN = "train"
TEST = "test"


def age_in_days(store: DataFrame) -> Column:
    """Return each row's age in days, relative to the latest ``stored_at`` in the store."""
    latest_micros = store.agg(F.unix_micros(F.max("stored_at"))).first()[0]
    return (F.lit(latest_micros).cast("bigint") - F.unix_micros("stored_at")) / (
        DAY * MICROS
    )


def split_by_age(age: Column, test_days: int) -> Column:
    """Label rows less than ``test_days`` old as 'test' and the rest as 'train'."""
    return F.when(age < test_days, TEST).otherwise(TRAIN)
