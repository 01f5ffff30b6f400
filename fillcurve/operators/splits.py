"""Train/holdout splits. Flags depend only on keys, so they are deterministic across reruns and task retries."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillcurve.schema import INTERVAL_KEY, SCENARIO_KEY
from fillcurve.session import cached

SEED = 42
HOLDOUT_SHARE = 0.25
SPLIT_STRATEGIES = ("row", "interval", "time")

_HASH_BUCKETS = 2**30


def with_row_id(features: DataFrame) -> DataFrame:
    """Add ``row_id``, a hash of the scenario key, to newly extracted features for assigning splits and folds."""
    return features.withColumn("row_id", F.xxhash64(*SCENARIO_KEY))


def is_holdout(
    features: DataFrame,
    strategy: str = "row",
    fraction: float = HOLDOUT_SHARE,
    seed: int = SEED,
) -> Column:
    """Return true for a random fraction of rows or whole intervals, or for the latest fraction of distinct times.

    An interval's rows differ only in order size, so a 'row' split leaks data and inflates scores of models that memorise.
    """
    if strategy == "time":
        return _is_among_latest(
            features,
            F.col("time_interval"),
            "timestamp_ntz",
            lambda n: math.ceil(fraction * n),
        )
    hash_keys = {"row": ("row_id",), "interval": INTERVAL_KEY}[strategy]
    return (
        F.pmod(F.xxhash64(F.lit(seed), *hash_keys), F.lit(_HASH_BUCKETS))
        < fraction * _HASH_BUCKETS
    )


def split_holdout(
    features: DataFrame,
    strategy: str = "row",
    fraction: float = HOLDOUT_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Add the ``is_holdout`` flag."""
    return features.withColumn(
        "is_holdout", is_holdout(features, strategy, fraction, seed)
    )


def is_in_latest_dates(features: DataFrame, fraction: float = HOLDOUT_SHARE) -> Column:
    """Return true for rows in the latest ``fraction`` of distinct dates, rounded down to a whole number of dates."""
    return _is_among_latest(
        features, F.to_date("time_interval"), "date", lambda n: math.floor(fraction * n)
    )


def _is_among_latest(
    df: DataFrame,
    time_column: Column,
    data_type: str,
    get_holdout_count: Callable[[int], int],
) -> Column:
    # The number of distinct times is bounded by the date range, regardless of the number of securities or rows.
    with cached(df.select(time_column.alias("time")).distinct()) as distinct_times:
        holdout_count = get_holdout_count(distinct_times.count())
        if holdout_count == 0:
            return F.lit(False)
        cutoff = (
            distinct_times.orderBy(F.desc("time"))
            .limit(holdout_count)
            .selectExpr("string(min(time))")
            .first()[0]
        )
    return time_column >= F.lit(cutoff).cast(data_type)
