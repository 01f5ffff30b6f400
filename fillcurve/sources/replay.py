"""Helpers for replaying an archived table, unchanged, the way live data arrives: as files, batches or a stream.

This lets historical backfills run through the same jobs as incremental updates.
"""

import dataclasses
import itertools
import math

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from fillcurve.config import DEFAULT_CONFIG, Config
from fillcurve.schema import quoted
from fillcurve.session import ensure_min_partitions
from fillcurve.sources.files import write_table
from fillcurve.sources.results import write_features

NUM_BATCHES = 3


def replay_as_csv(df: DataFrame, path: str, config: Config = DEFAULT_CONFIG) -> Config:
    """Write a feed or feature table as CSV files and return a copy of ``config`` suitable for reading them.

    Feature files start with an unnamed time column. Multiline mode makes files unsplittable, so it is enabled only if
    a string value contains a line break.
    """
    string_columns = [
        quoted(name) for name, data_type in df.dtypes if data_type == "string"
    ]
    observation = Observation()
    observed_df = ensure_min_partitions(df).observe(
        observation,
        F.count_if(F.concat_ws("", *string_columns).rlike(r"[\r\n]")).alias("rows"),
    )
    if "time_interval" in df.columns:
        write_features(observed_df, path, time_header="")
    else:
        write_table(observed_df, path, "csv")
    return dataclasses.replace(config, multiline_csv=observation.get["rows"] > 0)


def compute_batch_boundaries(
    df: DataFrame, arrival: Column, num_batches: int = NUM_BATCHES
) -> list[float]:
    """Return approximate quantiles of the numeric ``arrival`` column that split ``df`` into similarly sized batches."""
    probabilities = [i / num_batches for i in range(1, num_batches)]
    return df.select(arrival.alias("arrival")).approxQuantile(
        "arrival", probabilities, 0.01
    ) or [0.0] * len(probabilities)


def split_into_batches(
    df: DataFrame, arrival: Column, boundaries: list[float] | None = None
) -> list[DataFrame]:
    """Split ``df`` into consecutive batches by the non-null ``arrival`` column. Each row is in exactly one batch."""
    edges = [
        -math.inf,
        *(compute_batch_boundaries(df, arrival) if boundaries is None else boundaries),
        math.inf,
    ]
    return [
        df.filter((arrival > lower) & (arrival <= upper))
        for lower, upper in itertools.pairwise(edges)
    ]


def replay_as_stream(df: DataFrame, arrival: Column, landing_dir: str) -> DataFrame:
    """Append ``df`` to ``landing_dir`` batch by batch, then stream it back in as many micro-batches."""
    spark = df.sparkSession
    for batch_df in split_into_batches(df, arrival):
        batch_df.write.mode("append").parquet(landing_dir)
    num_files = len(spark.read.schema(df.schema).parquet(landing_dir).inputFiles())
    # Round up to avoid an extra micro-batch of leftover files, unless that would yield fewer than NUM_BATCHES.
    files_per_batch = max(
        min(math.ceil(num_files / NUM_BATCHES), (num_files - 1) // (NUM_BATCHES - 1)), 1
    )
    return (
        spark.readStream.schema(df.schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )
