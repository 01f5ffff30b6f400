"""Safeguards for overwriting a previous run's output without deleting unrelated data.

Spark's overwrite mode clears whatever path it is given, so a mistyped option could delete a feed or a whole directory.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from fillcurve.errors import ConfigError

# Entries that Spark leaves in an output directory after a complete or interrupted write.
_SPARK_OUTPUT_GLOBS = "part-*,_SUCCESS,_temporary"


def literal_pattern(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[][{}*?]", r"\\\g<0>", path)


def require_safe_to_overwrite(
    spark: SparkSession, *paths: str | None, partitioned_by: Sequence[str] = ()
) -> None:
    """Raise ConfigError unless each path is nonexistent, an empty directory, or a directory of only Spark output."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    for path in filter(None, paths):
        fs = hadoop_path(path).getFileSystem(spark._jsc.hadoopConfiguration())
        if not fs.exists(hadoop_path(path)):
            continue
        dir_glob = literal_pattern(path)
        is_unsafe = fs.getFileStatus(hadoop_path(path)).isFile()
        for partition_glob in [*(f",{name}=*" for name in partitioned_by), ""]:
            patterns = (
                f"{dir_glob}/*",
                f"{dir_glob}/{{{_SPARK_OUTPUT_GLOBS}{partition_glob}}}",
            )
            num_entries, num_spark_entries = (
                len(fs.globStatus(hadoop_path(pattern)) or []) for pattern in patterns
            )
            dir_glob = f"{dir_glob}/*=*"
            is_unsafe = is_unsafe or num_entries > num_spark_entries
        if is_unsafe:
            raise ConfigError(
                f"{path} holds something other than an earlier output; choose another path"
            )


def create_overwrite_writer(
    df: DataFrame, path: str, partitioned_by: Sequence[str] = ()
) -> DataFrameWriter:
    """Check that ``path`` is safe to overwrite and return a writer whose ``save()`` overwrites it with ``df``."""
    require_safe_to_overwrite(df.sparkSession, path, partitioned_by=partitioned_by)
    writer = (
        df.write.mode("overwrite")
        .option("path", path)
        .option("partitionOverwriteMode", "static")
    )
    return writer.partitionBy(*partitioned_by) if partitioned_by else writer
