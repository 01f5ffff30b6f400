"""Helpers for controlling how Spark's optimizer plans an expression."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_pushdown_barrier(expression: Column) -> Column:
    """Wrap an expensive ``withColumn`` expression so that predicate pushdown does not duplicate it in later filters."""
    return F.explode(F.array(expression))
