"""Join a large, possibly skewed fact table to a lookup table with few rows per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillcurve.schema import quoted
from fillcurve.session import materialize

BROADCAST_THRESHOLD_BYTES = 32 * 2**20
ROWS_PER_TASK = 2_000_000
MAX_SALTED_KEYS = 10_000
FILTER_WORDS = 2**20


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[str],
    how: str = "inner",
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Run an inner or left join, broadcasting ``lookup`` if it fits ``broadcast_bytes`` and salting hot keys if not.

    ``salt_columns`` names columns of ``facts`` that vary within a join key, such as a row id.
    """
    lookup = materialize(lookup)
    if _estimate_size_bytes(lookup) <= broadcast_bytes:
        return facts.join(F.broadcast(lookup), list(keys), how)
    return salted_join(facts, lookup, keys, salt_columns, how)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and add a broadcast hint if its measured size is within the threshold."""
    df = materialize(df)
    return (
        F.broadcast(df) if _estimate_size_bytes(df) <= BROADCAST_THRESHOLD_BYTES else df
    )


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[str],
    how: str = "inner",
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Run a shuffle join that salts the hot keys of ``facts`` into buckets of about ``rows_per_task`` rows.

    Only lookup rows for hot keys are replicated, once per bucket. The result is identical to an unsalted join.
    """
    hot_keys = _find_hot_keys(facts, keys, rows_per_task)
    salted_facts = _with_salt(
        facts, hot_keys, keys, F.pmod(F.xxhash64(*salt_columns), "_pieces")
    )
    replicated_lookup = _with_salt(
        lookup, hot_keys, keys, F.expr("explode(sequence(0L, _pieces - 1))")
    )
    return salted_facts.join(replicated_lookup, [*keys, "salt"], how).drop("salt")


def _find_hot_keys(
    df: DataFrame, keys: Sequence[str], rows_per_bucket: int
) -> DataFrame:
    return materialize(
        df.groupBy(*keys)
        .agg(F.ceil(F.count("*") / rows_per_bucket).alias("_pieces"))
        .filter("_pieces > 1")
        .orderBy(F.desc("_pieces"))
        .limit(MAX_SALTED_KEYS)
        .select(F.struct(*keys).alias("_key"), "_pieces")
    )


def _with_salt(
    df: DataFrame, hot_keys: DataFrame, keys: Sequence[str], salt: Column
) -> DataFrame:
    # Struct equality is null-safe, so skewed null keys are salted like any other hot key.
    with_bucket_counts = df.join(
        F.broadcast(hot_keys), F.struct(*keys) == F.col("_key"), "left"
    ).fillna(1, "_pieces")
    return with_bucket_counts.withColumn("salt", salt).drop("_key", "_pieces")


def split_large_groups(
    df: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[str],
    rows_per_bucket: int,
) -> DataFrame:
    """Hash each key's rows into buckets of about ``rows_per_bucket``, adding ``pieces`` (count) and ``piece`` (id)."""
    bucket_counts = df.groupBy(*keys).agg(
        F.ceil(F.count("*") / rows_per_bucket).alias("pieces")
    )
    return join_lookup(df, bucket_counts, keys, salt_columns).withColumn(
        "piece", F.pmod(F.xxhash64(*salt_columns), "pieces")
    )


def merge_copies(df: DataFrame, key: str, count: str) -> DataFrame:
    """Deduplicate by ``key``, storing each key's row count in the column named by ``count``.

    Rows that share a key must be exact duplicates. The result is partitioned by key.
    """
    first_values = [F.first(quoted(name)).alias(name) for name in df.drop(key).columns]
    return df.groupBy(key).agg(F.count("*").alias(count), *first_values)


def merge_rare_copies(
    df: DataFrame, key: str, count: str, filter_words: int = FILTER_WORDS
) -> DataFrame:
    """Return the same rows as ``merge_copies``, optimized for wide tables with few duplicate keys.

    Duplicate keys are found from the key column alone and added to a Bloom filter of at most ``filter_words`` words.
    Only matching rows are shuffled in full. False positives enlarge the shuffle but do not affect the result.
    """
    word_index = F.pmod(F.xxhash64(key), F.lit(filter_words))
    bit_mask = F.expr(
        " | ".join(f"shiftleft(1L, hash({key}, {seed}) & 63)" for seed in (1, 2))
    )
    duplicate_keys = (
        df.groupBy(key).agg(F.count("*").alias(count)).filter(F.col(count) > 1)
    )
    bloom_filter = materialize(
        duplicate_keys.groupBy(word_index.alias("_word")).agg(
            F.bit_or(bit_mask).alias("_marks")
        )
    )
    joined = df.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    maybe_duplicate = F.col("_marks").bitwiseAND(bit_mask).eqNullSafe(bit_mask)
    unique_rows = joined.filter(~maybe_duplicate).select(
        key, F.lit(1), *map(quoted, df.drop(key).columns)
    )
    return merge_copies(
        joined.filter(maybe_duplicate).drop("_word", "_marks"), key, count
    ).union(unique_rows)


def _estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of ``df``: 8 bytes per field, plus the string length of variable-length fields."""
    length_exprs = [
        f"coalesce(octet_length(string({quoted(name)})), 0)"
        for name, data_type in df.dtypes
        if data_type.startswith(("string", "binary", "array", "map", "struct"))
    ]
    row_bytes = " + ".join([f"{8 * (len(df.columns) + 2)}L", *length_exprs])
    return df.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()[0]
