"""Synthetic test corpora and reference tokenization helpers for validating the operators."""

import random
import re
import string

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from fillcurve.session import create_small_df

# Synthetic edge cases: empty texts, unusual whitespace and non-Latin scripts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "ÉCOLE École école",
    "no\u00a0break\u2003here\x1f and\x85there",
    "nul\0byte \0",
    "日本語のテキスト 😀 😀",
    "a" * 5_000,
    "trailing space \n\n",
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "doc_key row edits edited dropped listed_key kept score spans node size number host key payload".split()

_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lower(text):
    return (text or "").translate(_ASCII_LOWERCASE_MAP)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(rng: random.Random, count, vocabulary=5_000):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def with_conflicting_columns(df):
    return df.withColumns(
        dict.fromkeys([*CONFLICTING_COLUMNS, "odd.name"], F.lit("extra"))
    )


def make_documents_df(spark, texts, ids=None):
    """Create a documents DataFrame with three partitions and extra columns that have conflicting names."""
    rows = [
        (doc_id, text, text and len(text) or 0)
        for doc_id, text in zip(ids or range(len(texts)), texts)
    ]
    return with_conflicting_columns(
        create_small_df(spark, rows, "doc_id long, text string, n_chars long")
    ).repartition(3)


def read_table_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def collect_by_id(df, key="doc_id"):
    rows = df.toArrow().to_pylist()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}
