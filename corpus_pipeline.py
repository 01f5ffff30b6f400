"""Corpus pipeline that filters, deduplicates, decontaminates, masks and packs documents into training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages except the last
preserve the input columns and return empty output for empty input. IDs may be null or duplicated, and all other
columns are nullable.
"""

from pyspark.sql import DataFrame, SparkSession

from fillcurve.llm.decontamination import decontaminate
from fillcurve.llm.jaccard import drop_near_duplicates
from fillcurve.llm.packing import split_into_pieces, pack_pieces
from fillcurve.llm.personal_data import mask_pii
from fillcurve.llm.quality_rules import filter_by_quality
from fillcurve.llm.queries import read_table
from fillcurve.session import make_work_dir_path


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive and poorly tokenising documents, including all those with null or empty text."""
    return filter_by_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID in each near-duplicate cluster (Jaccard threshold 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, percent=80)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose benchmark overlap reaches 5%, and remove the overlapping passages from the rest."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags without dropping any rows."""
    return mask_pii(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token IDs and its position in a 2,048-token sequence."""
    return pack_pieces(split_into_pieces(docs))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_passages),
    ("pii", hide_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result as Parquet in the shared work directory."""
    work_dir = make_work_dir_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{work_dir}/{name}")
        docs = spark.read.parquet(f"{work_dir}/{name}")
    return docs
