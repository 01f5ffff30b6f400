"""Queries that run each corpus operator on the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fillcurve.llm.cotraining import classify, fit_classifier
from fillcurve.llm.decontamination import find_contamination
from fillcurve.llm.jaccard import find_jaccard_components
from fillcurve.llm.language_model import fit_language_model, score_documents
from fillcurve.llm.packing import split_into_pieces, pack_pieces
from fillcurve.llm.personal_data import detect_pii
from fillcurve.llm.quality_rules import evaluate_quality
from fillcurve.llm.recognizers import RECOGNIZERS
from fillcurve.llm.token_counts import count_tokens, read_pieces
from fillcurve.llm.url_filters import ALLOW, BLOCK, apply_url_rules
from fillcurve.llm.warc import list_captures, read_index, read_records, write_archive
from fillcurve.session import make_work_dir_path, ensure_min_partitions
from fillcurve.sources.tables import table_path

URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``pages`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, co-training on labeled and unlabeled documents."""
    docs = _read_documents(spark, data_dir)
    scores = classify(docs, fit_classifier(docs, read_table(spark, data_dir, "labels")))
    return scores.withColumn("kept", F.col("score") >= 0.5)


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words and greedily matched word pieces in each document."""
    return count_tokens(_read_documents(spark, data_dir), read_pieces())


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and edge count (Jaccard similarity >= 0.85 on 4-word shingles)."""
    docs = _read_documents(spark, data_dir)
    return find_jaccard_components(
        docs, shingle_words=4, percent=85, count_links=True
    ).drop("doc_key")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's length, repetition and tokenizer fertility metrics, and whether it passes the filters."""
    return evaluate_quality(_read_documents(spark, data_dir)).drop("doc_key")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and token ID checksum."""
    pieces = split_into_pieces(_read_documents(spark, data_dir))
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark contamination: overlap size, a digest of the matched items, and spans."""
    return find_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(cardinality(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
        "spans",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the kinds that are always reported."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    certain_kinds = [
        recognizer.kind for recognizer in RECOGNIZERS if recognizer.certain
    ]
    return detect_pii(_read_documents(spark, data_dir)).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in certain_kinds
        ],
        F.sha2(format_spans(filter_spans(*certain_kinds)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive in the shared work directory, then read back and list the records."""
    archive_dir = make_work_dir_path(spark, "archive")
    write_archive(read_table(spark, data_dir, "pages"), archive_dir)
    return list_captures(read_records(read_index(spark, archive_dir), archive_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under a hidden Markov model trained with 20% of documents held out."""
    docs = _read_documents(spark, data_dir)
    held_out = F.expr("crc32(string(doc_id)) % 5 <=> 1")
    model = fit_language_model(docs.filter(~held_out))
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the longest matching rule in ``URL_RULES`` to each page's URL, without reducing it to a bare host."""
    values_sql = ", ".join(str(rule) for rule in URL_RULES)
    rules = spark.sql(
        f"SELECT * FROM VALUES {values_sql} AS rules(host, path, verdict)"
    )
    return apply_url_rules(
        read_table(spark, data_dir, "pages"), rules, bare_hosts=False
    )
