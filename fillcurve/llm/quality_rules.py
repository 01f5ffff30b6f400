"""Document quality filters based on length, repetition and tokenizer fertility.

A tokenizer trained on natural text produces unusually many tokens, or unusually repetitive ones, for other input.
Typical values vary by language and script, so thresholds are estimated from the corpus itself. Fixed thresholds are
the fallback for groups with too few texts.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fillcurve.llm.corpus import (
    CHUNK_BYTES,
    drop_documents,
    map_chunks,
    column_or_null,
    broadcast_with_code,
    select_texts,
)
from fillcurve.llm.text_measures import (
    ENTROPY_WINDOW_TOKENS,
    TEXT_METRICS_SCHEMA,
    NO_SCRIPT,
    OTHER_SCRIPT,
    TextProfiler,
)
from fillcurve.llm.vocabularies import (
    BYTE_LEVEL_FILE,
    SENTENCE_PIECE_FILE,
    load_vocabulary,
)
from fillcurve.operators.lookups import join_lookup
from fillcurve.session import materialize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

_FERTILITY_METRICS = ("chars_per_token", "fallback_share", "token_entropy")
_IQR_PER_STDDEV = 1.349
_MODE_RANGE_FACTOR = 1.5


class FixedThresholds(NamedTuple):
    """Thresholds for characters per token and byte fallback share. ``min_chars`` is per non-fallback token."""

    min_chars: float
    max_chars: float
    max_fallback: float


@dataclass(frozen=True)
class FertilityRules:
    """Settings for tokenizer fertility outlier detection.

    A metric may differ from its median by ``deviations`` robust standard deviations or by its margin, whichever is
    larger. ``chars_margin`` is a fraction of the median. Fallback share has only an upper bound and entropy only a
    lower bound. A language needs ``min_documents`` distinct texts in a script to get its own thresholds; otherwise it
    falls back to the script's thresholds, then to the fixed ones. ``min_entropy`` always applies.

    The fixed thresholds suit the default vocabularies, which have subwords for Latin, tokenize most other listed
    scripts per character, and may fall back entirely to bytes for valid text in an unlisted script.
    """

    vocabularies: Sequence[str] = (SENTENCE_PIECE_FILE, BYTE_LEVEL_FILE)
    folder: str | None = None
    deviations: float = 4.0
    chars_margin: float = 0.15
    fallback_margin: float = 0.05
    entropy_margin: float = 0.03
    min_entropy: float = 0.5
    min_documents: int = 30
    latin_bands: FixedThresholds = FixedThresholds(1.3, 8.0, 0.25)
    listed_script_bands: FixedThresholds = FixedThresholds(0.5, 8.0, 0.75)
    unlisted_script_bands: FixedThresholds = FixedThresholds(0.5, 8.0, 1.0)


def evaluate_quality(
    docs: DataFrame, rules: FertilityRules = FertilityRules()
) -> DataFrame:
    """Return quality metrics, ``base_failed``, ``kept`` and rejection ``reasons`` for each row, including duplicates.

    Words are split on ASCII whitespace. A text fails the base rules if it has fewer than 20 words (including null and
    empty texts) or if over 30% of its words are in repeated 8-grams. Any other text is kept unless a metric is out of
    range for all vocabularies. Ranges widen for short texts, which are noisier. ``lang`` may be null or missing.

    A text whose words mostly contain no letters must meet the thresholds of its language's dominant script (falling
    back to the corpus's dominant script) as well as the fixed Latin thresholds.
    """
    vocabularies = {
        file: load_vocabulary(file, rules.folder) for file in rules.vocabularies
    }
    profiler = broadcast_with_code(docs.sparkSession, TextProfiler(vocabularies))
    texts = select_texts(docs, column_or_null(docs, "lang"))
    # Tokens use several times the memory of the raw text, so use smaller chunks than the default.
    keep_cols = ["doc_key", "lang"]
    chunk_bytes = CHUNK_BYTES // 2
    metrics = map_chunks(
        texts,
        lambda chunk: profiler.value.measure(chunk),
        TEXT_METRICS_SCHEMA,
        keep_cols,
        chunk_bytes=chunk_bytes,
    )
    base_failed = F.expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    plausible = (
        F.size(
            _failed_metrics(
                lambda fertility, metric: _is_outside_fixed_thresholds(
                    fertility, metric, rules
                )
            )
        )
        == 0
    )
    metrics = materialize(
        metrics.withColumns({"base_failed": base_failed, "plausible": plausible})
    )
    baselines = materialize(compute_fertility_baselines(metrics, rules.min_documents))
    script_baselines = baselines.filter("lang IS NULL").selectExpr(
        "script", "norms AS script_norms"
    )
    with_baselines = join_lookup(
        metrics, baselines, ["script", "lang"], ["doc_key"], "left"
    )
    with_baselines = join_lookup(
        with_baselines, script_baselines, ["script"], ["doc_key"], "left"
    )
    reasons = _rejection_reasons(F.coalesce("norms", "script_norms"), rules)
    return with_baselines.withColumn("reasons", reasons).selectExpr(
        *(
            "doc_key.doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
        ),
        "NOT base_failed AND cardinality(reasons) = 0 AS kept",
        *("reasons", "script", "fertility", "doc_key"),
    )


def filter_by_quality(
    docs: DataFrame, rules: FertilityRules = FertilityRules()
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, preserving all columns."""
    return drop_documents(docs, evaluate_quality(docs, rules).filter("NOT kept"))


def compute_fertility_baselines(metrics: DataFrame, min_documents: int) -> DataFrame:
    """Compute the median and robust standard deviation of each vocabulary's metrics by script and language.

    A null language is the rollup across all languages. Statistics come from histograms of the texts that pass the base
    rules. Each group of exact and near-duplicates counts once and only the dominant mode is used, so neither a heavily
    duplicated text nor a large minority of low-quality texts widens the accepted range. If enough texts are
    ``plausible`` (within the fixed thresholds), only those are used. Texts without letters are always excluded and
    inherit the baselines of the script with the most texts.
    """
    duplicate_groups = metrics.filter(
        f"NOT base_failed AND script != '{NO_SCRIPT}'"
    ).groupBy("script", "lang", "family")
    deduplicated = duplicate_groups.agg(
        *(
            F.min_by(name, "doc_key.text_hash").alias(name)
            for name in ("fertility", "plausible")
        )
    )
    stack_args = ", ".join(
        f"'{metric}', round({metric}, 3)" for metric in _FERTILITY_METRICS
    )
    group_cols = ["script", "lang", "vocabulary", "measure"]
    has_enough_plausible = (
        F.sum("plausible").over(Window.partitionBy(*group_cols)) >= min_documents
    )
    histograms = (
        deduplicated.withColumn(
            "lang", F.expr("explode(array_distinct(array(lang, NULL)))")
        )
        .select("script", "lang", "plausible", F.inline("fertility"))
        .selectExpr(
            "*", f"stack({len(_FERTILITY_METRICS)}, {stack_args}) AS (measure, value)"
        )
        .groupBy(*group_cols, "value")
        .agg(F.count("*").alias("count"), F.count_if("plausible").alias("plausible"))
        .withColumn(
            "count",
            F.when(has_enough_plausible, F.col("plausible")).otherwise(F.col("count")),
        )
    )
    q1, median, q3 = (
        F.min(F.when(F.expr(f"4 * up_to >= {quartile} * total"), F.col("value")))
        for quartile in (1, 2, 3)
    )
    baseline = F.struct(
        median.alias("median"), ((q3 - q1) / _IQR_PER_STDDEV).alias("deviation")
    )
    mode_bins = _select_dominant_mode_bins(
        _with_cumulative_counts(histograms, group_cols).filter(
            F.col("total") >= min_documents
        ),
        group_cols,
    )
    baseline_map = F.expr(
        "map_from_entries(collect_list((array(vocabulary, measure), norm))) AS norms"
    )
    baselines = (
        _with_cumulative_counts(mode_bins, group_cols)
        .groupBy(*group_cols)
        .agg(baseline.alias("norm"), F.max("total").alias("texts"))
        .groupBy("script", "lang")
        .agg(baseline_map, F.max("texts").alias("texts"))
    )
    no_script_baselines = baselines.groupBy("lang").agg(
        F.expr("max_by(norms, (texts, script)) AS norms")
    )
    return baselines.drop("texts").unionByName(
        no_script_baselines.withColumn("script", F.lit(NO_SCRIPT))
    )


def _with_cumulative_counts(
    histograms: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Add each histogram's ``total`` count and each bin's inclusive cumulative count, ``up_to``."""
    window = Window.partitionBy(*group_cols)
    count_sum = F.sum("count")
    return histograms.withColumns(
        {
            "total": count_sum.over(window),
            "up_to": count_sum.over(window.orderBy("value")),
        }
    )


def _select_dominant_mode_bins(
    cumulative_histograms: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Select the bins in and around the shortest interval that contains over half of each histogram's count.

    Unlike the interquartile range, this interval stays within the majority no matter how extreme the outliers are.
    """
    window_spec = f"PARTITION BY {', '.join(group_cols)} ORDER BY below RANGE BETWEEN CURRENT ROW AND 0.5D FOLLOWING"
    half_interval = F.expr(
        "IF(below < 0.5, struct(round(reached - value, 3) AS width, value AS start), NULL)"
    )
    return (
        cumulative_histograms.withColumn("below", F.expr("(up_to - count) / total"))
        .withColumn("reached", F.expr(f"max(value) OVER ({window_spec})"))
        .withColumn("half", F.min(half_interval).over(Window.partitionBy(*group_cols)))
        .filter(
            f"abs(value - half.start - half.width / 2) <= {0.5 + _MODE_RANGE_FACTOR} * half.width"
        )
        .select(*group_cols, "value", "count")
    )


def _rejection_reasons(baselines: Column, rules: FertilityRules) -> Column:
    """Return the names of the metrics that a text fails, given its baselines (which may be null)."""
    use_fixed_thresholds = baselines.isNull() | (F.col("script") == NO_SCRIPT)

    def is_out_of_range(fertility: Column, metric: str) -> Column:
        baseline = F.try_element_at(
            baselines, F.array(fertility["vocabulary"], F.lit(metric))
        )
        delta = fertility[metric] - baseline["median"]
        distance, margin = {
            "chars_per_token": (F.abs(delta), rules.chars_margin * baseline["median"]),
            "fallback_share": (delta, F.lit(rules.fallback_margin)),
            "token_entropy": (-delta, F.lit(rules.entropy_margin)),
        }[metric]
        length_factor = F.sqrt(
            1 + F.try_divide(F.lit(2 * ENTROPY_WINDOW_TOKENS), fertility["n_tokens"])
        )
        is_outlier = (
            distance
            > F.greatest(rules.deviations * baseline["deviation"], margin)
            * length_factor
        )
        outside_fixed = _is_outside_fixed_thresholds(fertility, metric, rules)
        return is_outlier | (
            outside_fixed
            if metric == "token_entropy"
            else use_fixed_thresholds & outside_fixed
        )

    return _failed_metrics(is_out_of_range)


def _is_outside_fixed_thresholds(
    fertility: Column, metric: str, rules: FertilityRules
) -> Column:
    """Check whether a metric is outside the fixed thresholds for the text's script."""

    def violates(thresholds: FixedThresholds) -> Column:
        value = fertility[metric]
        min_chars = thresholds.min_chars * (1 - fertility["fallback_share"])
        return {
            "chars_per_token": ~value.between(min_chars, thresholds.max_chars),
            "fallback_share": value > thresholds.max_fallback,
            "token_entropy": value < rules.min_entropy,
        }[metric]

    return (
        F.when(F.col("script").isin("Latin", NO_SCRIPT), violates(rules.latin_bands))
        .when(F.col("script") == OTHER_SCRIPT, violates(rules.unlisted_script_bands))
        .otherwise(violates(rules.listed_script_bands))
    )


def _failed_metrics(is_out_of_range: Callable[[Column, str], Column]) -> Column:
    """Return the names of the metrics that are out of range for every vocabulary."""

    def name_if_failed(metric: str) -> Column:
        return F.when(
            F.forall("fertility", lambda fertility: is_out_of_range(fertility, metric)),
            metric,
        )

    return F.array_compact(F.array(*map(name_if_failed, _FERTILITY_METRICS)))
