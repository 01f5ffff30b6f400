"""Detection and masking of personally identifiable information (PII)."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fillcurve.llm.corpus import map_chunks, apply_text_edits, select_texts
from fillcurve.llm.recognizers import RECOGNIZERS, Recognizer

Span = tuple[str, int, int, float]


def detect_pii(
    docs: DataFrame,
    min_score: float = 0.5,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Return ``doc_id`` and PII ``spans`` for each row, including duplicates. Null and empty texts have no spans.

    Each span has a ``kind``, ``start``, ``end`` and ``score``. Offsets are in code points, zero-based and
    end-exclusive. Spans are sorted by start, then by recognizer order. Email addresses, IPv4 addresses, card numbers
    and international phone numbers are always reported and may overlap. Other kinds must score at least ``min_score``
    and are dropped if fully covered by spans of those four kinds.
    """
    added_schema = (
        "spans array<struct<kind: string, start: long, end: long, score: double>>"
    )
    return map_chunks(
        select_texts(docs),
        lambda texts: {"spans": _detect_spans(texts, min_score, recognizers)},
        added_schema,
    )


def mask_pii(
    docs: DataFrame,
    min_score: float = 0.5,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Replace PII spans with placeholders such as ``[EMAIL]``, merging overlaps. All rows and columns are preserved."""

    def build_edits(texts: pa.Array) -> dict:
        return {
            "edits": [
                _build_mask_edits(spans)
                for spans in _detect_spans(texts, min_score, recognizers)
            ]
        }

    added_schema = "edits array<struct<start: long, end: long, replacement: string>>"
    edits = map_chunks(
        select_texts(docs), build_edits, added_schema, keep=["doc_key"]
    ).filter("cardinality(edits) > 0")
    return apply_text_edits(docs, edits.selectExpr("*", "false AS dropped"))


def _detect_spans(
    texts: pa.Array, min_score: float, recognizers: Sequence[Recognizer]
) -> list[list[Span]]:
    hint_matches = np.array(
        [
            pc.match_substring_regex(texts, recognizer.hint)
            for recognizer in recognizers
        ],
        bool,
    )
    spans_by_row = [[] for _ in range(len(texts))]
    for row in np.flatnonzero(hint_matches.any(axis=0)):
        candidate_recognizers = [
            recognizers[i] for i in np.flatnonzero(hint_matches[:, row])
        ]
        spans_by_row[row] = _detect_spans_in_text(
            texts[row].as_py(), min_score, candidate_recognizers
        )
    return spans_by_row


def _detect_spans_in_text(
    text: str, min_score: float, recognizers: Sequence[Recognizer]
) -> list[Span]:
    candidates = [
        (recognizer, *span)
        for recognizer in recognizers
        for span in recognizer.spans(text)
    ]
    covered = np.zeros(len(text), bool)
    for recognizer, start, end, _ in candidates:
        covered[start:end] |= recognizer.certain
    spans = [
        (recognizer.kind, start, end, score)
        for recognizer, start, end, score in candidates
        if recognizer.certain or (score >= min_score and not covered[start:end].all())
    ]
    return sorted(spans, key=lambda span: span[1])


def _build_mask_edits(spans: list[Span]) -> list[tuple[int, int, str]]:
    edits = []
    for kind, start, end, _ in spans:
        if edits and start < edits[-1][1]:
            edits[-1] = (edits[-1][0], max(edits[-1][1], end), edits[-1][2])
        else:
            edits.append((start, end, f"[{kind.upper()}]"))
    return edits
