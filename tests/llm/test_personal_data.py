"""Tests for PII detection and masking. All addresses, numbers and credentials are synthetic or published examples."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fillcurve.llm import queries
from fillcurve.llm.personal_data import detect_pii, mask_pii
from fillcurve.llm.recognizers import RECOGNIZERS
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    read_table_rows,
)

CARD_NUMBER = "4111 1111 1111 1111"


def extract_digits(text):
    return [int(char) for char in text if char in "0123456789"]


def passes_luhn(digits):
    return (
        sum(digits[-1::-2])
        + sum(2 * digit - 9 * (digit > 4) for digit in digits[-2::-2])
    ) % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda text: 12 <= len(extract_digits(text)) <= 19
        and passes_luhn(extract_digits(text)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}
FRAGMENTS = [
    *"@._+- (a1é٣",
    "a@b.c",
    "255",
    "256",
    "0000",
    ".1.2",
    "1.2.3.4",
    "+1 ",
    "555-1234",
    CARD_NUMBER,
]


def find_reference_spans(text):
    candidates = [
        (kind, match)
        for kind, (pattern, _) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
    ]
    return sorted(
        [
            (kind, *match.span())
            for kind, match in candidates
            if REFERENCE_DETECTORS[kind][1](match[0])
        ],
        key=lambda span: span[1],
    )


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
@settings(deadline=None, database=None, max_examples=1_000)
def test_linear_time_patterns_match_reference_patterns(text):
    recognizers = [
        recognizer
        for recognizer in RECOGNIZERS
        if recognizer.certain and re.search(recognizer.hint, text, re.ASCII)
    ]
    actual = [
        (recognizer.kind, start, end)
        for recognizer in recognizers
        for start, end, _ in recognizer.spans(text)
    ]
    assert sorted(actual, key=lambda span: span[1]) == find_reference_spans(text)


def test_masking_validates_spans_and_uses_context_for_ambiguous_matches(spark):
    cases = {
        "pay to GB82 WEST 1234 5698 7654 32 now": "pay to [IBAN] now",
        "pay to DE89370400440532013001 now": None,
        f"{CARD_NUMBER} 12 27": "[CARD_AMONG_DIGITS] 12 27",
        "4111 1111 1111 1112": None,
        "call (202) 555-0143": "call [NATIONAL_PHONE]",
        "between 202-555-0143 and then": None,
        "she has 078-05-1120": "she has [US_SOCIAL_SECURITY]",
        "part 078-05-1120": None,
        "ssn 000-05-1120": None,
        "12345678Z or 12345678A": "[ES_IDENTITY] or 12345678A",
        "nir 1 00 01 99 999 001 11": "nir [FR_SOCIAL_SECURITY]",
        "at 2001:db8::8a2e:370:7334, 10:30:15": "at [IPV6], 10:30:15",
        'token = "0123456789abcdefMadeUp42"': 'token = "[CREDENTIAL]"',
        "see 0123456789abcdefMadeUp42": None,
        "😀 version 192.0.2.1@example.org, +1 202 555 0143.": "😀 version [EMAIL], [PHONE].",
    }
    docs_df = make_documents_df(spark, list(cases))
    masked_df = mask_pii(docs_df)
    assert masked_df.dtypes == docs_df.dtypes
    rows = masked_df.orderBy("doc_id").collect()
    assert [row.text for row in rows] == [
        masked_text or text for text, masked_text in cases.items()
    ]
    assert all(row.n_chars == len(row.text) for row in rows)


def test_context_words_adjust_confidence_score(spark):
    rows = collect_by_id(
        detect_pii(
            make_documents_df(
                spark, [f"invoice {CARD_NUMBER}", CARD_NUMBER, f"Visa: {CARD_NUMBER}"]
            )
        )
    )
    assert [
        [span["score"] for span in rows[doc_id]["spans"]] for doc_id in range(3)
    ] == [[0.35], [0.65], [1.0]]


def test_handles_edge_cases_adversarial_texts_and_duplicate_rows(spark):
    adversarial_texts = [
        unit * 300_000 + " a@b.c 1.2.3.4"
        for unit in ("a", "1", "1.", "1 ", "a@", "+1", "a:", "0")
    ]
    texts = [*EDGE_CASE_TEXTS, *adversarial_texts, "0" * 9_000 + ".0.0.1"]
    rows = (
        detect_pii(make_documents_df(spark, texts * 2, [*range(len(texts))] * 2))
        .orderBy("doc_id")
        .collect()
    )
    assert rows[::2] == rows[1::2]
    kinds = [[span.kind for span in row.spans][-2:] for row in rows[::2]]
    assert kinds == [[]] * len(EDGE_CASE_TEXTS) + [["email", "ip"]] * len(
        adversarial_texts
    ) + [["ip"]]


@pytest.mark.parametrize("ids", [[None, None, None], [4, 4, 4]])
def test_masking_preserves_rows_with_null_or_duplicate_ids(spark, ids):
    masked_df = mask_pii(
        make_documents_df(spark, ["a@example.org", "a@example.org", None], ids)
    )
    assert sorted((row.text for row in masked_df.collect()), key=str) == [
        None,
        "[EMAIL]",
        "[EMAIL]",
    ]


def test_personal_data_spans_query_matches_reference(spark, medium_dir):
    rows = collect_by_id(queries.personal_data_spans(spark, medium_dir))
    for doc in read_table_rows(medium_dir, "documents"):
        row, expected = rows[doc["doc_id"]], [
            ":".join(map(str, span)) for span in find_reference_spans(doc["text"])
        ]
        assert all(
            row[f"n_{kind}"] == sum(span.startswith(kind) for span in expected)
            for kind in REFERENCE_DETECTORS
        )
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert [
            span for span in row["spans"].split(",") if span in expected
        ] == expected
