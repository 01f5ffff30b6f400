"""Tests for the co-training classifier, evaluated on held-out labels."""

import random

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from fillcurve.llm import queries
from fillcurve.llm.cotraining import CoTrainingSettings, classify, fit_classifier
from fillcurve.session import create_small_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    read_table_rows,
)

LABEL_SCHEMA = "doc_id long, quality int"


def test_content_view_learns_unlabeled_vocabulary_from_metadata_view(spark):
    rng = random.Random(8)

    def make_document(doc_id, word_prefix, with_source=True):
        words = [
            f"{word_prefix}{'bg'[doc_id % 2]}{rng.choice('abcdefgh')}"
            for _ in range(30)
        ]
        return (
            doc_id,
            " ".join(words),
            ["farm", "library"][doc_id % 2] if with_source else None,
        )

    schema = "doc_id long, text string, source string"
    docs_df = create_small_df(
        spark,
        [
            make_document(doc_id, "old" if doc_id < 120 else "new")
            for doc_id in range(400)
        ],
        schema,
    )
    labels_df = create_small_df(
        spark, [(doc_id, doc_id % 2) for doc_id in range(120)], LABEL_SCHEMA
    )
    unseen_df = create_small_df(
        spark,
        [make_document(doc_id, "new", with_source=False) for doc_id in range(100)],
        schema,
    )

    def compute_content_mae(classifier):
        return np.mean(
            [
                abs(row.content_score - row.doc_id % 2)
                for row in classify(unseen_df, classifier).collect()
            ]
        )

    baseline, cotrained = (
        fit_classifier(docs_df, labels_df, settings=CoTrainingSettings(rounds=rounds))
        for rounds in (0, 1)
    )
    assert compute_content_mae(cotrained) < 0.1 < 0.4 < compute_content_mae(baseline)
    assert all(
        row.label == row.doc_key.doc_id % 2 for row in cotrained.pseudo_labels.collect()
    )
    edge_case_rows = classify(
        make_documents_df(
            spark, [*EDGE_CASE_TEXTS, "word " * 400_000] * 2, [None] * 22
        ),
        cotrained,
    ).collect()
    assert len(edge_case_rows) == 22
    assert all(0 <= score <= 1 for row in edge_case_rows for score in row[1:])


def test_scoring_works_after_session_observes_metrics(spark):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    docs_df = make_documents_df(
        spark, [f"{['junk', 'prose'][doc_id % 2]} {doc_id}" for doc_id in range(40)]
    )
    labels_df = create_small_df(
        spark, [(doc_id, doc_id % 2) for doc_id in range(30)], LABEL_SCHEMA
    )
    scored_rows = classify(
        docs_df,
        fit_classifier(docs_df, labels_df, settings=CoTrainingSettings(rounds=0)),
    ).collect()
    assert {row.doc_id: round(row.score) for row in scored_rows} == {
        doc_id: doc_id % 2 for doc_id in range(40)
    }


@pytest.mark.parametrize(
    ("texts", "labels", "score"),
    [
        (["a", "b"], [], 0.5),
        (["a", "b", None], [(0, 1), (0, 1), (1, 1), (2, None), (None, 0)], 0.75),
        ([], [(0, 1)], None),
    ],
)
def test_falls_back_to_smoothed_prior_with_fewer_than_two_classes(
    spark, texts, labels, score
):
    docs_df = make_documents_df(spark, texts)
    scored_df = classify(
        docs_df, fit_classifier(docs_df, create_small_df(spark, labels, LABEL_SCHEMA))
    )
    assert [row.score for row in scored_df.collect()] == pytest.approx(
        [score] * len(texts)
    )


def test_quality_scores_query_predicts_held_out_labels(spark, medium_dir, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(f"{medium_dir}/documents.parquet")
    queries.read_table(spark, medium_dir, "labels").filter(
        "doc_id % 3 > 0"
    ).write.parquet(f"{tmp_path}/labels.parquet")
    rows = collect_by_id(queries.quality_scores(spark, str(tmp_path)))
    assert len(rows) == len(read_table_rows(medium_dir, "documents"))
    held_out = [
        label
        for label in read_table_rows(medium_dir, "labels")
        if label["doc_id"] % 3 == 0
    ]
    true_labels, scores = np.array(
        [(label["quality"], rows[label["doc_id"]]["score"]) for label in held_out]
    ).T
    assert np.mean((scores >= 0.5) == true_labels) >= 0.94
    assert np.mean((scores - true_labels) ** 2) < true_labels.var() / 2
