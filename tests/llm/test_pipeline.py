"""End-to-end pipeline tests on a corpus with one test case per stage."""

import random

import numpy as np
import pytest
import tokenizers

import corpus_pipeline
from fillcurve.llm.vocabularies import BYTE_LEVEL_FILE, read_vocabulary_file
from fillcurve.session import create_small_df
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, random_words


def random_text(seed, n_words=200):
    return " ".join(random_words(random.Random(seed), n_words))


@pytest.fixture
def data_dir(spark, tmp_path):
    benchmark_df = create_small_df(
        spark, [(1, random_text("item", 20))], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_pipeline_applies_all_stages_and_keeps_clean_documents(spark, data_dir):
    rows = [
        (1, random_text(1)),
        (1, random_text(1)),
        (2, f"{random_text(1)} with a new ending"),
        (3, f"{random_text(3)} {random_text('item', 20)}"),
        # Synthetic email address.
        (4, f"{random_text(4)} someone@example.org"),
        (5, "again and " * 100),
        (6, random_text(6, 3_000)),
        (None, random_text(7)),
        *enumerate(EDGE_CASE_TEXTS, 10),
    ]
    ids, texts = map(list, zip(*rows))
    make_documents_df(spark, texts, ids).write.parquet(f"{data_dir}/documents.parquet")

    tokens_by_doc = {}
    for piece in corpus_pipeline.run(spark, data_dir).orderBy("piece").collect():
        tokens_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    tokenizer = tokenizers.Tokenizer.from_buffer(read_vocabulary_file(BYTE_LEVEL_FILE))
    assert {
        doc_id: tokenizer.decode(tokens[:-1])
        for doc_id, tokens in tokens_by_doc.items()
    } == {
        1: random_text(1),
        4: f"{random_text(4)} [EMAIL]",
        6: random_text(6, 3_000),
        None: random_text(7),
    }


def test_empty_input_produces_no_pieces(spark, data_dir):
    make_documents_df(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, data_dir).count() == 0
