import math
import random
from collections import Counter

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from fillcurve.llm import queries
from fillcurve.llm.quality_rules import filter_by_quality, evaluate_quality
from fillcurve.llm.text_measures import TextProfiler
from fillcurve.llm.vocabularies import (
    SENTENCE_PIECE_FILE,
    load_vocabulary,
    read_vocabulary_file,
)
from fillcurve.session import create_small_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    read_table_rows,
    split_words,
)

BASE_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
FRAGMENTS = ["a a a ", "b\n", "\n", " \r\n", "é<", "A "]
ENGLISH_WORDS = """the of and a to in is was that for river town morning people walked slowly through market where bread fruit
flowers were sold while children played near old bridge their parents talked about weather harvest prices before evening
came with rain from hills so everyone went home early cooked dinner read stories until night""".split()
GREEK_WORDS = """και το να της την είναι με από για ποτάμι πόλη πρωί άνθρωποι αγορά ψωμί φρούτα λουλούδια παιδιά γέφυρα γονείς
καιρός τιμές βράδυ βροχή λόφοι σπίτι νωρίς δείπνο ιστορίες νύχτα""".split()
AMHARIC_WORDS = "የሰው ልጅ ሁሉ ወንዝ ከተማ ጠዋት ሰዎች ገበያ ዳቦ ፍራፍሬ አበባ ልጆች ድልድይ ወላጆች ዋጋ ምሽት ዝናብ ተራራ ቤት እራት ታሪክ ሌሊት".split()
VIETNAMESE_WORDS = "mọi người đi qua chợ buổi sáng trẻ em chơi gần cây cầu cũ cha mẹ nói về thời tiết mưa từ núi đến".split()


def base_measures(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def sample_texts(rng, words, count):
    return [" ".join(rng.choices(words, k=300)) for _ in range(count)]


def collect_verdicts(spark, rows):
    """Evaluate the quality of (text, language) pairs and return the results in input order."""
    docs_df = create_small_df(
        spark,
        [(doc_id, *row) for doc_id, row in enumerate(rows)],
        "doc_id long, text string, lang string",
    )
    verdicts = collect_by_id(evaluate_quality(docs_df))
    return [verdicts[doc_id] for doc_id in range(len(rows))]


@pytest.fixture(scope="module")
def meter():
    return TextProfiler({"pieces": load_vocabulary(SENTENCE_PIECE_FILE)})


@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), min_size=1)
)
@settings(deadline=None, database=None)
def test_base_metrics_match_reference(meter, texts):
    metrics = meter.measure(pa.array(texts))
    assert list(zip(*(metrics[name] for name in BASE_COLUMNS))) == list(
        map(base_measures, texts)
    )


def test_fertility_matches_per_word_tokenization(meter):
    model = sentencepiece.SentencePieceProcessor(
        model_proto=read_vocabulary_file(SENTENCE_PIECE_FILE)
    )
    texts = [
        "rain rain\ngo away",
        " ".join(ENGLISH_WORDS * 3),
        " ".join(GREEK_WORDS) + " 🦀🦀 \x01",
    ]
    metrics = meter.measure(pa.array(texts))
    assert list(metrics["script"]) == ["Latin", "Latin", "Greek"]
    for text, (actual,) in zip(texts, metrics["fertility"]):
        token_ids = sum(model.encode(split_words(text)), [])
        windows = [token_ids[:end][-64:] for end in range(64, len(token_ids) + 64, 64)]
        probs = [
            count / len(window)
            for window in windows
            for count in Counter(window).values()
        ]
        entropy = (
            -sum(prob * math.log2(prob) for prob in probs)
            / len(windows)
            / math.log2(len(windows[0]))
        )
        expected = (
            len(token_ids),
            base_measures(text)[1] / len(token_ids),
            sum(map(model.is_byte, token_ids)) / len(token_ids),
            entropy,
        )
        assert actual[1:] == pytest.approx(expected)


def test_thresholds_are_computed_per_language_and_script(spark):
    rng = random.Random(6)

    def sample_text(words):
        return " ".join(rng.choices(words, k=300))

    clean = [(sample_text(ENGLISH_WORDS), "en") for _ in range(60)] + [
        (sample_text(GREEK_WORDS), "el") for _ in range(60)
    ]
    clean += [
        (sample_text(GREEK_WORDS), None),
        (sample_text(ENGLISH_WORDS), "rare"),
        (sample_text(GREEK_WORDS), "en"),
    ]
    # Synthetic corrupted texts. The first is heavily duplicated, which must not shift the thresholds.
    junk_reasons = {
        sample_text(
            ["".join(rng.choices("qxzjkvw", k=7)) for _ in range(300)]
        ): "chars_per_token",
        sample_text(ENGLISH_WORDS + ["🦀🦑"] * 3): "fallback_share",
        sample_text(ENGLISH_WORDS[8:15]): "token_entropy",
    }
    rows = clean + [
        (text, "en") for text in [*junk_reasons, *[next(iter(junk_reasons))] * 200]
    ]
    docs_df = create_small_df(
        spark,
        [(doc_id, *row) for doc_id, row in enumerate(rows)],
        "doc_id long, text string, lang string",
    )
    for row_id, row in collect_by_id(evaluate_quality(docs_df)).items():
        assert row["kept"] == (row_id < len(clean))
        assert row["kept"] or junk_reasons[rows[row_id][0]] in row["reasons"]


@pytest.mark.parametrize(
    ("count", "near_copies"), [(30, False), (50, False), (30, True), (240, True)]
)
def test_high_junk_ratio_does_not_loosen_thresholds(spark, count, near_copies):
    rng = random.Random(7)
    # Synthetic corrupted texts in which a quarter of the words are random letters.
    words = ENGLISH_WORDS * 3 + [
        "".join(rng.choices("qxzjkvw", k=7)) for _ in ENGLISH_WORDS
    ]
    junk = sample_texts(rng, words, count)
    if near_copies:
        base_words = junk[0].split()
        junk = [
            " ".join([*base_words[:position], "edited", *base_words[position + 1 :]])
            for position in range(count)
        ]
    rows = collect_verdicts(
        spark, [(text, "en") for text in sample_texts(rng, ENGLISH_WORDS, 60) + junk]
    )
    assert [row["kept"] for row in rows] == [True] * 60 + [False] * count
    assert all("chars_per_token" in row["reasons"] for row in rows[60:])


@pytest.mark.parametrize(("count", "clean"), [(5, 60), (60, 60), (60, 0)])
def test_non_alphabetic_texts_do_not_set_their_own_thresholds(spark, count, clean):
    rng = random.Random(8)
    # Synthetic symbol-only and emoji-only texts.
    alphabets = "#*$%&|<>@!?+=~^", [
        chr(code_point) for code_point in range(0x1F300, 0x1F640)
    ]
    symbol_texts, emoji_texts = (
        sample_texts(
            rng, ["".join(rng.choices(alphabet, k=4)) for _ in range(300)], count
        )
        for alphabet in alphabets
    )
    junk = [
        (text, rng.choice(["en", "rare", None])) for text in symbol_texts + emoji_texts
    ]
    rows = collect_verdicts(
        spark, junk + [(text, "en") for text in sample_texts(rng, ENGLISH_WORDS, clean)]
    )
    assert [row["kept"] for row in rows] == [False] * len(junk) + [True] * clean
    assert all("chars_per_token" in row["reasons"] for row in rows[:count])
    assert all("fallback_share" in row["reasons"] for row in rows[count : 2 * count])


def test_fitted_thresholds_apply_to_non_alphabetic_texts_but_not_unlisted_scripts(
    spark,
):
    rng = random.Random(9)
    # Synthetic lists of numbers that fall within the fixed thresholds.
    numeric_rows = zip(
        sample_texts(rng, list(map(str, range(100, 400))), 3), ["en", "rare", None]
    )
    clean = [(text, "en") for text in sample_texts(rng, ENGLISH_WORDS, 60)] + [
        (text, "am") for text in sample_texts(rng, AMHARIC_WORDS, 40)
    ]
    assert [
        row["kept"] for row in collect_verdicts(spark, [*numeric_rows, *clean])
    ] == [False] * 3 + [True] * 100


@pytest.mark.parametrize(("count", "english"), [(5, 5), (120, 40)])
def test_fixed_thresholds_apply_to_small_or_mostly_junk_corpora(spark, count, english):
    rng = random.Random(10)
    # Synthetic texts of random letters.
    junk = sample_texts(
        rng, ["".join(rng.choices("qxzjkvw", k=7)) for _ in range(300)], count
    )
    clean = (
        sample_texts(rng, ENGLISH_WORDS, english)
        + sample_texts(rng, GREEK_WORDS, 5)
        + sample_texts(rng, AMHARIC_WORDS, 5)
    )
    rows = collect_verdicts(spark, [(text, None) for text in junk + clean])
    assert [row["kept"] for row in rows] == [False] * count + [True] * len(clean)


def test_fixed_thresholds_accept_texts_with_many_diacritics(spark):
    rows = collect_verdicts(
        spark,
        [(text, "vi") for text in sample_texts(random.Random(3), VIETNAMESE_WORDS, 5)],
    )
    assert all(row["kept"] for row in rows)


def test_family_key_is_independent_of_other_texts_in_batch(meter):
    texts = ["", " ".join(ENGLISH_WORDS), "too short", " ".join(GREEK_WORDS), "x"]
    unbatched_keys = [meter.measure(pa.array([text]))["family"][0] for text in texts]
    assert list(meter.measure(pa.array(texts))["family"]) == unbatched_keys
    assert unbatched_keys[1] != unbatched_keys[3]


def test_rows_with_null_or_duplicate_ids_are_filtered_independently(spark):
    clean_text = " ".join(ENGLISH_WORDS)
    long_text = " ".join(random.Random(0).choices(ENGLISH_WORDS, k=300_000))
    docs_df = make_documents_df(
        spark,
        [clean_text, clean_text, clean_text, long_text, *EDGE_CASE_TEXTS],
        [1, 1, None, 2, *[1] * len(EDGE_CASE_TEXTS)],
    )
    filtered_df = filter_by_quality(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes
    assert Counter(row[:2] for row in filtered_df.collect()) == {
        (1, clean_text): 2,
        (None, clean_text): 1,
        (2, long_text): 1,
    }


def test_quality_verdicts_query_agrees_with_labels(spark, medium_dir):
    rows = collect_by_id(queries.quality_verdicts(spark, medium_dir))
    for doc in read_table_rows(medium_dir, "documents"):
        row, expected = rows[doc["doc_id"]], base_measures(doc["text"])
        assert tuple(row[name] for name in BASE_COLUMNS) == expected
        assert row["base_failed"] == (
            expected[0] < 20 or 100 * expected[4] > 30 * expected[0]
        )
        assert not (row["base_failed"] and row["kept"])
    labeled_rows = [
        (label["quality"], rows[label["doc_id"]])
        for label in read_table_rows(medium_dir, "labels")
    ]
    confusion_matrix = Counter(
        (quality, row["kept"])
        for quality, row in labeled_rows
        if not row["base_failed"]
    )
    assert confusion_matrix[1, False] <= 0.02 * confusion_matrix[1, True]
    assert confusion_matrix[0, False] >= 3 * confusion_matrix[0, True]
