import random
import re
from collections import Counter

import numpy as np
import pytest

from shoprelay.llm.quality import (
    fit_language_profiles,
    jensen_shannon,
    evaluate_quality,
)
from tests.helpers import collect_as_dict, rows
from tests.llm.corpora import documents, prose, with_extra_columns

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_quality_counts(text):
    def split_words(segment):
        return re.findall(r"[^\x20\x09-\x0D]+", segment)

    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


@pytest.fixture(scope="module")
def references(spark):
    english_texts = [prose(seed, 300) for seed in range(30)] + [
        prose(0, 300).upper()
    ] * 5
    german_df = documents(spark, [prose(seed, 300, "de") for seed in range(30)], "de")
    rare_lang_df = documents(spark, [prose(1, 300)], "xx")
    return fit_language_profiles(
        documents(spark, english_texts).union(german_df).union(rare_lang_df)
    )


def test_jensen_shannon_ranges_from_zero_to_one():
    distances = jensen_shannon(np.array([[4, 0], [0, 9], [1, 1]]), np.array([1.0, 0.0]))
    assert distances == pytest.approx([0, 1, 0.557923], abs=1e-6)


def test_profiles_are_per_language_and_robust_to_outliers(references):
    assert sorted(references) == ["de", "en"]
    assert "und" in references["de"].words and "the" in references["en"].words
    assert references["en"].char_shares == pytest.approx(
        references["de"].char_shares, abs=0.02
    )
    assert sum(references["en"].word_shares) == pytest.approx(1)


def test_quality_counts_match_reference(spark, references):
    rng = random.Random(1)
    fragments = [
        "a ",
        "a ",
        "b ",
        "é",
        "\n",
        "\r\n",
        "\t",
        "\x0b",
        "\xa0",
        "\x1c",
        "#",
        "😀",
        "\0",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(150)]
    texts += [
        "".join(rng.choices(fragments[:3], k=rng.randrange(60))) for _ in range(50)
    ]
    texts += [
        None,
        "",
        " \n \n",
        "a b c",
        "a b c",
        "x " * 8,
        "x " * 9,
        prose(1, 700_000),
    ]
    quality_df = evaluate_quality(documents(spark, texts), references)
    assert rows(quality_df, "doc_id", *COUNT_COLUMNS) == [
        (doc_id, *reference_quality_counts(text or ""))
        for doc_id, text in enumerate(texts)
    ]


def test_rejects_divergent_texts_and_keeps_normal_texts(spark, references):
    clean_text = prose("new", 400)
    # The corrupted texts and contact details are synthetic test data.
    expected = {
        clean_text: True,
        prose("mislabelled", 400, "de"): True,
        f"{prose('short', 25)} ann.77@mail.example.com +1 (555) 010-0000 4111111111111111": True,
        clean_text.upper(): False,
        clean_text.replace(" ", "### "): False,
        " ".join(word for word in clean_text.split() if len(word) > 5): False,
        " ".join(map(str, range(1000, 1400))): False,
        prose("tiny", 19): False,
        None: False,
    }
    quality_df = evaluate_quality(documents(spark, list(expected)), references)
    assert collect_as_dict(quality_df, "text", "kept") == expected


def test_distances_are_null_for_short_texts_or_unprofiled_languages(spark, references):
    docs = [
        (1, "A " * 10 + "B C D E F G H I J K", "en"),
        (2, prose(2, 30), "en"),
        (3, prose(3, 300).upper(), "xx"),
        (4, prose(4, 300, "de"), None),
    ]
    docs_df = spark.createDataFrame(docs, "id int, text string, lang string")
    result_df = evaluate_quality(docs_df, references).selectExpr(
        "id", "reference_lang", "isnull(char_distance)", "isnull(word_distance)"
    )
    assert rows(result_df) == [
        (1, None, True, True),
        (2, "en", False, True),
        (3, None, True, True),
        (4, "de", False, False),
    ]


def test_handles_duplicate_rows_column_collisions_and_empty_input(spark):
    docs_df = with_extra_columns(
        documents(spark, [(None, prose(1, 50))] * 2), "kept", "shares"
    )
    quality_df = evaluate_quality(docs_df, fit_language_profiles(docs_df))
    assert (
        rows(quality_df, "doc_id", "kept", "shares", "`a.b`")
        == [(None, True, "mine", "mine")] * 2
    )
    assert evaluate_quality(
        docs_df.limit(0), fit_language_profiles(docs_df.limit(0))
    ).isEmpty()
