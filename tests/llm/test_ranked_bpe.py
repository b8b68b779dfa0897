"""Tests for the ranked BPE codec. All texts are synthetic."""

import itertools
import random
import sys

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoprelay.llm import ranked_bpe
from shoprelay.llm.frames import read_table
from shoprelay.llm.pretokenizer import pretokenizer
from shoprelay.llm.queries import ranked_bpe_round_trip
from shoprelay.llm.rank_merging import MergeCache, Vocabulary, read_ranks
from tests.helpers import rows
from tests.llm.corpora import documents, prose, sha256, with_extra_columns

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def build_tiktoken_encoding(ranks, pattern=PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def rank_file():
    return ranked_bpe.get_default_rank_file()


@pytest.fixture(scope="module")
def expected(rank_file):
    return build_tiktoken_encoding(read_ranks(rank_file)).encode_ordinary


@pytest.fixture(scope="module")
def codec(rank_file):
    return ranked_bpe.Codec(Vocabulary(read_ranks(rank_file)), pretokenizer())


def pretokenize(texts):
    pieces = pretokenizer().split(pa.array(texts, pa.string()))
    piece_strings = pieces.slices.cast(pa.string()).to_pylist()
    return [
        piece_strings[start:end] for start, end in itertools.pairwise(pieces.firsts)
    ]


def test_pretokenizer_matches_regex_on_all_short_texts():
    alphabet = "' \nsrel7é!"
    texts = [
        "".join(text)
        for n in range(6)
        for text in itertools.product(alphabet, repeat=n)
    ]
    assert pretokenize(texts) == list(map(regex.compile(PATTERN).findall, texts))


@pytest.mark.parametrize(
    ("members", "examples"), [(r"\p{L}", "adrel"), (r"\p{N}", "7"), (r"\s", " \n")]
)
def test_character_classes_match_tiktoken_for_every_code_point(members, examples):
    all_chars = "".join(
        chr(n) for n in range(sys.maxunicode + 1) if not 0xD800 <= n < 0xE000
    )
    matched = bytes(
        build_tiktoken_encoding(BYTE_RANKS, members).encode_ordinary(all_chars)
    ).decode()
    classes = pretokenizer().class_of
    in_class = np.isin(classes, classes[list(map(ord, examples))])
    assert np.flatnonzero(in_class).tolist() == list(map(ord, matched))


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.text() | st.text("ab' \t\r\nstdmrvel19.-—中é🧶\x1c\x85\xa0"), max_size=8
    )
)
def test_arbitrary_texts_match_tiktoken_and_round_trip(codec, expected, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == list(map(expected, texts))
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


@pytest.mark.parametrize("seed", range(5))
def test_merges_match_tiktoken_with_random_ranks_and_small_cache(seed):
    rng = random.Random(seed)
    tokens = sorted(
        {"".join(rng.choices("abc", k=rng.randint(2, 5))) for _ in range(60)}
    )
    rng.shuffle(tokens)
    ranks = BYTE_RANKS | {token.encode(): 300 + 2 * n for n, token in enumerate(tokens)}
    cache = MergeCache(Vocabulary(ranks), max_pieces=20)
    encode = build_tiktoken_encoding(ranks).encode_ordinary
    sizes = [*range(1, 9)] * 20 + [96, 97, 900]
    for _ in range(4):
        words = ["".join(rng.choices("abc", k=size)) for size in sizes]
        assert cache.merge(pa.array(words, pa.binary())).to_pylist() == list(
            map(encode, words)
        )
        assert len(cache) == 20


def test_cache_merges_each_distinct_piece_once(monkeypatch):
    vocabulary, merged = Vocabulary(BYTE_RANKS), []
    original_merge = vocabulary.merge
    monkeypatch.setattr(
        vocabulary,
        "merge",
        lambda misses: merged.extend(misses.tolist()) or original_merge(misses),
    )
    cache = MergeCache(vocabulary)
    for pieces in ([b"one", b"two", b"one"], [b"two", b"three"]):
        assert cache.merge(pa.array(pieces)).to_pylist() == list(map(list, pieces))
    assert merged == [b"one", b"two", b"three"]


def test_vocabulary_rejects_ranks_missing_single_bytes():
    with pytest.raises(ValueError, match="each byte"):
        Vocabulary({b"a": 0})


def test_round_trip_handles_edge_case_rows(spark, rank_file, expected):
    long_text = f"{prose(1, 600_000)} {'ab' * 5_000}{' ' * 3_000}end"
    docs = [
        (1, None),
        (2, ""),
        (3, "it's <|endoftext|>"),
        (3, "it's <|endoftext|>"),
        (None, long_text),
    ]
    df = with_extra_columns(documents(spark, docs), "token_ids", "decoded", "input_0")
    decoded_df = ranked_bpe.decode(ranked_bpe.encode(df, rank_file), rank_file)
    assert rows(decoded_df, "doc_id", "token_ids", "decoded", "input_0") == [
        (doc_id, expected(text or ""), (text or "").encode(), "mine")
        for doc_id, text in docs
    ]
    assert ranked_bpe.round_trip(df.limit(0), rank_file).isEmpty()


def test_replaces_invalid_utf8_and_skips_unknown_token_ids(spark, rank_file, expected):
    invalid_utf8_df = ranked_bpe.round_trip(
        spark.sql("SELECT STRING(X'61FF') AS text"), rank_file
    )
    assert rows(invalid_utf8_df, "decoded") == [("a�".encode(),)]
    token_rows = [(None,), ([None, -1, 2**40, 50_256, *expected("kept")],)]
    decoded_df = ranked_bpe.decode(
        spark.createDataFrame(token_rows, "token_ids array<long>"), rank_file
    )
    assert rows(decoded_df, "decoded") == [(b"",), (b"kept",)]


def test_offsets_allow_decoding_spans_independently(spark, rank_file):
    text = "Grüße aus dem Norden, 中文 and more"
    encoded_df = ranked_bpe.encode(
        documents(spark, ["first", "", text]).coalesce(1), rank_file
    )
    boundaries = [0, 7, 15, 23, 99]
    spans_df = encoded_df.withColumn(
        "span", F.explode(F.lit(list(map(list, itertools.pairwise(boundaries)))))
    )
    decoded_df = ranked_bpe.decode_span(
        spans_df, rank_file, F.col("span")[0], F.col("span")[1]
    )
    decoded = [
        span_bytes.decode()
        for doc_id, _, span_bytes in rows(decoded_df, "doc_id", "span", "decoded")
        if doc_id
    ]
    assert decoded == [
        "",
        "",
        "",
        "",
        "Grüße",
        " aus dem",
        " Norden,",
        " 中文 and more",
    ]


def test_corpus_encoding_matches_tiktoken(spark, data_dir, expected):
    def build_expected_row(doc_id, text):
        ids = np.array(expected(text), "<u4")
        return doc_id, len(ids), sha256(ids.tobytes()), sha256(text)

    corpus_dir = str(data_dir / "sf0.01")
    docs = rows(read_table(spark, corpus_dir, "documents"), "doc_id", "text")
    assert rows(ranked_bpe_round_trip(spark, corpus_dir)) == list(
        itertools.starmap(build_expected_row, docs)
    )
