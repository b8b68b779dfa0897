import json
import random
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shoprelay.llm import bpe
from shoprelay.llm.byte_pairs import MergeTable
from tests.helpers import rows
from tests.llm.corpora import documents, prose, with_extra_columns

TOKENIZER_PATH = bpe.get_default_tokenizer_file()
REFERENCE_TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)
CODEC = bpe.Codec(json.loads(Path(TOKENIZER_PATH).read_text(encoding="utf-8")))

TEXT_FRAGMENTS = [" ", "  ", "\n", "\t", "\xa0", "\x85", "\x1c"]
TEXT_FRAGMENTS += ["'s", "'ll", "'", "the", "a", "1", ".", "é"]
TEXT_FRAGMENTS += [
    "<|endoftext|>",
    "<|endoftext",
    "|>",
    "😀",
    "\U000323b0",
    "\U0002ebf0",
]


def library_ids(text):
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids


def split_tokens_by_word(encoded):
    tokens, word_indices = encoded
    return [
        part.tolist()
        for part in np.split(tokens, np.flatnonzero(np.diff(word_indices)) + 1)
    ]


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=4)).map("".join),
        min_size=1,
    )
)
def test_encode_matches_reference_tokenizer_and_round_trips(texts):
    ids = CODEC.encode(pa.array(texts))
    assert ids.to_pylist() == [library_ids(text) for text in texts]
    assert CODEC.decode(ids).to_pylist() == texts


@pytest.mark.parametrize("seed", range(8))
def test_pair_is_compatible_iff_merging_reproduces_it(seed):
    rng = random.Random(seed)
    vocab = {bytes([byte]): byte for byte in range(256)}
    tokens, merges = [b"a", b"b"], []
    while len(merges) < 25:
        left, right = rng.choices(tokens, k=2)
        if left + right not in vocab and len(left + right) < 7:
            vocab[left + right] = len(vocab)
            tokens.append(left + right)
            merges.append((left, right))
    table = MergeTable(vocab, merges)
    reachable = [
        token
        for token, ids in zip(tokens, split_tokens_by_word(table.merge(tokens)))
        if len(ids) == 1
    ]
    assert reachable == [
        token
        for token in tokens
        if split_tokens_by_word(table.propose([token])) == [[vocab[token]]]
    ]
    pairs = [[vocab[a], vocab[b]] for a, b in product(reachable, repeat=2)]
    merged = split_tokens_by_word(
        table.merge([a + b for a, b in product(reachable, repeat=2)])
    )
    is_compatible = table.compatible(*np.array(pairs).T)
    assert is_compatible.tolist() == [ids == pair for ids, pair in zip(merged, pairs)]


def test_falls_back_to_merge_only_for_incorrect_proposals(monkeypatch):
    texts = prose(1, 500).replace(".", "").split()
    texts += ["".join(texts)[:length] for length in range(1, 120)]
    table = CODEC.table
    words = [text.encode() for text in texts]
    proposals = zip(words, split_tokens_by_word(table.propose(words)))
    mismatched_words = [
        word for word, proposed in proposals if proposed != library_ids(word.decode())
    ]
    merged_words, original_merge = [], table.merge
    monkeypatch.setattr(
        table,
        "merge",
        lambda batch: merged_words.extend(batch) or original_merge(batch),
    )
    assert split_tokens_by_word(table.encode(words)) == list(map(library_ids, texts))
    assert merged_words == mismatched_words and 0 < len(mismatched_words) < len(words)


def test_encodes_correctly_after_full_cache_is_reset(monkeypatch):
    monkeypatch.setattr(bpe, "_MEMO_BYTES", 0)
    for text in ("one<|endoftext|>", "two<|endoftext|>"):
        assert CODEC.encode(pa.array([text])).to_pylist() == [library_ids(text)]


def test_edge_case_rows_round_trip(spark):
    texts = [None, "", " ", "same", "same", "a" * 100_001, prose(1, 50_000), "x\0y\r\n"]
    docs_df = with_extra_columns(documents(spark, texts), "token_ids")
    expected = [
        (doc_id, library_ids(text), text or "", "mine")
        for doc_id, text in enumerate(texts)
    ]
    for result_df in (
        bpe.round_trip(docs_df, TOKENIZER_PATH),
        bpe.decode(bpe.encode(docs_df, TOKENIZER_PATH), TOKENIZER_PATH),
    ):
        assert rows(result_df, "doc_id", "token_ids", "decoded", "_result") == expected
    assert bpe.round_trip(docs_df.limit(0), TOKENIZER_PATH).isEmpty()


def test_edge_case_ids_decode_like_reference_tokenizer(spark):
    data = [(1, None), (2, [64, None, -1, 99_999, 65]), (3, [172, 253, 64, 50256, 127])]
    decoded_df = bpe.decode(
        spark.createDataFrame(data, "n int, token_ids array<int>"), TOKENIZER_PATH
    )
    expected_lossy_text = REFERENCE_TOKENIZER.decode(
        data[2][1], skip_special_tokens=False
    )
    assert rows(decoded_df, "n", "decoded") == [
        (1, ""),
        (2, "ab"),
        (3, expected_lossy_text),
    ]


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(
            documents(spark, []),
            str(Path(TOKENIZER_PATH).with_name("word_bpe_49k.json")),
        )
