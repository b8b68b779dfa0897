"""Byte-level BPE encoding and decoding, using a `tokenizer.json` file."""

from __future__ import annotations

import json
import os
import unicodedata
from array import array
from collections.abc import Callable, Sequence
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoprelay.llm.batches import (
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    with_arrow_columns,
)
from shoprelay.llm.byte_pairs import MergeTable
from shoprelay.llm.frames import text_or_empty

# The byte-level pre-tokenization pattern. Tokens never cross the word boundaries it produces.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A worker clears its cache of encoded pieces once the estimated size exceeds `_MEMO_BYTES`.
_MEMO_BYTES, _ENTRY_BYTES = 96 << 20, 130

_TOKEN_IDS_SCHEMA = pa.schema({"token_ids": pa.list_(pa.int32())})
_DECODED_SCHEMA = pa.schema({"decoded": pa.string()})


def get_default_tokenizer_file() -> str:
    """Return the path of the 50k byte-level tokenizer in `TOKENIZER_DIR`."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode(df: DataFrame, tokenizer_file: str, text: str = "text") -> DataFrame:
    """Add a `token_ids` column with the encoding of each row's full text.

    No special tokens are added, but any that appear in the text are mapped to their ids. Null text
    is treated as empty and has no tokens. Rows are encoded independently. An existing `token_ids`
    column is replaced and all other columns are preserved. Empty input produces empty output.
    """
    return _apply_codec(
        df,
        text_or_empty(text),
        tokenizer_file,
        _TOKEN_IDS_SCHEMA,
        lambda c, t: [c.encode(t)],
    )


def decode(df: DataFrame, tokenizer_file: str, ids: str = "token_ids") -> DataFrame:
    """Add a `decoded` column with the text of each row's token ids, including special tokens.

    Null and unknown ids are skipped, a null list is treated as empty, and invalid UTF-8 bytes
    become the replacement character. Other columns are handled as in `encode`.
    """
    ids_col = F.coalesce(F.col(ids).cast("array<int>"), F.array())
    return _apply_codec(
        df,
        ids_col,
        tokenizer_file,
        _DECODED_SCHEMA,
        lambda c, id_lists: [c.decode(id_lists)],
    )


def round_trip(df: DataFrame, tokenizer_file: str, text: str = "text") -> DataFrame:
    """Apply `encode` and then `decode` in a single pass."""

    def encode_and_decode(codec: Codec, texts: pa.StringArray) -> list[pa.Array]:
        ids = codec.encode(texts)
        return [ids, codec.decode(ids)]

    return _apply_codec(
        df,
        text_or_empty(text),
        tokenizer_file,
        pa.schema([*_TOKEN_IDS_SCHEMA, *_DECODED_SCHEMA]),
        encode_and_decode,
    )


def get_token_bytes(definition: dict) -> dict[str, bytes]:
    """Map each token string in a tokenizer's vocabulary to its raw bytes."""
    _check_supported(definition)
    unicode_to_byte = _build_unicode_to_byte_map()
    vocab = definition["model"]["vocab"]
    return {
        token: token.translate(unicode_to_byte).encode("latin-1") for token in vocab
    }


def _apply_codec(
    df: DataFrame,
    column: Column,
    tokenizer_file: str,
    schema: pa.Schema,
    codec_fn: Callable[[Codec, pa.Array], Sequence[pa.Array]],
) -> DataFrame:
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    _check_supported(json.loads(definition))
    # Workers retain broadcast values across tasks, so the codec and its cache are reused too.
    broadcast = df.sparkSession.sparkContext.broadcast({"definition": definition})

    def compute(values: pa.Array) -> Sequence[pa.Array]:
        if "codec" not in broadcast.value:
            broadcast.value["codec"] = Codec(json.loads(broadcast.value["definition"]))
        return codec_fn(broadcast.value["codec"], values)

    return with_arrow_columns(df, [column], compute, schema)


def _check_supported(definition: dict) -> None:
    model = definition["model"]
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or definition.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, unsupported_options))
        or any(
            token.get(flag)
            for token in definition["added_tokens"]
            for flag in unsupported_flags
        )
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")


def _build_unicode_to_byte_map() -> dict[int, int]:
    """Map the placeholder code points in vocabulary files back to their bytes.

    Visible Latin-1 bytes represent themselves; the others are assigned code points from U+0100.
    """
    invisible_bytes = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    return {256 + i: byte for i, byte in enumerate(invisible_bytes)}


def _build_byte_boundary_levels() -> np.ndarray:
    """Build the per-byte lookup table used to detect word boundaries.

    The level is 3 for ASCII letters, 2 for other visible ASCII, 1 for ASCII whitespace, else 0.
    A decrease to a non-zero level always marks a word boundary.
    """
    all_bytes = [bytes([byte]) for byte in range(256)]
    levels = [
        byte.isalpha() + 2 * (b"!" <= byte <= b"~") + byte.isspace()
        for byte in all_bytes
    ]
    return np.array(levels, np.uint8)


class Codec:
    """A BPE tokenizer for Arrow arrays that caches the encoding of each distinct piece of text."""

    def __init__(self, definition: dict):
        token_bytes = get_token_bytes(definition)
        model = definition["model"]
        ids = {
            token_bytes[token]: token_id for token, token_id in model["vocab"].items()
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self.table = MergeTable(
            ids, [(token_bytes[left], token_bytes[right]) for left, right in pairs]
        )

        self._special = {
            t["content"].encode(): t["id"] for t in definition["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._specials = regex.compile(
            b"|".join(map(regex.escape, longest_first)) or b"(?!)"
        )
        self._word = regex.compile(WORD_PATTERN)
        self._levels = _build_byte_boundary_levels()
        self._splitter = tokenizers.pre_tokenizers.Split(
            tokenizers.Regex(WORD_PATTERN), "isolated"
        )
        id_to_bytes = {
            token_id: text
            for vocab in (ids, self._special)
            for text, token_id in vocab.items()
        }
        self._texts = pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 2)], pa.binary()
        )
        self._forget()

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        pieces, text_offsets = self._pieces(texts)
        dict_array = pieces.dictionary_encode()
        distinct_pieces = dict_array.dictionary.to_numpy(zero_copy_only=False)
        if self._memo_bytes > _MEMO_BYTES:
            self._forget()
        self._learn([piece for piece in distinct_pieces if piece not in self._memo])
        packed_ids = [self._memo[piece] for piece in distinct_pieces]
        sizes = np.fromiter(map(len, packed_ids), np.int64) // 4
        ids = to_list_array(np.frombuffer(b"".join(packed_ids), np.int32), sizes).take(
            dict_array.indices
        )
        return pa.ListArray.from_arrays(ids.offsets.take(text_offsets), ids.values)

    def decode(self, id_lists: pa.ListArray) -> pa.StringArray:
        """Decode each list of token ids to text."""
        ids = id_lists.flatten().fill_null(-1).to_numpy().astype(np.uint32)
        token_bytes = self._texts.take(np.minimum(ids, len(self._texts) - 1))
        joined = pc.binary_join(
            to_list_array(token_bytes, id_lists.value_lengths().to_numpy()), b""
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _pieces(self, texts: pa.StringArray) -> tuple[pa.BinaryArray, np.ndarray]:
        """Split the texts into pieces, each a special token or a sequence of whole words.

        Returns the pieces and each text's offset into them.
        """
        data = b"".join(texts.cast(pa.binary()).to_pylist())
        offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy()).tolist()
        levels = self._levels[np.frombuffer(data, np.uint8)]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (levels[:-1] > levels[1:]) & (levels[1:] > 0)
        is_boundary[offsets] = True
        for start, end in pairwise(offsets):
            for special in self._specials.finditer(data, start, end):
                is_boundary[special.start() : special.end()] = False
                is_boundary[list(special.span())] = True
        starts = np.flatnonzero(is_boundary[:-1])
        return to_binary_array(
            np.frombuffer(data, np.uint8), starts
        ), starts.searchsorted(offsets)

    def _words(self, text: str) -> list[str]:
        if text.isascii() or "Cn" not in map(unicodedata.category, text):
            return self._word.findall(text)
        # Regex engines disagree on recently added Unicode letters, so defer to `tokenizers`.
        return [word for word, _ in self._splitter.pre_tokenize_str(text)]

    def _learn(self, pieces: Sequence[bytes]) -> None:
        cache, word_lists = self._memo, [
            self._words(piece.decode()) for piece in pieces
        ]
        uncached_words = [
            word
            for word in map(str.encode, set(chain(*word_lists)))
            if word not in cache
        ]
        tokens, word_indices = self.table.encode(uncached_words)
        packed_ids = tokens.astype(np.int32).tobytes()
        offsets = 4 * sizes_to_offsets(np.bincount(word_indices))
        new_entries = dict(
            zip(
                uncached_words,
                [packed_ids[start:end] for start, end in pairwise(offsets.tolist())],
            )
        )
        cache |= new_entries
        for piece, words in zip(pieces, word_lists):
            if len(words) > 1:
                cache[piece] = new_entries[piece] = b"".join(
                    [cache[word.encode()] for word in words]
                )
        self._memo_bytes += sum(
            map(len, [*new_entries, *new_entries.values()])
        ) + _ENTRY_BYTES * len(new_entries)

    def _forget(self) -> None:
        self._memo = {
            text: array("i", [token_id]).tobytes()
            for text, token_id in self._special.items()
        }
        self._memo_bytes = 0
