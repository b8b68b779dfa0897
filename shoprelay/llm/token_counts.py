"""Estimate a byte-level tokenizer's token counts using built-in Spark functions.

Greedy longest-match tokenization produces nearly the same number of tokens as BPE merging, in any
language. The vocabulary trie is compiled to a regular expression so that matching runs in the JVM.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import groupby
from pathlib import Path

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoprelay.llm.bpe import get_token_bytes
from shoprelay.llm.frames import text_or_empty


def estimate_token_count(tokenizer_file: str, text_col: str = "text") -> Column:
    """Count the greedy longest-match tokens in the text, returning 0 for null or empty text."""
    tokenizer_config = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
    pattern = _build_longest_match_pattern(
        sorted(get_token_bytes(tokenizer_config).values())
    )
    latin1_text = F.decode(text_or_empty(text_col).cast("binary"), "ISO-8859-1")
    return F.regexp_count(latin1_text, F.lit(pattern)).cast("long")


def _build_longest_match_pattern(tokens: Sequence[bytes]) -> str:
    """Build a longest-match regex from sorted tokens, trying the largest trie branches first."""
    branches = [
        _escape_byte(first_byte)
        + _build_longest_match_pattern([token[1:] for token in group])
        for first_byte, group in groupby(
            filter(None, tokens), key=lambda token: token[0]
        )
    ]
    is_terminal = not tokens[0]
    if len(branches) + is_terminal == 1:
        return "".join(branches)
    alternation = "|".join(sorted(branches, key=len, reverse=True))
    return f"(?:{alternation}|)" if is_terminal else f"(?:{alternation})"


def _escape_byte(byte: int) -> str:
    return chr(byte) if bytes([byte]).isalnum() else rf"\x{byte:02x}"
