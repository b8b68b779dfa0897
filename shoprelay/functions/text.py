"""String helpers for label lookups, name splitting and matching the shop database's collation."""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# With (?U), \s matches all Unicode whitespace, including non-breaking spaces.
_FULL_NAME_PATTERN = r"(?Us)^\s*+(\S++)\s++(.*\S)"


def label(code: Column, labels: Mapping[str, str] | Mapping[int, str]) -> Column:
    """Look up the label for a code, returning null for unknown codes."""
    # Spark constant-folds this into one map literal, which is faster to build than a column per entry.
    label_map = F.from_json(F.lit(json.dumps(dict(labels))), "map<string, string>")
    return F.try_element_at(label_map, code.cast("string"))


def split_full_name(full_name: Column) -> dict[str, Column]:
    """Split into `first_name` (first word) and `last_name` (the rest); both null for a single word."""
    return {
        part: F.nullif(
            F.regexp_extract(full_name, _FULL_NAME_PATTERN, group), F.lit("")
        )
        for group, part in enumerate(("first_name", "last_name"), start=1)
    }


def lenient(text: Column) -> Column:
    """Trim trailing spaces and apply a case- and accent-insensitive collation."""
    return F.collate(F.rtrim(text), "UNICODE_CI_AI")
