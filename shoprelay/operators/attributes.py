"""Turning key/value rows (meta_id, owner_id, meta_key, meta_value) into columns.

A key can be stored several times for one owner. Every pivot is a single aggregation, so repeats
are reduced before the shuffle, however many of them one owner has.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _identity(text: Column) -> Column:
    return text


@dataclass(frozen=True)
class Attribute:
    """A meta key, the parser for its value (`read`), and the default for a missing key (`absent`)."""

    key: str
    read: Callable[[Column], Column] = _identity
    absent: str | int | bool | None = None


def pivot_greatest(
    meta: DataFrame, owner_col: str, keys: Mapping[str, str]
) -> DataFrame:
    """Pivot to one row per owner, taking each key's maximum string value in code point order."""
    key = F.col("meta_key")
    value = F.col("meta_value")
    return (
        meta.filter(key.isin(*keys.values()))
        .groupBy(F.col("owner_id").alias(owner_col))
        .agg(
            *[
                F.max(F.when(key == meta_key, value)).alias(name)
                for name, meta_key in keys.items()
            ]
        )
    )


def pivot_latest(
    meta: DataFrame, owner_col: str, attributes: Mapping[str, Attribute]
) -> DataFrame:
    """Pivot to one row per owner, taking each attribute's latest value, even if it is null.

    Pass the result, or a left join to it, through `fill_missing_attributes`. Values are parsed
    before grouping so that Spark can use hash aggregation for numbers; strings would require a sort.
    """
    key = F.col("meta_key")
    parsers = list(dict.fromkeys(attribute.read for attribute in attributes.values()))
    parsed_columns = {
        f"_read_{index}": F.when(
            key.isin(*[a.key for a in attributes.values() if a.read is parser]),
            parser(F.col("meta_value")),
        )
        for index, parser in enumerate(parsers)
    }
    select_exprs = []
    for name, attribute in attributes.items():
        select_exprs.append(f"_read_{parsers.index(attribute.read)} AS {name}")
        select_exprs.append(
            f"IF(meta_key = {attribute.key!r}, meta_id, NULL) AS _written_{name}"
        )
    return (
        meta.filter(
            key.isin(*sorted({attribute.key for attribute in attributes.values()}))
        )
        .withColumns(parsed_columns)
        .selectExpr(f"owner_id AS {owner_col}", *select_exprs)
        .groupBy(owner_col)
        .agg(*latest_value_aggs(attributes))
    )


def latest_value_aggs(attributes: Iterable[str]) -> list[Column]:
    """Return the aggregate expressions that merge multiple `pivot_latest` rows for an owner."""
    templates = (
        "max_by({0}, _written_{0}) AS {0}",
        "max(_written_{0}) AS _written_{0}",
        "bool_or(_written_{0} IS NOT NULL) AS _has_{0}",
    )
    return [
        F.expr(template.format(name)) for name in attributes for template in templates
    ]


def fill_missing_attributes(
    df: DataFrame, attributes: Mapping[str, Attribute]
) -> DataFrame:
    """Fill attributes that were never stored with their `absent` default, preserving stored nulls."""
    filled_columns = {
        name: F.expr(f"IF(_has_{name}, {name}, {attribute.absent!r})")
        for name, attribute in attributes.items()
        if attribute.absent is not None
    }
    helper_columns = [
        f"_{prefix}_{name}" for prefix in ("written", "has") for name in attributes
    ]
    return df.withColumns(filled_columns).drop(*helper_columns)


def pivot_to_map(meta: DataFrame) -> DataFrame:
    """Build an `attributes` map of each key's latest value per owner. `n_rows` includes duplicates."""
    latest = (
        meta.filter("meta_key IS NOT NULL")
        .groupBy("owner_id", "meta_key")
        .agg(
            F.max_by("meta_value", "meta_id").alias("meta_value"),
            F.count("*").alias("n_rows"),
        )
    )
    entries = F.sort_array(F.collect_list(F.struct("meta_key", "meta_value")))
    # An owner's keys are now unique and spread across partitions, so map-side aggregation saves nothing.
    return (
        latest.repartition("owner_id")
        .groupBy("owner_id")
        .agg(
            F.map_from_entries(entries).alias("attributes"),
            F.sum("n_rows").alias("n_rows"),
        )
    )
