"""Derive a post's teacher, tags and facet labels from its taxonomy terms."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoprelay.codes import TAG_TAXONOMY
from shoprelay.functions.text import label

Facets = Mapping[str, Mapping[int, str]]


def get_child_terms(terms: DataFrame, taxonomy: DataFrame, parent_id: int) -> DataFrame:
    """Return the direct child terms of a parent, without duplicates."""
    child_ids = taxonomy.filter(F.col("parent") == parent_id).select("term_id")
    return terms.join(child_ids, "term_id", "left_semi")


def get_linked_terms(
    links: DataFrame, taxonomy: DataFrame, terms: DataFrame, teacher_parent_id: int
) -> DataFrame:
    """Return the links to a teacher (`is_teacher`) or tag (`is_tag`), joined to their terms."""
    term_flags = taxonomy.select(
        "term_taxonomy_id",
        "term_id",
        (F.col("parent") == teacher_parent_id).alias("is_teacher"),
        (F.col("taxonomy") == TAG_TAXONOMY).alias("is_tag"),
    )
    # Join the lookups separately: Spark knows each is small but overestimates the size of their join.
    matched_links = links.join(
        term_flags.filter("is_teacher OR is_tag"), "term_taxonomy_id"
    )
    return matched_links.join(terms, "term_id")


def get_lowest_id_teacher(linked_terms: DataFrame) -> DataFrame:
    """Return the lowest teacher term ID for each object that has a teacher."""
    teachers = linked_terms.filter("is_teacher")
    return teachers.groupBy("object_id").agg(F.min("term_id").alias("teacher_id"))


def aggregate_teacher_and_tags(linked_terms: DataFrame) -> DataFrame:
    """Return each object's lowest teacher ID and its ';'-delimited tag names, ordered by term ID.

    Duplicate links produce duplicate tags. They are pre-aggregated into counts, so the list
    collected for an object never has more entries than there are terms.
    """
    term_counts = linked_terms.groupBy("object_id", "term_id", "name").agg(
        F.bool_or("is_teacher").alias("is_teacher"),
        F.count_if("is_tag").cast("int").alias("times"),
    )
    repeated_names = F.array_join(F.array_repeat("name", F.col("times")), ";")
    tag_struct = F.when(
        F.col("times") > 0, F.struct("term_id", repeated_names.alias("names"))
    )
    tags = F.sort_array(F.collect_list(tag_struct))
    return term_counts.groupBy("object_id").agg(
        F.min(F.when(F.col("is_teacher"), F.col("term_id"))).alias("teacher_id"),
        F.when(F.size(tags) > 0, F.array_join(tags["names"], ";")).alias("tags"),
    )


def facet_labels(links: DataFrame, facets: Facets) -> DataFrame:
    """Return one column per facet with the label of each object's highest linked ID in that facet."""
    taxonomy_id = F.col("term_taxonomy_id")
    facet_ids = sorted({code for labels in facets.values() for code in labels})
    facet_cols = [
        label(F.max(F.when(taxonomy_id.isin(*labels), taxonomy_id)), labels).alias(
            facet
        )
        for facet, labels in facets.items()
    ]
    return (
        links.filter(taxonomy_id.isin(*facet_ids)).groupBy("object_id").agg(*facet_cols)
    )


def owner_post_id(post_id_col: str) -> Column:
    """Return the ID of the post that supplies the teacher and tags: the parent, or else the post."""
    return F.when(F.col("post_parent") != 0, F.col("post_parent")).otherwise(
        F.col(post_id_col)
    )
