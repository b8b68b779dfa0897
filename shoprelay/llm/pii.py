"""Pseudonymise PII with keyed, format-preserving surrogates, using only built-in Spark functions.

Each entity maps to one surrogate across the corpus, regardless of the case or spacing of its
mentions, and no two entities share a surrogate. A surrogate preserves the script, the positions of
vowels, digits and punctuation, the case, check digit validity and the gender of a name.
"""

from __future__ import annotations

import hmac

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoprelay.llm.entities import (
    classify_mention,
    extract_labelled_secrets,
    may_have_mentions,
    build_mention_pattern,
    get_entity_type_field,
)
from shoprelay.llm.frames import (
    CheckpointStore,
    split_code_points,
    materialize_result,
    bind_once,
    with_joined_columns,
)
from shoprelay.llm.names import (
    GIVEN_NAMES,
    NameLists,
    extract_full_names,
    infer_gender,
    explode_name_words,
)
from shoprelay.llm.surrogates import draw
from shoprelay.operators.joins import lookup_join

_MAX_ATTEMPTS = 40
_ENTITY_KEY_COLUMNS = ["kind", "value"]


def replace_pii(
    docs: DataFrame,
    secret: bytes,
    given_names: NameLists = GIVEN_NAMES,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Replace PII throughout each text and add a `surrogates` column with each one's kind and text.

    Detects emails, phone, card and account numbers, national ids, IP addresses, secrets, and names
    that follow a title or start with one of `given_names`, which are listed by script and gender. A
    listed given name is replaced by another from the same list. Any other surrogate is regenerated
    until it collides with neither another surrogate nor an entity in the corpus. A surrogate is
    lengthened only when its format has no unused values left. An unlisted given name takes the most
    common gender among its mentions, falling back to its suffix. Note that `secret` is visible in
    query plans and event logs.

    Texts without entities, including null and empty ones, are returned unchanged with no surrogates.
    The key is only used to distribute the work, so it may be null or duplicated; identical texts
    get identical results. Other columns pass through, except one named `surrogates`. Empty input
    gives empty output.
    """
    doc_key = F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("version"))
    secrets = extract_labelled_secrets(F.col(text))
    names = extract_full_names(F.col(text), given_names)
    # Prefilter so that only texts that may contain PII are fully scanned and shuffled for the join.
    is_candidate = may_have_mentions(F.col(text), names)
    candidate_docs = docs.filter(is_candidate)
    clean_docs = docs.filter(~is_candidate)

    # Checkpoints holding the original values are deleted on exit; the persisted result has no raw PII.
    with CheckpointStore(docs.sparkSession) as checkpoints:
        extracted = candidate_docs.select(doc_key, text, secrets, names)
        extracted = extracted.toDF("doc", "text", "secrets", "names")
        matches = F.regexp_extract_all(
            "text", build_mention_pattern(extracted.secrets, extracted.names), 0
        )
        extracted = checkpoints.table(
            extracted.select("doc", "names", matches.alias("mentions"))
        )
        name_words = explode_name_words(
            extracted.select("doc", F.explode("names").alias("name")), given_names
        )
        name_words = checkpoints.table(
            name_words.withColumn(
                "value", _lower_preserving_length(F.col("word"))
            ).distinct()
        )
        mentions = checkpoints.table(_places(extracted, name_words))

        entity_mentions = mentions.filter("is_entity")
        surface_forms = checkpoints.table(
            entity_mentions.select(
                "mention", "separators", *_ENTITY_KEY_COLUMNS
            ).distinct()
        )
        entities = (
            surface_forms.select(_ENTITY_KEY_COLUMNS)
            .distinct()
            .join(_resolve_genders(name_words), _ENTITY_KEY_COLUMNS, "left")
        )
        assigned = _assign_surrogates(entities, secret, given_names, checkpoints)
        formatted = _match_mention_format(
            lookup_join(surface_forms, assigned, *_ENTITY_KEY_COLUMNS, how="inner")
        )
        replaced = lookup_join(
            entity_mentions, formatted, "mention", how="inner"
        ).select("doc", "at", "surrogate")
        passthrough = F.expr("struct(NULL AS kind, mention AS text)")
        unchanged = mentions.filter("NOT is_entity").select("doc", "at", passthrough)
        sorted_surrogates = F.sort_array(
            F.collect_list(F.struct("at", "surrogate"))
        ).surrogate
        doc_replacements = materialize_result(
            replaced.union(unchanged).groupBy("doc").agg(sorted_surrogates.alias("all"))
        )

    def build_output_columns(match: Column) -> dict[str, Column]:
        segments = F.split(
            text,
            bind_once(secrets, lambda values: build_mention_pattern(values, names)),
        )
        interleaved = F.zip_with(
            segments, match["all"]["text"], lambda a, b: F.concat_ws("", a, b)
        )
        surrogates = F.filter(
            match["all"], lambda replacement: replacement.kind.isNotNull()
        )
        return {
            text: F.when(match.isNull(), F.col(text)).otherwise(
                F.array_join(interleaved, "")
            ),
            "surrogates": F.coalesce(surrogates, F.array()),
        }

    rewritten_docs = with_joined_columns(
        candidate_docs, doc_replacements, {"doc": doc_key}, build_output_columns
    )
    return rewritten_docs.union(clean_docs.withColumn("surrogates", F.array()))


def _places(extracted: DataFrame, name_words: DataFrame) -> DataFrame:
    """Return one row per `mention` with its `kind` and normalised `value` (lowercase, no separators).

    A capitalised word is flagged `is_entity` only if it is part of a name in the same document.
    """
    mentions = extracted.select(
        "doc", F.posexplode("mentions").alias("at", "mention")
    ).distinct()
    classified = (
        mentions.withColumn("kind", classify_mention(F.col("mention")))
        .withColumn("separators", get_entity_type_field(F.col("kind"), "separators"))
        .withColumn(
            "value",
            _lower_preserving_length(F.expr("translate(mention, separators, '')")),
        )
    )
    name_lookup = name_words.select(
        "doc", "value", F.lit(True).alias("is_named")
    ).distinct()
    is_entity = F.expr("kind != 'name' OR is_named IS NOT NULL")
    return lookup_join(classified, name_lookup, "doc", "value").withColumn(
        "is_entity", is_entity
    )


def _lower_preserving_length(text: Column) -> Column:
    """Lowercase the text without changing its length."""
    return F.array_join(
        F.transform(split_code_points(text), lambda c: F.left(F.lower(c), F.lit(1))), ""
    )


def _resolve_genders(name_words: DataFrame) -> DataFrame:
    """Return the `gender` of each entity that appears as a given name anywhere in the corpus."""
    gender = F.coalesce(
        F.mode("gender", deterministic=True), infer_gender(F.col("value"))
    )
    name_genders = (
        name_words.filter("is_given").groupBy("value").agg(gender.alias("gender"))
    )
    return name_genders.withColumn("kind", F.lit("name"))


def _build_name_rotation(given_names: NameLists, secret: bytes) -> dict[str, str]:
    """Map each given name to the next one in its list, in a cyclic order keyed by the secret."""
    successors: dict[str, str] = {}
    for names in given_names.values():
        cycle = {name.lower() for name in names} - successors.keys()
        cycle = sorted(
            cycle, key=lambda name: hmac.digest(secret, name.encode(), "sha256")
        )
        if len(cycle) < 2:
            raise ValueError("each list of given names needs two names of its own")
        successors |= zip(cycle, cycle[1:] + cycle[:1])
    return successors


def _assign_surrogates(
    entities: DataFrame,
    secret: bytes,
    given_names: NameLists,
    checkpoints: CheckpointStore,
) -> DataFrame:
    """Assign each entity a unique `surrogate`. On collision, the smallest value keeps it; others retry."""
    successors = _build_name_rotation(given_names, secret)
    names, replacements = (
        F.lit(list(values)) for values in (successors, successors.values())
    )
    name_map = F.map_from_arrays(
        names.cast("array<string>"), replacements.cast("array<string>")
    )
    assigned = entities.sparkSession.range(1).select(
        F.lit("name").alias("kind"), F.explode(name_map).alias("value", "surrogate")
    )
    originals = entities.selectExpr("kind", "value AS surrogate")
    pending = entities.join(assigned, _ENTITY_KEY_COLUMNS, "left_anti")
    for attempt in range(_MAX_ATTEMPTS):
        candidates = checkpoints.table(draw(pending, secret, attempt))
        if candidates.isEmpty():
            return assigned
        reserved = originals.union(assigned.select("kind", "surrogate"))
        available = candidates.join(reserved, ["kind", "surrogate"], "left_anti")
        accepted = checkpoints.table(
            available.groupBy("kind", "surrogate").agg(F.min("value").alias("value"))
        )
        assigned = assigned.unionByName(accepted)
        pending = candidates.drop("surrogate").join(
            accepted, _ENTITY_KEY_COLUMNS, "left_anti"
        )
    raise RuntimeError(
        f"some entities found no free surrogate in {_MAX_ATTEMPTS} attempts"
    )


def _match_mention_format(surface_forms: DataFrame) -> DataFrame:
    """Return each `mention` with a (kind, text) `surrogate` that matches its case and separators."""
    separators = F.col("separators")

    def format_char(char: Column, index: Column) -> Column:
        stripped_prefix = F.call_function(
            "translate", F.left("mention", index), separators, F.lit("")
        )
        new_char = F.get(
            "letters",
            F.when(separators == "", index).otherwise(F.length(stripped_prefix)),
        )
        cased_char = F.when(char == F.lower(char), new_char).otherwise(
            F.upper(new_char)
        )
        return F.when(separators.contains(char), char).otherwise(cased_char)

    overflow = F.substr("surrogate", F.length("value") + 1)
    text = F.concat(
        F.array_join(F.transform(split_code_points(F.col("mention")), format_char), ""),
        overflow,
    )
    is_name = F.col("kind") == "name"
    words = F.translate("surrogate", "-", " ")
    text = (
        F.when(is_name & (F.col("mention") == F.upper("mention")), F.upper("surrogate"))
        .when(is_name & words.contains(" "), F.translate(F.initcap(words), " ", "-"))
        .otherwise(text)
    )
    with_letters = surface_forms.withColumn(
        "letters", split_code_points(F.col("surrogate"))
    )
    return with_letters.select(
        "mention", F.struct("kind", text.alias("text")).alias("surrogate")
    )
