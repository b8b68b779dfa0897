"""Corpus-wide removal of lines that are exact or near duplicates of an earlier line.

Near duplicates are found with a word-level deletion-neighbourhood join (Bocek et al., "Fast
Similarity Search in Large Dictionaries", 2007). A variant of a line is made by deleting words, each
either dropped outright or replaced by a gap placeholder. Two lines are within k edits if and only
if they share a variant whose gaps, plus the words dropped from both lines, total at most k. Each
variant therefore only needs to track its earliest lines, however many lines share it, and groups
are never expanded into all pairs.

Only built-in Spark functions are used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoprelay.llm.frames import (
    CheckpointStore,
    split_code_points,
    materialize_result,
    bind_once,
    with_joined_columns,
)
from shoprelay.operators.joins import lookup_join
from shoprelay.operators.thinning import apply_bloom_filter

# Converts a line to the tokens used for edit distance, joined by single spaces.
LineNormaliser = Callable[[Column], Column]

_GAP = ""  # Safe as a placeholder because words are never empty.


def dedup_lines(
    docs: DataFrame,
    max_edits: int = 1,
    max_percent: int = 33,
    by_character: bool = False,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove duplicate lines from each row's text and add counts of the lines removed.

    Text is split on line feeds, and lines are ordered by `key`, then by position. They are compared
    as sequences of words separated by spaces, tabs or carriage returns. A line is removed if an
    earlier line, retained or not, has the same words (`n_exact_lines`), or if the two differ by at
    most `max_edits` word insertions, deletions or substitutions covering at most `max_percent` of
    each line's characters (`n_near_lines`). The same rule applies to lines of any length: "Page 2"
    is a near duplicate of "Page 1", but "No" is not one of "Yes". Other lines are unchanged.

    A line of n words has about (2n) ** max_edits variants, so keep `max_edits` small.
    With `by_character`, each character and each word separator is treated as a word instead.

    Blank lines are always retained. Null text stays null, and text with all lines removed becomes
    empty. Null keys sort first. Rows with the same key are ordered by a hash of their text; if that
    also matches, they are treated as one document and get the same result. Other columns pass
    through, except that existing columns with the same names as the two counts are replaced. Empty
    input produces empty output.
    """
    if min(max_edits, max_percent) < 0:
        raise ValueError("max_edits and max_percent must not be negative")
    identity = F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("version"))
    texts = docs.select(identity.alias("doc"), F.col(text).alias("text"))
    normalise = _to_spaced_characters if by_character else _normalise_whitespace

    with CheckpointStore(docs.sparkSession) as checkpoints:
        lines = checkpoints.table(_fingerprint_lines(texts, normalise, max_edits))
        lines = lines.filter("NOT is_blank")
        first_occurrences = checkpoints.table(
            lines.groupBy("hash_a", "hash_b").agg(
                F.min("place").alias("first"),
                F.count("*").alias("copies"),
                F.any_value("anchors").alias("anchors"),
            )
        )
        duplicate_hashes = first_occurrences.filter("copies > 1").select(
            "hash_a", "hash_b", "first"
        )
        exact_duplicates = lookup_join(
            lines, duplicate_hashes, "hash_a", "hash_b", how="inner"
        ).filter("place != first")
        removals = exact_duplicates.select("place.*", F.lit(False).alias("is_near"))
        if max_edits:
            candidates = _find_candidate_lines(
                texts, normalise, first_occurrences, checkpoints
            )
            char_budget = F.expr(
                f"length(concat_ws('', words)) * {max_percent}L DIV 100"
            )
            near_duplicates = _find_near_duplicate_lines(
                candidates.withColumn("room", char_budget), max_edits, checkpoints
            )
            removals = removals.union(near_duplicates.select("place.*", F.lit(True)))
        removals = removals.groupBy("doc").agg(
            F.collect_set("number").alias("numbers"),
            F.count_if("is_near").alias("n_near"),
        )
        removals = materialize_result(removals)

    def build_output_columns(removal: Column) -> dict[str, Column]:
        return {
            text: F.when(removal.isNull(), F.col(text)).otherwise(
                _without(text, removal.numbers)
            ),
            "n_exact_lines": F.zeroifnull(
                F.array_size(removal.numbers) - removal.n_near
            ),
            "n_near_lines": F.zeroifnull(removal.n_near),
        }

    return with_joined_columns(docs, removals, {"doc": identity}, build_output_columns)


def _prefiltered_join(
    large_df: DataFrame,
    small_df: DataFrame,
    join_key: str,
    checkpoints: CheckpointStore,
) -> DataFrame:
    """Run a selective inner join, using a Bloom filter to drop unmatched rows before the shuffle."""
    small_df = checkpoints.table(small_df)
    prefiltered_df = apply_bloom_filter(
        large_df, F.col(join_key), small_df.select(join_key), small_df.count()
    )
    return prefiltered_df.join(small_df.hint("merge"), join_key)


def _without(text: str, line_numbers: Column) -> Column:
    """Return the text with the given zero-based line numbers removed."""

    def filter_lines(lines: Column) -> Column:
        retained_numbers = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.transform(
            retained_numbers, lambda line_number: F.get(lines, line_number)
        )

    return F.array_join(bind_once(F.split(text, "\n"), filter_lines), "\n")


def _normalise_whitespace(line: Column) -> Column:
    """Trim the line and collapse its whitespace. Most lines are already clean and skip the regex."""
    needs_trim = line.startswith(" ") | line.endswith(" ")
    needs_normalising = (
        needs_trim | line.contains("  ") | line.contains("\t") | line.contains("\r")
    )
    return F.when(
        needs_normalising, F.trim(F.regexp_replace(line, "[ \t\r]+", " "))
    ).otherwise(line)


def _to_spaced_characters(line: Column) -> Column:
    """Join the line's characters with single spaces, encoding each word separator as a tab."""
    return F.array_join(
        split_code_points(
            F.replace(_normalise_whitespace(line), F.lit(" "), F.lit("\t"))
        ),
        " ",
    )


def _fingerprint_lines(
    texts: DataFrame, normalise: LineNormaliser, max_edits: int
) -> DataFrame:
    """Return each line's location (`place`), 128-bit hash, `anchors` and `is_blank` flag."""
    n_spaces = F.octet_length("line") - F.octet_length(F.replace("line", F.lit(" ")))
    lines = (
        texts.select("doc", F.posexplode(F.split("text", "\n")).alias("number", "line"))
        .select(
            F.struct("doc", "number").alias("place"),
            normalise(F.col("line")).alias("line"),
        )
        .withColumn("n_words", n_spaces + 1)
    )
    return lines.select(
        "place",
        F.xxhash64("line").alias("hash_a"),
        F.xxhash64(F.lit(1), "line").alias("hash_b"),
        _compute_anchor_hashes(F.col("line"), F.col("n_words"), max_edits).alias(
            "anchors"
        ),
        (F.col("line") == "").alias("is_blank"),
    )


def _compute_anchor_hashes(line: Column, n_words: Column, max_edits: int) -> Column:
    """Hash line segments into blocking keys. Lines within `max_edits` share at least one key.

    By the pigeonhole principle, one of max_edits + 1 disjoint segments of the shorter line has no
    edits: the prefix, the suffix, or an inner segment, which may be shifted. Segment width is
    rounded down to a power of two, so each line needs hashes for at most two widths.
    """

    def get_segment_width(length: Column) -> Column:
        words_per_segment = (length / (max_edits + 1)).cast("long")
        return F.least(
            words_per_segment, F.pow(F.lit(2), F.length(F.bin(words_per_segment)) - 1)
        ).cast("int")

    def take_words(text: Column, count: Column) -> Column:
        return F.call_function("substring_index", text, F.lit(" "), count)

    def hash_segments(width: Column) -> Column:
        segments = [
            (0, take_words(line, width)),
            (max_edits, take_words(line, -width)),
        ] + [
            (i, take_words(take_words(line, (i + 1) * width + shift), -width))
            for i in range(1, max_edits)
            for shift in range(-max_edits, max_edits + 1)
        ]
        return F.array(*[F.xxhash64(F.lit(i), segment) for i, segment in segments])

    max_width = get_segment_width(n_words)
    min_width = get_segment_width(F.greatest(n_words - max_edits, F.lit(0)))
    return F.array_union(
        hash_segments(max_width),
        F.when(min_width < max_width, hash_segments(min_width)).otherwise(F.array()),
    )


def _find_candidate_lines(
    texts: DataFrame,
    normalise: LineNormaliser,
    first_occurrences: DataFrame,
    checkpoints: CheckpointStore,
) -> DataFrame:
    """Return the `words` of distinct lines that share an anchor, with a `line` ID in corpus order.

    Other lines cannot have a near duplicate, so their variants need not be generated.
    """
    line_anchors = first_occurrences.select(
        F.col("first").alias("place"), F.explode("anchors").alias("anchor")
    )
    shared_anchors = (
        line_anchors.groupBy("anchor").count().filter("count > 1").select("anchor")
    )
    locations = _prefiltered_join(
        line_anchors, shared_anchors, "anchor", checkpoints
    ).select("place.*")
    line_numbers_by_doc = locations.groupBy("doc").agg(
        F.collect_set("number").alias("numbers")
    )
    candidate_docs = _prefiltered_join(
        texts, line_numbers_by_doc, "doc", checkpoints
    ).withColumn("lines", F.split("text", "\n"))

    def extract_line(line_number: Column) -> Column:
        location = F.struct("doc", line_number.alias("number"))
        return F.struct(
            location.alias("place"), F.get("lines", line_number).alias("raw")
        )

    lines = checkpoints.table(
        candidate_docs.select(F.inline(F.transform("numbers", extract_line)))
    )
    sorted_lines = (
        lines.repartitionByRange("place").distinct().sortWithinPartitions("place")
    )
    indexed_lines = checkpoints.table(
        sorted_lines.withColumn("line", F.monotonically_increasing_id())
    )
    return indexed_lines.select(
        "line", "place", F.split(normalise(F.col("raw")), " ").alias("words")
    )


def _is_editable() -> Column:
    """Check that `word` is not a gap and fits the remaining character budget (`room`)."""
    return F.length("word").between(1, F.col("room"))


def _delete_one_word(partial_variants: DataFrame) -> DataFrame:
    """Expand each partial variant by deleting one more word, both with and without a gap."""
    tokens = partial_variants.select("*", F.posexplode("words").alias("at", "word"))
    tokens = tokens.filter(_is_editable()).withColumn("gone", F.explode(F.lit([0, 1])))
    remaining_words = F.concat(
        F.slice("words", 1, F.col("at")),
        F.array_repeat(F.lit(_GAP), 1 - F.col("gone")),
        F.slice("words", F.col("at") + 2, F.size("words")),
    )
    return tokens.select(
        "line",
        remaining_words.alias("words"),
        (F.col("room") - F.length("word")).alias("room"),
        (F.col("vanished") + F.col("gone")).alias("vanished"),
        (F.col("edits") + 1).alias("edits"),
    ).distinct()


def _generate_deletion_variants(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return each line's `variant` hashes, with counts of `edits` and dropped words (`vanished`).

    A variant's hash is the XOR of the hashes of its (word, position) pairs. A cumulative XOR thus
    applies the final deletion at every position in linear time, without materializing the variants.
    """
    frontier = lines.selectExpr("line", "words", "room", "0 AS vanished", "0 AS edits")
    partial_variants = frontier
    for _ in range(max_edits - 1):
        frontier = _delete_one_word(frontier)
        partial_variants = partial_variants.union(frontier)

    tokens = (
        partial_variants.withColumn("draft", F.xxhash64("words"))
        .repartition("line", "draft")
        .selectExpr("* EXCEPT (words)", "posexplode(words) AS (at, word)")
        .withColumns(
            {
                "stays": F.xxhash64("word", "at"),
                "moves": F.xxhash64("word", F.col("at") - 1),
                "is_word": _is_editable(),
            }
        )
        .drop("word")
    )
    position_window = Window.partitionBy("line", "draft").orderBy("at")
    cumulative_window = position_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = position_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    tokens = tokens.withColumns(
        {
            "whole": F.bit_xor("stays").over(full_window),
            "all_moved": F.bit_xor("moves").over(full_window),
            "put_back": F.bit_xor(F.expr("stays ^ moves")).over(cumulative_window),
            "gap": F.xxhash64(F.lit(_GAP), "at"),
        }
    )
    variants = tokens.selectExpr(
        "line",
        """stack(3,
            IF(edits = 0 AND at = 0, whole, NULL), 0, 0,
            IF(is_word, whole ^ stays ^ gap, NULL), edits + 1, vanished,
            IF(is_word, all_moved ^ put_back ^ stays, NULL), edits + 1, vanished + 1
        ) AS (variant, edits, vanished)""",
    )
    return variants.filter("variant IS NOT NULL")


def _find_near_duplicate_lines(
    lines: DataFrame, max_edits: int, checkpoints: CheckpointStore
) -> DataFrame:
    """Return the location (`place`) of each line that is within `max_edits` of an earlier line."""
    variants = checkpoints.table(_generate_deletion_variants(lines, max_edits))
    earliest_by_budget = [
        F.min(F.when(F.col("vanished") <= edit_budget, F.col("line")))
        for edit_budget in range(max_edits + 1)
    ]
    shared_variants = (
        variants.groupBy("variant")
        .agg(
            F.array(*earliest_by_budget).alias("earliest"),
            F.max("line").alias("latest"),
        )
        .filter(F.col("earliest")[max_edits] < F.col("latest"))
    )
    pairs = (
        _prefiltered_join(variants, shared_variants, "variant", checkpoints)
        .select("line", F.get("earliest", max_edits - F.col("edits")).alias("earlier"))
        .filter("earlier < line")
        .distinct()
    )
    earlier_lines = lines.selectExpr("line AS earlier", "words AS earlier_words")
    pairs = lookup_join(
        pairs.join(lines, "line"), earlier_lines, "earlier", how="inner"
    )
    return (
        filter_by_edit_distance(pairs, "words", "earlier_words", max_edits)
        .select("place")
        .distinct()
    )


def filter_by_edit_distance(
    pairs: DataFrame, left: str, right: str, max_edits: int
) -> DataFrame:
    """Keep rows whose `left` and `right` arrays have an edit distance of at most `max_edits`.

    For each edit count, computes the furthest-reaching position on each diagonal of the distance
    matrix (Ukkonen, 1985), which takes time linear in the array length.
    """

    def extend_diagonal(diagonal: int, start: Column) -> Column:
        def is_mismatch(index: Column) -> Column:
            return F.coalesce(
                F.get(left, index) != F.get(right, index + diagonal), F.lit(True)
            )

        return F.array_min(
            F.filter(F.sequence(start, F.greatest(start, F.size(left))), is_mismatch)
        )

    pairs = pairs.withColumn("reach", F.array(extend_diagonal(0, F.lit(0))))
    for edits in range(1, max_edits + 1):
        furthest_positions = []
        for diagonal in range(-edits, edits + 1):
            lower_reach, same_reach, upper_reach = (
                F.get("reach", diagonal + edits + offset) for offset in (-2, -1, 0)
            )
            furthest_positions.append(
                extend_diagonal(
                    diagonal, F.greatest(lower_reach, same_reach + 1, upper_reach + 1)
                )
            )
        pairs = pairs.withColumn("reach", F.array(*furthest_positions))
    final_reach = F.get("reach", F.size(right) - F.size(left) + max_edits)
    return pairs.filter(final_reach >= F.size(left)).drop("reach")
