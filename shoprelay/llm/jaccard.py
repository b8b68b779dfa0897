"""Exact Jaccard self-join on word shingles, using prefix filtering with multiple global orderings.

Under any global ordering of shingles, two similar sets share a shingle in their prefixes. A pair
must pass this filter under every ordering before it is verified (Rong et al., "Efficient and
Scalable Processing of String Similarity Join", 2013). The first ordering, by ascending frequency,
generates the candidate pairs; the others are seeded hash orderings.

When only connected components are needed, sets that are already connected need no comparison. The
sets in a bucket (those sharing a prefix shingle) are first compared with a single leader, which
connects a cluster of near-duplicates in linear time. Only sets that remain disconnected are then
compared pairwise.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoprelay.llm.frames import (
    CheckpointStore,
    materialize_result,
    get_unused_column_name,
    text_or_empty,
    with_joined_columns,
)
from shoprelay.llm.shingles import build_shingle_sets
from shoprelay.operators.graph import connected_components
from shoprelay.operators.joins import lookup_join, semi_join

# For pairwise comparison, each bucket is split into tiles of roughly this many sets.
_TILE_SIZE = 256


@dataclass(frozen=True)
class JaccardLinks:
    """Result of the similarity join.

    Rows with identical shingle sets form an equivalence class, so exact duplicates are never paired.

    `members` holds each row's key, `n_shingles`, `class_id` and `n_links` to other rows.
    `pairs` holds one row per linked class pair: `class_a`, `class_b`, `n_common` and `similarity`.
    """

    members: DataFrame
    pairs: DataFrame


def find_jaccard_links(
    docs: DataFrame,
    width: int = 5,
    percent: int = 75,
    n_orders: int = 3,
    key: str = "doc_id",
    text: str = "text",
) -> JaccardLinks:
    """Find all pairs of distinct shingle sets that meet the similarity threshold.

    Shingling, the threshold and edge cases are handled as in `find_jaccard_components`.

    A class is identified by its smallest key, and `class_a` is the smaller ID, with nulls last. A
    key with multiple texts can identify multiple classes. A row without shingles is its own class.

    A cluster of n distinct near-duplicates has up to n (n - 1) / 2 links, which are computed in
    tiles. `find_jaccard_components` connects such a cluster in linear time, so prefer it when only
    the components are needed.
    """
    with CheckpointStore(docs.sparkSession) as checkpoints:
        shingled_docs, similarity_join = _prepare_join(
            docs, width, percent, n_orders, key, text, checkpoints
        )
        classes = similarity_join.sets.select(
            "node", F.struct("first", "copies", "fingerprint")
        )
        links = lookup_join(
            similarity_join.links(), classes.toDF("node", "a"), "node", how="inner"
        )
        links = checkpoints.table(
            lookup_join(links, classes.toDF("partner", "b"), "partner", how="inner")
        )
        pairs = links.select(
            F.least("a.first", "b.first")["key"].alias("class_a"),
            F.greatest("a.first", "b.first")["key"].alias("class_b"),
            "n_common",
            "similarity",
        )

        endpoints = links.selectExpr(
            "stack(2, a.fingerprint, b.copies, b.fingerprint, a.copies)"
        )
        neighbor_counts = (
            endpoints.toDF("fingerprint", "n")
            .groupBy("fingerprint")
            .agg(F.sum("n").alias("n"))
        )
        class_lookup = similarity_join.sets.join(
            neighbor_counts, "fingerprint", "left"
        ).select(
            "fingerprint",
            F.struct(
                "first.key", F.expr("copies - 1 + zeroifnull(n) AS n_links")
            ).alias("class"),
        )
        members = _with_class_id(
            shingled_docs,
            class_lookup,
            F.struct("key", F.lit(0).cast("long").alias("n_links")),
        )
        class_id = F.col("class.key").alias("class_id")
        members = members.select(
            F.col("key").alias(key), "n_shingles", class_id, "class.n_links"
        )
        return JaccardLinks(materialize_result(members), materialize_result(pairs))


def find_jaccard_components(
    docs: DataFrame,
    width: int = 5,
    percent: int = 75,
    n_orders: int = 3,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's integer `key`, `n_shingles`, `component_id` and `component_size`.

    Text is tokenized on ASCII whitespace, with A to Z lowercased. A document's shingle set holds its
    distinct n-grams of `width` words, as 64-bit hashes; a shorter text yields one shingle. Two
    documents are linked if their intersection is at least `percent` percent of their union.
    `component_id` is the smallest key in the row's connected component and `component_size` is the
    component's row count, both including the row itself.

    Null or blank text has no shingles and is never linked. Rows with duplicate keys and fully
    duplicated rows count as separate documents. Rows with a null key are included, but null is the
    component ID only if the component has no other key. Other columns are ignored, and empty input
    produces empty output.
    """
    components = _assign_components(docs, width, percent, n_orders, key, text)
    component_id = F.col("first.key").alias("component_id")
    return components.select(
        F.col("key").alias(key), "n_shingles", component_id, "component_size"
    )


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    percent: int = 75,
    n_orders: int = 3,
    key: str = "doc_id",
    text: str = "text",
    originals: DataFrame | None = None,
) -> DataFrame:
    """Keep the full row with the smallest key in each component of `find_jaccard_components`.

    Ties between rows with that key are broken by hash.

    Line-level deduplication can leave duplicate documents looking dissimilar. If `originals` (the
    texts before line removal) is given, a row is also dropped when its original is in the same
    component as the original of a smaller key in `docs`. A key with multiple originals is dropped
    only if this holds for all of them. Rows with a null key or no original are evaluated on their
    current text only.
    """
    components = _assign_components(docs, width, percent, n_orders, key, text)
    representatives = components.filter("key <=> first.key AND version = first.version")
    join_keys = _identity_columns(key, text)
    count_col = get_unused_column_name(docs, "n_rows")
    counts = representatives.groupBy(*join_keys).agg(
        F.least(F.count("*"), F.max("component_size")).alias("n")
    )
    counts = materialize_result(counts)
    deduplicated = with_joined_columns(
        docs, counts, join_keys, lambda match: {count_col: match.n}
    ).filter(F.col(count_col) > 0)
    if not counts.filter("n > 1").isEmpty():
        tiebreak_window = Window.partitionBy(*join_keys.values()).orderBy(
            F.xxhash64(F.to_json(F.struct("*")))
        )
        unique_rows = deduplicated.filter(F.col(count_col) == 1)
        tied_rows = deduplicated.filter(F.col(count_col) > 1)
        ranked = tied_rows.withColumn(count_col, F.row_number().over(tiebreak_window))
        deduplicated = unique_rows.union(ranked.filter(F.col(count_col) == 1))
    if originals is not None:
        original_components = _assign_components(
            originals, width, percent, n_orders, key, text
        )
        duplicate_keys = materialize_result(
            _find_duplicate_keys(
                original_components, docs.select(join_keys["key"].alias("key"))
            )
        )
        deduplicated = deduplicated.join(
            duplicate_keys.hint("merge"),
            deduplicated[key] == duplicate_keys["key"],
            "left_anti",
        )
    return deduplicated.drop(count_col)


def _find_duplicate_keys(components: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the `keys` that are not the smallest of `keys` in any of their components."""
    members = semi_join(components.select("key", "first"), keys, "key")
    min_keys = members.groupBy("first").agg(F.min("key").alias("key")).select("key")
    return members.select("key").distinct().join(min_keys, "key", "left_anti")


def _identity_columns(key: str, text: str) -> dict[str, Column]:
    return {"key": F.col(key).cast("long"), "version": F.xxhash64(text)}


def _prepare_join(
    docs: DataFrame,
    width: int,
    percent: int,
    n_orders: int,
    key: str,
    text: str,
    checkpoints: CheckpointStore,
) -> tuple[DataFrame, _SimilarityJoin]:
    """Return each row's identity and shingle set, and a join over the distinct sets that may match."""
    if width < 1 or n_orders < 1 or not 0 < percent <= 100:
        raise ValueError(
            "width and n_orders must be positive, and percent from 1 to 100"
        )
    identity_cols = [
        column.alias(name) for name, column in _identity_columns(key, text).items()
    ]
    texts = docs.select(*identity_cols, text_or_empty(text).alias("text"))
    shingled_docs = checkpoints.table(
        build_shingle_sets(texts, width, percent, checkpoints)
    )
    shingled_docs = shingled_docs.withColumn(
        "first", F.struct(F.isnull("key").alias("last"), "key", "version")
    )
    distinct_sets = checkpoints.table(
        _deduplicate_sets(
            shingled_docs.filter("fingerprint IS NOT NULL"), percent, n_orders
        )
    )
    return shingled_docs, _SimilarityJoin(distinct_sets, percent, n_orders, checkpoints)


def _with_class_id(
    shingled_docs: DataFrame, names: DataFrame, default_class: Column
) -> DataFrame:
    """Look up each row's `class` in `names` by fingerprint, using `default_class` if that is null."""
    fingerprinted = lookup_join(
        shingled_docs.filter("fingerprint IS NOT NULL"), names, "fingerprint"
    )
    return fingerprinted.unionByName(
        shingled_docs.filter("fingerprint IS NULL").withColumn("class", default_class)
    )


def _assign_components(
    docs: DataFrame, width: int, percent: int, n_orders: int, key: str, text: str
) -> DataFrame:
    """Return each row's identity and `n_shingles`, with its component's `first` identity and size."""
    with CheckpointStore(docs.sparkSession) as checkpoints:
        shingled_docs, similarity_join = _prepare_join(
            docs, width, percent, n_orders, key, text, checkpoints
        )
        members = similarity_join.sets.join(
            similarity_join.components(), "node", "left"
        )
        members = members.withColumn("root", F.coalesce("root", "node"))
        summary = F.struct(
            F.min("first").alias("first"), F.sum("copies").alias("component_size")
        )
        component_stats = members.groupBy("root").agg(summary.alias("class"))
        class_lookup = lookup_join(
            members.select("fingerprint", "root"), component_stats, "root"
        ).drop("root")
        singleton_class = F.struct(
            "first", F.lit(1).cast("long").alias("component_size")
        )
        labeled_docs = _with_class_id(shingled_docs, class_lookup, singleton_class)
        return materialize_result(
            labeled_docs.select("key", "version", "n_shingles", "class.*")
        )


def _deduplicate_sets(
    shingled_docs: DataFrame, percent: int, n_orders: int
) -> DataFrame:
    """Return one row per distinct shingle set, with a `node` ID and its hash-ordered prefixes."""
    distinct_sets = shingled_docs.groupBy("fingerprint").agg(
        F.min("first").alias("first"),
        F.count("*").alias("copies"),
        F.any_value("n_shingles").alias("size"),
        F.any_value("shingles").alias("shingles"),
    )
    prefix_length = (F.col("size") - F.ceil(F.col("size") * percent / 100) + 1).cast(
        "int"
    )

    def build_prefix(seed: int) -> Column:
        hashes = F.transform("shingles", lambda shingle: F.hash(F.lit(seed), shingle))
        return F.slice(F.sort_array(hashes), 1, prefix_length)

    prefixes = F.array(*map(build_prefix, range(1, n_orders))).cast("array<array<int>>")
    return distinct_sets.withColumns(
        {"node": F.monotonically_increasing_id(), "prefixes": prefixes}
    )


@dataclass(frozen=True)
class _SimilarityJoin:
    """Similarity self-join over distinct shingle sets.

    A posting records that a `shingle` is in the frequency-ordered prefix of a `node`. It also holds
    the set's `size`, the number of shingles from that position to the end of the set (`rest`), and
    the component the node is currently assigned to (`group`).
    """

    sets: DataFrame
    percent: int
    n_orders: int
    steps: CheckpointStore

    def links(self) -> DataFrame:
        """Return each linked (`node`, `partner`) pair once, with `n_common` and `similarity`."""
        postings = self._with_outsiders(self.steps.table(self._postings()))
        return self._verified(self._outsider_pairs(postings))

    def components(self) -> DataFrame:
        """Map each linked `node` to the `root` of its component; root nodes have no row."""
        postings = self.steps.table(self._postings())
        roots = None
        prev_comparisons = float("inf")
        while True:
            leaders = self.steps.table(self._leaders(postings))
            postings_with_leader = lookup_join(
                postings, leaders, "shingle", how="inner"
            )
            followers = postings_with_leader.filter("node != other.node")
            roots = self._connect(followers, roots)
            postings = self._still_apart(followers.drop("other"), roots)
            n_postings, n_comparisons = postings.agg(
                F.count("*"), F.sum("n_outsiders")
            ).first()
            if not n_postings:
                return roots
            # Another leader round only helps while the comparison count is high and dropping quickly.
            if (
                n_comparisons <= _TILE_SIZE * n_postings
                or 2 * n_comparisons > prev_comparisons
            ):
                return self._connect(self._outsider_pairs(postings), roots)
            prev_comparisons = n_comparisons

    def _postings(self) -> DataFrame:
        """Build postings for the frequency-ordered prefixes, excluding shingles unique to one set."""
        node_shingles = self.sets.select(
            "node", "size", F.explode("shingles").alias("shingle")
        )
        shared_shingles = node_shingles.groupBy("shingle").count().filter("count > 1")
        frequency_desc_window = Window.partitionBy("node").orderBy(
            F.desc("count"), "shingle"
        )
        return (
            lookup_join(node_shingles, shared_shingles, "shingle", how="inner")
            .withColumn("rest", F.row_number().over(frequency_desc_window).cast("long"))
            .filter(100 * F.col("rest") >= self.percent * F.col("size"))
            .select("shingle", "node", "size", "rest", F.col("node").alias("group"))
        )

    @staticmethod
    def _leaders(postings: DataFrame) -> DataFrame:
        """Select each bucket's leader as `other`.

        The leader has the smallest fraction of rarer shingles, making it the most likely original.
        """
        centrality = (F.col("rest") / F.col("size")).alias("centrality")
        leader = F.max(F.struct(centrality, "node", "size", "rest", "group"))
        return postings.groupBy("shingle").agg(leader.alias("other"))

    def _still_apart(self, postings: DataFrame, roots: DataFrame) -> DataFrame:
        """Update each posting's group from `roots` and drop buckets left with a single group."""
        regrouped = postings.join(roots, "node", "left").select(
            "shingle", "node", "size", "rest", F.coalesce("root", "node").alias("group")
        )
        return self._with_outsiders(self.steps.table(regrouped))

    def _with_outsiders(self, postings: DataFrame) -> DataFrame:
        """Keep the postings of buckets that contain multiple groups, and add bucket statistics.

        Adds the bucket's `n_sets`, its largest group (`main`) and the number of sets outside that
        group (`n_outsiders`).
        """
        group_counts = postings.groupBy("shingle", "group").count()
        bucket_stats = group_counts.groupBy("shingle").agg(
            F.sum("count").alias("n_sets"),
            F.max(F.struct("count", "group"))["group"].alias("main"),
            (F.sum("count") - F.max("count")).alias("n_outsiders"),
        )
        multi_group_buckets = bucket_stats.filter("n_outsiders > 0")
        return self.steps.table(
            lookup_join(postings, multi_group_buckets, "shingle", how="inner")
        )

    @staticmethod
    def _outsider_pairs(postings: DataFrame) -> DataFrame:
        """Pair each posting with the sets in its bucket (`other`) outside its own and the main group."""
        n_tiles = F.ceil(F.col("n_sets") / _TILE_SIZE)
        tiled_postings = postings.withColumn(
            "tile", F.pmod(F.xxhash64("node"), n_tiles)
        )
        minority_postings = postings.filter("group != main").select(
            "shingle",
            F.explode(F.sequence(F.lit(0), n_tiles - 1)).alias("tile"),
            F.struct("node", "size", "rest", "group").alias("other"),
        )
        pairs = tiled_postings.join(minority_postings, ["shingle", "tile"])
        # Ties for the main group go to the highest group ID, so a pair of singleton groups has the
        # same orientation in every bucket and is verified only once.
        return pairs.filter("group = main OR group > other.group")

    def _connect(self, proposed_pairs: DataFrame, roots: DataFrame | None) -> DataFrame:
        """Merge the current components using the proposed pairs that pass verification."""
        links = self._verified(proposed_pairs).select("node", "partner")
        return connected_components(
            links if roots is None else links.union(roots), self.steps
        )

    def _candidates(self, proposed_pairs: DataFrame) -> DataFrame:
        """Keep the pairs that pass the filters for every ordering, without reading the full sets."""
        # At a pair's first common shingle, the smaller `rest` is an upper bound on the overlap.
        max_overlap = F.least("rest", "other.rest")
        pairs = (
            proposed_pairs.filter("group != other.group")
            .filter(self._is_enough(max_overlap, F.col("size") + F.col("other.size")))
            .select("node", F.col("other.node").alias("partner"))
            .distinct()
        )
        if self.n_orders == 1:
            return pairs
        passes_all_orders = F.lit(True)
        for order in range(self.n_orders - 1):
            prefixes = (F.col(f"{side}.prefixes")[order] for side in "ab")
            passes_all_orders &= F.arrays_overlap(*prefixes)
        return (
            self._with_both(pairs, "prefixes")
            .filter(passes_all_orders)
            .select("node", "partner")
        )

    def _with_both(self, pairs: DataFrame, *columns: str) -> DataFrame:
        """Join `columns` onto each pair, as struct `a` for `node` and struct `b` for `partner`."""
        node_attributes = self.sets.select("node", F.struct(*columns))
        pairs = lookup_join(
            pairs, node_attributes.toDF("node", "a"), "node", how="inner"
        )
        return lookup_join(
            pairs, node_attributes.toDF("partner", "b"), "partner", how="inner"
        )

    def _verified(self, proposed_pairs: DataFrame) -> DataFrame:
        """Return the candidate pairs whose exact Jaccard similarity meets the threshold."""
        pairs = self._with_both(self._candidates(proposed_pairs), "size", "shingles")
        common = F.size(F.array_intersect("a.shingles", "b.shingles")).cast("long")
        size_sum = F.col("a.size") + F.col("b.size")
        return pairs.filter(self._is_enough(common, size_sum)).select(
            "node",
            "partner",
            common.alias("n_common"),
            (common / (size_sum - common)).alias("similarity"),
        )

    def _is_enough(self, common: Column, size_sum: Column) -> Column:
        return (100 + self.percent) * common >= self.percent * size_sum
