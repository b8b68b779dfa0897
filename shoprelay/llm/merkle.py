"""Build a Merkle manifest of a dataset and generate inclusion proofs for individual rows.

Each row is a leaf. Within a group, leaves are sorted by key and hashed in chunks, level by level,
into one subroot. The subroots are sorted by group and hashed the same way into the root. Inner
nodes are content-addressed: each record maps a digest to its children.

A leaf's `route` encodes its path from the root: 0 for the root, then the digits of its group's
rank, then the digits of its own rank. A proof is built by following these digits down the tree and
collecting the siblings at each level. Requests with a common route prefix share the traversal, so
each node on that prefix is looked up once and the root does not become a hot join key.

Only built-in Spark functions are used.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoprelay.llm.frames import CheckpointStore
from shoprelay.operators.joins import lookup_join, semi_join
from shoprelay.operators.sequence import with_group_sequence, with_global_rank
from shoprelay.operators.sets import union_all
from shoprelay.storage.folders import Folder

DOCUMENT_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

_HEADER_FILE = "manifest.json"
_NODES_SCHEMA = "digest string, children array<string>, depth int"
_PROOF_PATH_TYPE = "array<struct<before: array<string>, after: array<string>>>"


def leaf_digest(columns: Sequence[str]) -> Column:
    """Return the SHA-256 of the columns, each encoded as `<bytes>:<value>`, or `-` if null."""
    string_cols = (F.col(name).cast("string") for name in columns)
    length_prefixed = (
        F.concat(F.octet_length(col).cast("string"), F.lit(":"), col)
        for col in string_cols
    )
    return F.sha2(
        F.concat(*[F.coalesce(value, F.lit("-")) for value in length_prefixed]), 256
    )


def folded_root(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a leaf and its proof. A verifier needs only this and a trusted root."""

    def hash_parent(digest: Column, siblings: Column) -> Column:
        return F.sha2(
            F.concat_ws("", siblings["before"], digest, siblings["after"]), 256
        )

    return F.aggregate(proof, leaf, hash_parent)


@dataclass(frozen=True)
class Manifest:
    """A persisted manifest. Subroots are at `subroot_depth`; `depth` is the maximum leaf depth."""

    folder: Folder
    root: str | None
    columns: Sequence[str]
    key: str
    fanout: int
    subroot_depth: int
    depth: int

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Manifest:
        """Load a manifest that `write_manifest` has finished writing to the folder."""
        manifest_dir = Folder(spark, folder)
        return cls(manifest_dir, **json.loads(manifest_dir.read_text(_HEADER_FILE)))

    def leaves(self) -> DataFrame:
        """Read each row's `group`, `key`, `leaf` digest, `route` and `depth`."""
        return self.folder.spark.read.parquet((self.folder / "leaves").path)

    def nodes(self) -> DataFrame:
        """Read each inner node's `digest` and `children`, partitioned by `depth` below the root."""
        return self.folder.spark.read.schema(_NODES_SCHEMA).parquet(
            (self.folder / "nodes").path
        )

    def proofs(self, keys: DataFrame) -> DataFrame:
        """Return the `leaf`, `subroot`, `root` and `proof` of every manifest row matching `keys`.

        A proof has one entry per level, from the leaf up, with the siblings `before` and `after`.
        """
        matched_leaves = semi_join(
            self._routes(), keys.select(_null_safe_key(self.key)), "id"
        )
        return self._descend(matched_leaves.select("id", "route"))

    def audit(self, rows: DataFrame) -> DataFrame:
        """Verify each row, returning the `proofs` columns, its `folded_root` and a `verified` flag.

        If several leaves share the row's key, the first with a matching digest is used, falling back
        to the first leaf. A row whose key is not in the manifest has no proof and is not verified.
        Only the manifest's columns are hashed.
        """
        row_digests = rows.select(
            _null_safe_key(self.key), leaf_digest(self.columns).alias("leaf")
        )
        exact_routes = (
            self._routes().groupBy("id", "leaf").agg(F.min("route").alias("to_equal"))
        )
        fallback_routes = (
            self._routes().groupBy("id").agg(F.min("route").alias("to_first"))
        )
        requests = lookup_join(
            lookup_join(row_digests, exact_routes, "id", "leaf"), fallback_routes, "id"
        ).selectExpr("id", "coalesce(to_equal, to_first) AS route", "leaf AS claimed")
        return (
            self._descend(requests)
            .withColumn("folded_root", folded_root(F.col("claimed"), F.col("proof")))
            .withColumn("verified", F.expr("coalesce(folded_root = root, false)"))
            .drop("claimed")
        )

    def _routes(self) -> DataFrame:
        return self.leaves().select(_null_safe_key("key"), "leaf", "route")

    def _descend(self, requests: DataFrame) -> DataFrame:
        """Traverse the tree level by level to build the proof for each (`id`, `route`)."""
        checkpoints = CheckpointStore(self.folder.spark)
        nodes = self.nodes()
        requests = checkpoints.table(requests)
        root = F.lit(self.root).cast("string")
        parent_routes = (
            requests.select(_parent_route().alias("route"))
            .filter("route != ''")
            .distinct()
        )
        prefixes = parent_routes.withColumn(
            "depth", F.expr("explode(sequence(0, length(route) - 1))")
        )
        prefixes = checkpoints.table(
            prefixes.selectExpr("left(route, depth + 1) AS route", "depth").distinct()
        )

        sentinel = self.folder.spark.range(1, numPartitions=1).select(
            F.lit("").alias("parent"),
            F.array(root).alias("children"),
            F.lit(None).cast(_PROOF_PATH_TYPE).alias("path"),
            F.lit(None).cast("string").alias("subroot"),
        )
        levels = [checkpoints.table(sentinel)]
        for depth in range(self.depth):
            frontier = self._step_down(
                prefixes.filter(F.col("depth") == depth), levels[-1]
            )
            level_nodes = nodes.filter(F.col("depth") == depth).drop("depth")
            expanded = lookup_join(frontier, level_nodes, "digest", how="inner")
            levels.append(
                checkpoints.table(
                    expanded.selectExpr("route AS parent", *sentinel.columns[1:])
                )
            )

        return self._step_down(requests, union_all(levels)).select(
            F.col("id.value").alias(self.key),
            *requests.drop("id", "route").columns,
            F.col("digest").alias("leaf"),
            "subroot",
            root.alias("root"),
            F.reverse("path").alias("proof"),
        )

    def _step_down(self, rows: DataFrame, parents: DataFrame) -> DataFrame:
        """Add the child `digest` at each route's last digit and append its siblings to `path`."""
        child_index = F.conv(F.right("route", F.lit(1)), self.fanout, 10).cast("int")
        child_digest = F.get("children", child_index)
        siblings = F.struct(
            F.slice("children", 1, child_index).alias("before"),
            F.slice("children", child_index + 2, self.fanout).alias("after"),
        )
        path = F.when(F.col("parent") == "", F.array()).otherwise(
            F.array_append("path", siblings)
        )
        is_subroot = F.length("route") == self.subroot_depth + 1
        subroot = F.when(is_subroot, child_digest).otherwise(F.col("subroot"))
        # Use a sort-merge join: paths are repetitive, so they are far larger in memory than on disk.
        joined = lookup_join(
            rows.withColumn("parent", _parent_route()), parents.hint("merge"), "parent"
        )
        columns = {"digest": child_digest, "path": path, "subroot": subroot}
        return joined.withColumns(columns).drop("parent", "children")


def write_manifest(
    rows: DataFrame,
    folder: str,
    columns: Sequence[str] = DOCUMENT_COLUMNS,
    key: str = "doc_id",
    group: str = "source",
    fanout: int = 16,
) -> Manifest:
    """Build the Merkle manifest of the given `columns` and write it to a new folder.

    A node is the SHA-256 of the hex digests of up to `fanout` children; the last node of a level
    may have as few as one. A group's only leaf is its own subroot, and a single subroot is the
    root. Null groups and keys sort first, and strings sort in byte order. Rows with the same key
    are ordered by digest, and each duplicate row gets its own leaf. Null and empty values hash
    differently, and long values are not truncated. Other columns are ignored. Empty input gives a
    null root.
    """
    if not 2 <= fanout <= 36:
        raise ValueError(
            "fanout must be from 2 to 36, so that a child's number is one digit"
        )
    spark = rows.sparkSession
    manifest_dir = Folder(spark, folder)
    with CheckpointStore(spark) as checkpoints:
        leaves = rows.select(
            _null_safe_key(group), F.col(key).alias("key"), leaf_digest(columns)
        )
        leaves = checkpoints.table(leaves.toDF("id", "key", "leaf"))
        groups = checkpoints.table(
            leaves.groupBy("id").agg(_tree_height(fanout).alias("height"))
        )
        subroot_depth, max_height = groups.agg(
            _tree_height(fanout), F.zeroifnull(F.max("height"))
        ).first()

        prefix = F.concat(
            F.lit("0"), _encode_rank(F.col("rank"), F.lit(subroot_depth), fanout)
        )
        group_prefixes = with_global_rank(groups, ["id"], checkpoints).select(
            "id", "height", prefix.alias("stem")
        )
        ranked_leaves = with_group_sequence(
            leaves, "id", ["key", "leaf"], [], checkpoints
        )
        route = F.concat(
            "stem", _encode_rank(F.col("seq") - 1, F.col("height"), fanout)
        )
        routed_leaves = lookup_join(
            ranked_leaves, group_prefixes, "id", how="inner"
        ).withColumn("route", route)
        output_exprs = [
            "id.value AS `group`",
            "key",
            "leaf",
            "route",
            "length(route) - 1 AS depth",
        ]
        routed_leaves.selectExpr(*output_exprs).write.parquet(
            (manifest_dir / "leaves").path
        )

        depth = subroot_depth + max_height
        root, nodes = _build_tree(
            spark.read.parquet((manifest_dir / "leaves").path), depth, checkpoints
        )
        nodes.distinct().write.partitionBy("depth").parquet(
            (manifest_dir / "nodes").path
        )

    manifest = Manifest(
        manifest_dir, root, list(columns), key, fanout, subroot_depth, depth
    )
    header = {name: value for name, value in vars(manifest).items() if name != "folder"}
    manifest_dir.create_text(_HEADER_FILE, json.dumps(header))
    return manifest


def _build_tree(
    leaves: DataFrame, max_depth: int, checkpoints: CheckpointStore
) -> tuple[str | None, DataFrame]:
    """Return the root and all inner nodes, built bottom-up by grouping on the parent route."""

    def leaves_at(depth: int) -> DataFrame:
        return leaves.filter(F.col("depth") == depth).selectExpr(
            "route", "leaf AS digest"
        )

    node_dfs = [
        leaves.selectExpr("leaf AS digest", "array(leaf) AS children", "depth").limit(0)
    ]
    sorted_children = F.sort_array(F.collect_list(F.struct("route", "digest")))[
        "digest"
    ]
    level = leaves_at(max_depth)
    for depth in reversed(range(max_depth)):
        parents = level.groupBy(_parent_route().alias("route")).agg(
            sorted_children.alias("children")
        )
        inner_nodes = checkpoints.table(
            parents.withColumn("digest", F.sha2(F.concat_ws("", "children"), 256))
        )
        node_dfs.append(
            inner_nodes.select("digest", "children", F.lit(depth).alias("depth"))
        )
        level = inner_nodes.select("route", "digest").union(leaves_at(depth))
    return level.agg(F.max("digest")).first()[0], union_all(node_dfs)


def _null_safe_key(column: str) -> Column:
    """Wrap the column in a struct `id` so that nulls join and group like any other value."""
    return F.struct(F.col(column).alias("value")).alias("id")


def _tree_height(fanout: int) -> Column:
    """Return the number of levels needed to hash the aggregated rows into one node."""
    max_rank = F.count("*") - 1
    return F.when(
        max_rank > 0, F.length(F.conv(max_rank.cast("string"), 10, fanout))
    ).otherwise(0)


def _encode_rank(rank: Column, n_digits: Column, fanout: int) -> Column:
    return F.lpad(F.conv(rank.cast("string"), 10, fanout), n_digits, "0")


def _parent_route() -> Column:
    return F.left("route", F.length("route") - 1)
