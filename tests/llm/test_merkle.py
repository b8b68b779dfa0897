"""All documents in this module, and the edits applied to them, are synthetic test data."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shoprelay.llm.merkle import Manifest, write_manifest
from tests.helpers import rows, settings
from tests.llm.corpora import with_extra_columns
from tests.llm.plain import reference_root_from_proof, plain_leaf, reference_proofs

DOCUMENTS_SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"
NO_COALESCE = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def corpus(sizes):
    doc_ids = iter(random.Random(0).sample(range(-50, 5000), sum(sizes.values())))
    return [
        (next(doc_ids), source, "en", n, f"Text {n}")
        for source in sizes
        for n in range(sizes[source])
    ]


def assert_proofs_equal(df, expected):
    actual = df.select("doc_id", "leaf", "subroot", "root", "proof").collect()
    actual = [(*row[:4], list(map(tuple, row.proof))) for row in actual]
    assert Counter(map(repr, actual)) == Counter(map(repr, expected))


@pytest.mark.parametrize(
    ("sizes", "fanout"),
    [
        ({"web": 257, None: 16, "": 17, "é": 1, "￿": 2, "🧶": 3}, 16),
        ({f"site {n}": n % 11 + 1 for n in range(28)}, 3),
        ({"alone": 5}, 2),
        ({"alone": 1}, 16),
    ],
)
def test_proofs_match_reference_merkle_tree(spark, folder, sizes, fanout):
    docs_df = spark.createDataFrame(corpus(sizes), DOCUMENTS_SCHEMA)
    with settings(spark, NO_COALESCE):
        write_manifest(docs_df, folder.path, fanout=fanout)
    audit_df = Manifest.open(spark, folder.path).audit(docs_df)
    assert_proofs_equal(
        audit_df.filter("verified"), reference_proofs(corpus(sizes), fanout)
    )


def test_audit_flags_only_modified_rows(spark, folder):
    docs = corpus({"web": 20, "books": 3})
    manifest = write_manifest(
        spark.createDataFrame(docs, DOCUMENTS_SCHEMA), folder.path
    )
    edits = [(1, "books"), (2, None), (3, 77), (4, "text 3"), (0, 99_999)]
    modified = [
        (*doc[:pos], value, *doc[pos + 1 :]) for doc, (pos, value) in zip(docs, edits)
    ]
    audit_df = manifest.audit(
        spark.createDataFrame(modified + docs[5:], DOCUMENTS_SCHEMA)
    )
    proofs = {doc_id: proof for doc_id, *_, proof in reference_proofs(docs)}
    assert rows(audit_df, "doc_id", "folded_root", "verified") == sorted(
        [
            (doc[0], reference_root_from_proof(plain_leaf(doc), proofs[doc[0]]), False)
            for doc in modified[:4]
        ]
        + [(99_999, None, False)]
        + [(doc[0], manifest.root, True) for doc in docs[5:]]
    )

    lookup_df = spark.createDataFrame([(docs[7][0],)] * 2 + [(99_999,)], "doc_id long")
    assert_proofs_equal(
        manifest.proofs(lookup_df),
        [p for p in reference_proofs(docs) if p[0] == docs[7][0]],
    )


def test_deduplicates_identical_subtrees(spark, folder):
    duplicates_df = spark.range(4096).select(
        F.lit(1).alias("id"), F.lit("a").alias("site")
    )
    manifest = write_manifest(
        duplicates_df, folder.path, ["id", "site"], key="id", group="site"
    )
    assert manifest.root == reference_proofs([(1, "a")] * 4096)[0][3]
    assert rows(manifest.nodes(), "depth") == [(0,), (1,), (2,)]
    assert manifest.audit(duplicates_df).filter("verified").count() == 4096


def test_handles_edge_case_rows(spark, folder):
    docs = [
        (None,) * 5,
        (1, "a", None, None, None),
        (2, "a", "", 0, ""),
        (3, "a", "-", -1, "1:é"),
    ]
    docs += [(4, "a", "en", 1, text) for text in ("one", "other", "word " * 400_000)]
    docs_df = with_extra_columns(
        spark.createDataFrame(docs, DOCUMENTS_SCHEMA),
        "leaf",
        "route",
        "id",
        "key",
        "root",
    )
    manifest = write_manifest(docs_df, (folder / "odd").path)
    assert_proofs_equal(
        manifest.audit(docs_df).filter("verified"), reference_proofs(docs)
    )

    empty_manifest = write_manifest(docs_df.limit(0), (folder / "empty").path)
    assert (
        empty_manifest.root is None and empty_manifest.audit(docs_df.limit(0)).isEmpty()
    )
    assert rows(empty_manifest.audit(docs_df), "proof", "verified") == [
        (None, False)
    ] * len(docs)
