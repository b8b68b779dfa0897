from collections import Counter
from functools import partial

import pytest
from pyspark.sql import GroupedData
from pyspark.sql import functions as F

from shoprelay.llm import sharing
from shoprelay.llm.shingles import _hash_shingles
from tests.helpers import collect_as_dict, rows

WORD_HASHES = partial(_hash_shingles, width=1)


def corpus(spark, n_partitions):
    """Build 100 texts per partition sharing one word, the only word in every third partition."""
    words = "concat('everywhere own', id, ' pair', id DIV 2, ' scattered', id % 1009)"
    text = f"if(id DIV 100 % 3 = 0, 'everywhere', {words}) AS text"
    return spark.range(0, 100 * n_partitions, 1, n_partitions).selectExpr(
        "id - 50 AS owner", text
    )


@pytest.mark.parametrize("max_fan", [3, 6, 4096])
def test_counts_are_independent_of_shuffle_count(spark, monkeypatch, max_fan):
    monkeypatch.setattr(sharing, "_TEXT_BYTES_PER_GROUP", 2000)
    monkeypatch.setattr(sharing, "_MAX_FAN", max_fan)
    texts = corpus(spark, 15).union(spark.sql("SELECT 9000L, ''"))
    words_by_owner = {owner: text.split() for owner, text in texts.collect()}
    word_counts = Counter(word for words in words_by_owner.values() for word in words)
    assert collect_as_dict(
        sharing.count_shared_hashes(texts, WORD_HASHES), "owner", "n_shared"
    ) == {
        owner: sum(word_counts[word] > 1 for word in words)
        for owner, words in words_by_owner.items()
        if words
    }


def test_group_size_stays_bounded_with_hot_hash(spark, monkeypatch):
    monkeypatch.setattr(sharing, "_MAX_FAN", 4)
    for n_partitions in (4, 64):
        network = sharing._ButterflyNetwork.with_groups(n_partitions)
        for blocks in network.blocks_by_level(corpus(spark, n_partitions), WORD_HASHES):
            n_values = F.sum(F.length("owners") + F.length("surplus")) / 8
            groups = blocks.groupBy("address").agg(F.count("*"), n_values).collect()
            assert all(n_blocks <= 4 and n <= 500 for _, n_blocks, n in groups)


def make_duplicate_pairs(spark, n_texts, owner="id"):
    """Build pairs of identical texts, each 100 words and 999 bytes long."""
    words = "transform(sequence(100, 199), n -> concat(100000 + id DIV 2, n))"
    texts = spark.range(0, n_texts, 1, 2)
    return texts.selectExpr(f"{owner} AS owner", f"array_join({words}, ' ') AS text")


def test_intermediate_row_count_scales_linearly_with_corpus(spark, monkeypatch):
    original_apply = GroupedData.applyInArrow
    output_dfs = []

    def spy_apply(*args):
        output_dfs.append(original_apply(*args))
        return output_dfs[-1]

    def count_intermediate_rows(n_texts):
        output_dfs.clear()
        counts = sharing.count_shared_hashes(
            make_duplicate_pairs(spark, n_texts), WORD_HASHES
        )
        assert rows(counts) == [(owner, 100) for owner in range(n_texts)]
        return sum(df.count() for df in output_dfs)

    monkeypatch.setattr(GroupedData, "applyInArrow", spy_apply)
    monkeypatch.setattr(sharing, "_TEXT_BYTES_PER_GROUP", 250_000)
    assert count_intermediate_rows(5000) < 6 * count_intermediate_rows(1000)


def test_reverse_shuffle_group_size_stays_bounded_with_skewed_owner(spark):
    for n_groups in (4, 64):
        texts = make_duplicate_pairs(
            spark, 40 * n_groups, owner="if(id % 2 = 0, 0, shiftleft(id, 44))"
        )
        *_, final_blocks = sharing._ButterflyNetwork.with_groups(
            n_groups
        ).blocks_by_level(texts, WORD_HASHES)
        for partial_counts in sharing._ButterflyNetwork.with_groups(
            n_groups, 4
        ).tallies_by_level(final_blocks):
            n_values = F.sum(F.length("counts")) / 8
            groups = (
                partial_counts.groupBy("address").agg(F.count("*"), n_values).collect()
            )
            assert all(n_blocks <= 4 and n <= 2000 for _, n_blocks, n in groups)


@pytest.mark.parametrize("max_fan", [2, 5, 64])
def test_returns_one_total_per_owner_for_any_reverse_shuffle_count(
    spark, monkeypatch, max_fan
):
    monkeypatch.setattr(sharing, "_TEXT_BYTES_PER_GROUP", 9000)
    monkeypatch.setattr(sharing, "_MAX_FAN", 3)
    monkeypatch.setattr(sharing, "_MAX_FAN_BACK", max_fan)
    edge_cases = [(-(2**63), "low both"), (2**63 - 1, "high both"), (77, "alone")]
    texts = make_duplicate_pairs(spark, 100, owner="id % 20 - 10").union(
        spark.createDataFrame(edge_cases)
    )
    assert rows(sharing.count_shared_hashes(texts, WORD_HASHES)) == [
        (-(2**63), 1),
        *[(owner, 500) for owner in range(-10, 10)],
        (2**63 - 1, 1),
    ]
    assert sharing.count_shared_hashes(
        texts.filter("owner = 77"), WORD_HASHES
    ).isEmpty()
