import random
import re
from collections import Counter
from itertools import combinations

import pytest

from shoprelay.llm import jaccard, sharing
from shoprelay.llm.frames import CheckpointStore
from shoprelay.llm.jaccard import (
    drop_near_duplicates,
    find_jaccard_components,
    find_jaccard_links,
)
from tests.helpers import rows
from tests.llm.corpora import documents, prose, with_extra_columns


def shingle_set(text, width):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(words) - width, 0) + 1) if words else ()
    return {tuple(words[start : start + width]) for start in starts}


def reference_links(texts, width, percent):
    shingle_sets = [shingle_set(text, width) for text in texts]
    class_ids = [
        shingle_sets.index(shingles) if shingles else n
        for n, shingles in enumerate(shingle_sets)
    ]
    links = [
        (i, j, len(a & b), len(a & b) / len(a | b))
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= percent * len(a | b)
    ]
    n_links = Counter(doc_id for link in links for doc_id in link[:2])
    members = [
        (n, len(shingle_sets[n]), class_id, n_links[n])
        for n, class_id in enumerate(class_ids)
    ]
    return members, [
        link
        for link in links
        if all(class_ids[doc_id] == doc_id for doc_id in link[:2])
    ]


def reference_groups(texts, width, percent):
    shingle_sets = [shingle_set(text, width) for text in texts]
    components = [{n} for n in range(len(texts))]
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if a and 100 * len(a & b) >= percent * len(a | b):
            merged = components[i] | components[j]
            for member in merged:
                components[member] = merged
    return [
        (n, len(shingle_sets[n]), min(component), len(component))
        for n, component in enumerate(components)
    ]


def generate_near_duplicates(seed):
    """Generate near-duplicate texts, including transitive chains and many pairs near the threshold."""
    rng = random.Random(seed)
    texts = [prose(n, rng.randint(3, 70)).split() for n in range(12)]
    for _ in range(250):
        words = list(rng.choice(texts))
        for _ in range(rng.randrange(4)):
            pos = rng.randint(0, len(words))
            words[pos : pos + rng.randrange(3)] = rng.choices(
                "ÉéXx", k=rng.randrange(3)
            )
        texts.append(words)
    rng.shuffle(texts)
    return [rng.choice(" \n\t").join(words) for words in texts]


@pytest.mark.parametrize(("width", "percent", "n_orders"), [(5, 75, 3), (2, 85, 1)])
def test_components_match_brute_force(spark, monkeypatch, width, percent, n_orders):
    monkeypatch.setattr(sharing, "_TEXT_BYTES_PER_GROUP", 5000)
    monkeypatch.setattr(sharing, "_MAX_FAN", width**2)
    monkeypatch.setattr(jaccard, "_TILE_SIZE", n_orders)
    texts = generate_near_duplicates(width)
    actual = rows(
        find_jaccard_components(documents(spark, texts), width, percent, n_orders)
    )
    assert actual == reference_groups(texts, width, percent)


def test_links_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "_TILE_SIZE", 4)
    texts = [
        *generate_near_duplicates(7),
        None,
        "",
        "",
        "a b c d e f g h",
        "a b c d e f g",
    ]
    links = find_jaccard_links(
        with_extra_columns(documents(spark, texts), "class", "n_links")
    )
    assert (rows(links.members), rows(links.pairs)) == reference_links(texts, 5, 75)


def test_exact_duplicates_count_as_links_without_emitting_pairs(spark):
    text = prose(1, 104)
    docs = [
        (None, f"{text} again"),
        (5, text),
        (5, text),
        *((n, text) for n in range(6, 2004)),
    ]
    links = find_jaccard_links(documents(spark, docs))
    assert rows(links.pairs) == [(5, None, 100, 100 / 101)]
    class_counts_df = links.members.groupBy("class_id", "n_links").count()
    assert rows(class_counts_df) == [(5, 2000, 2000), (None, 2000, 1)]


def test_handles_edge_case_texts_and_inclusive_threshold(spark):
    long_text = prose(1, 80_000)
    words = "a b c d e f g h".split()
    texts = [
        None,
        "",
        " \n",
        "one two",
        "ONE\ttwo",
        "one two three",
        "É",
        "é",
        "x\xa0y",
        "x y",
    ]
    texts += [
        " ".join(words),
        " ".join(words[:7]),
        "z " * 5,
        "z " * 50,
        long_text,
        f"Start {long_text}",
    ]
    actual = rows(
        find_jaccard_components(
            with_extra_columns(documents(spark, texts), "key", "count", "version")
        )
    )
    assert actual == reference_groups(texts, 5, 75)
    assert actual[11] == (11, 3, 10, 2)


def test_large_near_duplicate_cluster_skips_all_pairs_comparison(spark, monkeypatch):
    monkeypatch.delattr(jaccard._SimilarityJoin, "_outsider_pairs")
    text_expr = f"concat('{prose(1, 60)} visitor ', id) AS text"
    components_df = find_jaccard_components(
        spark.range(3, 3003).selectExpr("id AS doc_id", text_expr)
    )
    assert rows(components_df.groupBy("component_id", "component_size").count()) == [
        (3, 3000, 3000)
    ]


def test_keeps_one_row_per_component_with_duplicate_or_null_keys(spark):
    a, b, c = (prose(seed, 40) for seed in "abc")
    docs = [
        (2, a),
        (2, a),
        (2, a.upper()),
        (None, a),
        (2, b),
        (3, b),
        (None, c),
        (4, ""),
        (5, ""),
    ]
    deduped_df = drop_near_duplicates(
        with_extra_columns(documents(spark, docs), "n_rows")
    )
    assert rows(deduped_df.selectExpr("doc_id", "lower(text)", "n_rows")) == [
        *[(2, text, "mine") for text in sorted([a.lower(), b.lower()])],
        (4, "", "mine"),
        (5, "", "mine"),
        (None, c.lower(), "mine"),
    ]


def test_additional_orderings_prune_most_candidate_pairs(spark):
    rng = random.Random(1)
    docs_df = documents(
        spark, [" ".join(map(str, rng.sample(range(40), 4))) for _ in range(200)]
    )

    def count_candidates(n_orders):
        _, join = jaccard._prepare_join(
            docs_df, 1, 75, n_orders, "doc_id", "text", CheckpointStore(spark)
        )
        proposed_pairs = join._outsider_pairs(join._with_outsiders(join._postings()))
        return join._candidates(proposed_pairs).count()

    assert 0 < 3 * count_candidates(3) < count_candidates(1)


def test_deduplicates_trimmed_documents_by_original_text(spark):
    a, b, c = (prose(seed, 80) for seed in "abc")
    originals = [
        (1, a),
        (2, f"{a} edited"),
        (3, b),
        (4, b),
        (5, b),
        (6, a),
        (6, c),
        (None, a),
    ]
    trimmed = [
        (1, a),
        (2, "edited"),
        (4, "four"),
        (5, "five"),
        (6, c),
        (7, "new"),
        (8, "NEW"),
    ]
    docs_df = with_extra_columns(
        documents(spark, [*trimmed, (None, "nameless")]), "key", "first"
    )
    deduped_df = drop_near_duplicates(docs_df, originals=documents(spark, originals))
    assert deduped_df.columns == docs_df.columns
    assert rows(deduped_df.select("doc_id")) == [(1,), (4,), (6,), (7,), (None,)]


def test_handles_empty_input(spark):
    assert find_jaccard_components(documents(spark, [])).isEmpty()
    links = find_jaccard_links(documents(spark, []))
    assert links.members.isEmpty() and links.pairs.isEmpty()
