"""Main text extraction from web pages, using boosted trees to classify DOM nodes.

The model predicts the log odds that each node's subtree contains article content. The decoder then
selects the highest-scoring set of nodes, subject to every selected node's parent being selected.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoprelay.llm.batches import sizes_to_offsets, with_arrow_columns
from shoprelay.llm.boosting import BoostedTrees
from shoprelay.llm.dom import BOILERPLATE_MASK, KNOWN, NODE_FLAGS, DomForest
from shoprelay.llm.dom_features import extract_node_features
from shoprelay.llm.frames import sample_by_hash, text_or_empty
from shoprelay.llm.layouts import LayoutGenerator

# Small enough for a batch's features to stay in the CPU cache during inference.
_PAGE_BATCH_SIZE = 128


def fit_extractor(
    pages: DataFrame,
    max_pages: int = 200,
    max_page_bytes: int = 100_000,
    n_layouts: int = 2000,
    html: str = "html",
) -> BoostedTrees:
    """Train on a hash-based sample of at most `max_pages` pages, each up to `max_page_bytes`.

    Pages with a single `<article>` are labelled automatically: non-boilerplate text inside it is
    content. The words of those articles also populate `n_layouts` synthetic pages, so a model can
    be trained even if the input is empty or has no such markup.
    """
    eligible_pages = pages.select(text_or_empty(html).alias("html"))
    eligible_pages = eligible_pages.filter(
        F.octet_length("html").between(1, max_page_bytes)
    )
    return train_extractor(
        [row.html for row in sample_by_hash(eligible_pages, max_pages)], n_layouts
    )


def train_extractor(pages: Sequence[str], n_layouts: int) -> BoostedTrees:
    """Train the node classifier on sampled pages and `n_layouts` synthetic pages."""
    real_forest = DomForest.parse(
        ["", *(page for page in pages if page.lower().count("<article") == 1)]
    )
    real_content = _get_text_leaf_mask(
        real_forest, NODE_FLAGS["article"], BOILERPLATE_MASK & ~NODE_FLAGS["header"]
    )
    words = [
        word
        for node in np.flatnonzero(real_content)
        for word in real_forest.text[node].split()
    ]
    generator = LayoutGenerator(words)
    synthetic_forest = DomForest.parse(
        ["", *(generator.page() for _ in range(n_layouts))]
    )
    synthetic_content = _get_text_leaf_mask(
        synthetic_forest, KNOWN["content"], KNOWN["furniture"]
    )
    labels = [
        _subtree_contains_any(real_forest, real_content),
        _subtree_contains_any(synthetic_forest, synthetic_content),
    ]
    features = np.hstack(
        [extract_node_features(real_forest), extract_node_features(synthetic_forest)]
    )
    return BoostedTrees.fit(features, np.concatenate(labels))


def extract_main_text(
    pages: DataFrame, model: BoostedTrees, html: str = "html"
) -> DataFrame:
    """Add a `text` column with the article text extracted from each row's full HTML.

    Character references are decoded, blocks are joined in document order, and whitespace runs are
    collapsed to one space. Scripts, styles, controls and hidden elements are always excluded. Null
    or empty pages, and pages without an article, yield an empty string; unclosed and unmatched tags
    are tolerated. Rows are processed independently. An existing `text` column is replaced, and all
    other columns pass through.
    """

    def extract_batch(html_array: pa.StringArray) -> list[list[str]]:
        page_batches = batched(html_array.to_pylist(), _PAGE_BATCH_SIZE)
        return [
            [
                text
                for batch in page_batches
                for text in extract_article_texts(batch, model)
            ]
        ]

    return with_arrow_columns(
        pages, [text_or_empty(html)], extract_batch, pa.schema({"text": pa.string()})
    )


def extract_article_texts(pages: Sequence[str], model: BoostedTrees) -> list[str]:
    """Return the article text of each page."""
    forest = DomForest.parse(pages)
    selected = decode(
        forest.parent, model.log_odds(extract_node_features(forest)).tolist()
    )
    page_fragments: list[list[str]] = []
    for parent, text, is_selected in zip(forest.parent, forest.text, selected):
        if parent < 0:
            page_fragments.append([])
        elif text:
            page_fragments[-1].append(
                text if is_selected else " " * (text != text.strip())
            )
    return [" ".join("".join(fragments).split()) for fragments in page_fragments]


def decode(parents: Sequence[int], scores: Sequence[float]) -> list[bool]:
    """Return a mask of the highest-scoring node set that includes each selected node's parent.

    Parents must precede their children. A parent index of -1 marks a root.
    """
    subtree_scores = list(scores)
    for node in reversed(range(len(subtree_scores))):
        if subtree_scores[node] > 0 and parents[node] >= 0:
            subtree_scores[parents[node]] += subtree_scores[node]
    selected: list[bool] = []
    for parent, score in zip(parents, subtree_scores):
        selected.append(score > 0 and (parent < 0 or selected[parent]))
    return selected


def _get_text_leaf_mask(
    forest: DomForest, include_flags: int, exclude_flags: int
) -> np.ndarray:
    inherited = np.array(forest.inherited)
    return (
        (inherited & NODE_FLAGS["text"] > 0)
        & (inherited & include_flags > 0)
        & (inherited & exclude_flags == 0)
    )


def _subtree_contains_any(forest: DomForest, leaf_mask: np.ndarray) -> np.ndarray:
    prefix_sums = sizes_to_offsets(leaf_mask)
    return prefix_sums[forest.end] > prefix_sums[:-1]
