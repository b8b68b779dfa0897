"""Vectorised feature extraction for the nodes of a DOM forest."""

from __future__ import annotations

import numpy as np

from shoprelay.llm.batches import sizes_to_offsets
from shoprelay.llm.dom import BOILERPLATE_MASK, NODE_FLAGS, TOKEN_FLAGS, DomForest


def extract_node_features(forest: DomForest) -> np.ndarray:
    """Return a feature matrix of shape (n_features, n_nodes).

    Features cover the flags and hashed attribute tokens of the node and its ancestors, its depth,
    the amount and density of text, links and punctuation in its subtree, and how it compares with
    its siblings. They also describe the nearest container with a class or a boilerplate flag.
    """
    parent, end, flags = (
        np.array(forest.parent),
        np.array(forest.end),
        np.array(forest.marks),
    )
    nodes = np.arange(len(parent))
    is_root = parent < 0
    root = np.maximum.accumulate(np.where(is_root, nodes, 0))
    parent = np.where(is_root, nodes, parent)
    inherited = np.array(forest.inherited)

    def sum_subtree(values: np.ndarray) -> np.ndarray:
        prefix_sums = sizes_to_offsets(values)
        return prefix_sums[end] - prefix_sums[nodes]

    def sum_preceding(values: np.ndarray) -> np.ndarray:
        prefix_sums = sizes_to_offsets(values)
        return prefix_sums[nodes] - prefix_sums[root]

    def count_ancestors(mask: np.ndarray) -> np.ndarray:
        """Count each node's ancestors, including itself, for which `mask` is true."""
        return np.cumsum(mask - np.bincount(end[mask], minlength=len(nodes) + 1)[:-1])

    def sum_children(values: np.ndarray) -> np.ndarray:
        return np.bincount(parent, values * ~is_root, len(nodes))

    def ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return numerator / np.maximum(denominator, 1)

    def has_flag(name: str) -> np.ndarray:
        return flags & NODE_FLAGS[name] > 0

    own_chars = np.array([len(text.strip()) for text in forest.text])
    own_punctuation = np.array(
        [text.count(".") + text.count(",") for text in forest.text]
    )
    own_nonlink_chars = np.maximum(own_chars - forest.link_chars, 0)
    chars = sum_subtree(own_chars)
    nonlink_chars = sum_subtree(own_nonlink_chars)
    n_text_nodes = sum_subtree(has_flag("text"))
    text_share = ratio(nonlink_chars, nonlink_chars[root])
    link_density = ratio(chars - nonlink_chars, chars)
    n_children = sum_children(1)
    paragraph_chars = sum_children(nonlink_chars * has_flag("paragraph"))

    # An element that contains the article is not boilerplate, even with a class like `with-sidebar`.
    contains_article = has_flag("page") | (
        (sum_subtree(has_flag("title")) > 0) & (text_share > 0.3) & ~has_flag("header")
    )
    is_landmark = (has_flag("article") | has_flag("main")) & (
        count_ancestors(has_flag("comments") & has_flag("outright")) == 0
    )
    is_boilerplate = (
        (flags & BOILERPLATE_MASK > 0)
        & (sum_subtree(is_landmark) == 0)
        & ~contains_article
    )
    is_boilerplate &= (
        has_flag("outright") | has_flag("first_word") | has_flag("later_word")
    )
    boilerplate_depth = count_ancestors(is_boilerplate)
    own_content_chars = own_nonlink_chars * (boilerplate_depth == 0)
    content_chars = sum_subtree(own_content_chars)
    landmark_depth = count_ancestors(is_landmark)
    landmark_chars = sum_subtree(own_content_chars * (landmark_depth > 0))
    in_article, in_prose = (
        inherited & NODE_FLAGS[name] > 0 for name in ("article", "prose")
    )
    article_chars = sum_subtree(own_content_chars * in_article)
    prose_chars = sum_subtree(own_content_chars * in_prose)
    is_main_content = (
        is_landmark & (boilerplate_depth == 0) & (contains_article | (text_share > 0.5))
    )
    container = np.where(
        has_flag("classed") | (flags & BOILERPLATE_MASK > 0), nodes, parent
    )
    while (container != container[container]).any():
        container = container[container]
    sibling_groups = parent << 32 ^ (
        flags & sum([*NODE_FLAGS.values(), *TOKEN_FLAGS])
    ) % (2**31 - 1)
    _, sibling_groups, group_sizes = np.unique(
        sibling_groups, return_inverse=True, return_counts=True
    )
    is_record = (group_sizes[sibling_groups] > 1) & (n_children > 1)

    features = [
        *[inherited & flag > 0 for flag in TOKEN_FLAGS],
        *[
            bits & flag > 0
            for bits in (flags, inherited)
            for flag in NODE_FLAGS.values()
        ],
        *[bits & BOILERPLATE_MASK > 0 for bits in (flags, inherited)],
        boilerplate_depth,
        landmark_depth,
        count_ancestors(
            (flags & BOILERPLATE_MASK > 0) & (sum_subtree(has_flag("title")) == 0)
        ),
        count_ancestors((link_density > 0.5) & (text_share < 0.5)),
        # Subtree features.
        forest.depth,
        chars,
        n_text_nodes,
        content_chars,
        text_share,
        link_density,
        ratio(chars, end - nodes),
        ratio(chars, n_text_nodes),
        ratio(sum_subtree(own_punctuation), chars),
        ratio(paragraph_chars, nonlink_chars),
        n_children,
        # Sibling features.
        n_children[parent],
        ratio(nonlink_chars, nonlink_chars[parent]),
        ratio(chars[parent] - chars, n_children[parent] - 1),
        ratio(nodes - parent - 1, end[parent] - parent - 1),
        *[
            values[ancestor]
            for values in (text_share, link_density)
            for ancestor in (parent, parent[parent])
        ],
        *[
            ratio(paragraph_chars, content_chars[root])[ancestor]
            for ancestor in (parent, parent[parent])
        ],
        group_sizes[sibling_groups],
        count_ancestors(is_record),
        # Container features.
        *[
            has_flag(name)[container]
            for name in ("section", "outright", "first_word", "later_word", "prose")
        ],
        *[
            values[container]
            for values in (
                text_share,
                link_density,
                sum_subtree(is_record),
                sum_subtree(has_flag("title")),
            )
        ],
        is_landmark[container],
        ratio(
            sum_preceding(own_content_chars)[container] + content_chars[container],
            content_chars[root],
        ),
        # Page features.
        ratio(sum_preceding(own_chars), chars[root]),
        sum_subtree(is_main_content)[root]
        - count_ancestors(is_main_content)
        - sum_subtree(is_main_content)
        + is_main_content,
        sum_preceding(has_flag("title")),
        sum_subtree(has_flag("title")),
        *[
            ratio(counts, counts[root])
            for counts in (content_chars, landmark_chars, article_chars, prose_chars)
        ],
        *[
            ratio(counts[root], content_chars[root])
            for counts in (landmark_chars, article_chars, prose_chars)
        ],
    ]
    return np.array(features, np.float32)
