"""A naive Bayes domain classifier for text, using only built-in Spark functions.

Domains can be hierarchical, as in `prose/english`. Each level is classified among siblings only, so
the many words that indicate a language do not outweigh the few that indicate, for example, abuse in
any language.

A domain's signature is the set of features it uses far more often than its siblings. Only a
fraction of its texts need to match the signature, and that fraction is also learnt. Plain naive
Bayes would treat the absence of features that only a minority of texts have as overwhelming
evidence against the domain.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoprelay.llm.frames import (
    CheckpointStore,
    materialize_result,
    text_or_empty,
    with_joined_columns,
)
from shoprelay.operators.joins import lookup_join

MAX_EXAMPLES = 5000
# Models with up to this many values are broadcast. Larger ones use a sort-merge join.
_MAX_BROADCAST_WEIGHTS = 4_000_000

_TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+|[^\s\p{L}\p{M}\p{N}]+"
# Occurs once per text. Like the vocabulary marker, it contains a space so no token can collide with it.
_BIAS_FEATURE = "any text"
_UNSEEN_FEATURE_RATE = 1e-9
# Thresholds for including a feature in a signature: the G-statistic of its document counts in the
# domain versus its siblings, and the ratio of its rate in the domain to its rate in the siblings.
_MIN_G_STATISTIC, _MIN_RATE_RATIO = 12, 3


@dataclass(frozen=True)
class Signatures:
    """Feature log rate ratios and the total excess rate for each node of the domain tree."""

    weights: DataFrame  # One row per hashed `feature`, with a weight column per node.
    n_features: int
    rates: Sequence[float]

    def evidence(self, texts_df: DataFrame) -> DataFrame:
        """Compute `evidence`, the log-likelihood ratio that a text matches each node's signature.

        Rows that match on all columns other than `text` must be duplicates; `n_rows` counts them.
        """
        n_rows = F.count_if(F.col("feature") == F.xxhash64(F.lit(_BIAS_FEATURE)))
        log_ratios = [
            F.sum(f"weight_{i}") / n_rows - F.col("n_tokens") * rate
            for i, rate in enumerate(self.rates)
        ]
        can_broadcast = (
            self.n_features * (len(self.rates) + 1) <= _MAX_BROADCAST_WEIGHTS
        )
        weights_df = self.weights.hint("broadcast" if can_broadcast else "merge")
        return (
            lookup_join(_extract_features(texts_df), weights_df, "feature", how="inner")
            .groupBy(*texts_df.drop("text").columns, "n_tokens")
            .agg(n_rows.alias("n_rows"), F.array(*log_ratios).alias("evidence"))
        )


@dataclass(frozen=True)
class DomainClassifier:
    """A fitted model with each domain tree node's signature, example count and match rate."""

    domains: Sequence[str]
    signatures: Signatures
    n_examples: Sequence[float]
    shares: Sequence[float]

    def posteriors(
        self,
        docs_df: DataFrame,
        key: str = "doc_id",
        text: str = "text",
        n_tokens: Column | None = None,
    ) -> DataFrame:
        """Return `n_rows`, `n_tokens` and `memberships` per `key` and `version` (the text's hash).

        Tokens are runs of letters and digits, or of other visible characters. Memberships follow
        the order of `domains` and sum to 1. Null or empty text gets the domain priors.

        To mix by a different token count, such as a tokenizer's, pass it as `n_tokens`. It must be
        the same for identical texts, is treated as 0 if null, and does not affect the memberships.
        """
        nodes = _get_domain_nodes(self.domains)
        scores = {}
        for i, (node, n_examples, match_rate) in enumerate(
            zip(nodes, self.n_examples, self.shares)
        ):
            log_match = F.col("evidence")[i] + math.log(match_rate)
            log_no_match = F.lit(math.log(1 - match_rate))
            log_mixture = F.greatest(log_match, log_no_match) + F.log1p(
                F.exp(-F.abs(log_match - log_no_match))
            )
            scores[node] = log_mixture + math.log(n_examples)

        def sibling_softmax(node: str) -> Column:
            return 1 / sum(
                F.exp(scores[other] - scores[node])
                for other in _get_siblings(node, nodes)
            )

        memberships = [
            math.prod(map(sibling_softmax, _get_domain_nodes([name])))
            for name in self.domains
        ]
        columns = [F.col(key).alias("key"), *_versioned_text_columns(text)]
        posteriors_df = self.signatures.evidence(docs_df.select(columns)).select(
            "key",
            "version",
            "n_rows",
            "n_tokens",
            F.array(*memberships).alias("memberships"),
        )
        if n_tokens is None:
            return posteriors_df
        # Join the count separately: carried with the features, it could be recomputed for each one.
        join_keys = {name: F.col(name) for name in ("key", "version")}
        token_counts_df = docs_df.select(
            *columns, F.zeroifnull(n_tokens).cast("long").alias("n")
        )
        token_counts_df = materialize_result(
            token_counts_df.select(*join_keys, "n")
        ).distinct()
        return with_joined_columns(
            posteriors_df,
            token_counts_df,
            join_keys,
            lambda match: {"n_tokens": match.n},
        )


def fit_domain_classifier(
    docs_df: DataFrame,
    labels_df: DataFrame,
    domains: Sequence[str],
    max_examples: int = MAX_EXAMPLES,
    key: str = "doc_id",
    text: str = "text",
) -> DomainClassifier:
    """Fit on up to `max_examples` rows of `labels_df` (`key`, `domain`), sampled by hash.

    Labels that are null, not in `domains` or have no matching document are ignored, and examples
    are deduplicated. A domain without examples is never predicted; if there are no examples at all,
    siblings tie. Every feature that meets the signature thresholds is kept.
    """
    nodes = _get_domain_nodes(domains)
    spark = docs_df.sparkSession
    if not domains or any(_get_parent(node) in domains for node in nodes):
        raise ValueError("give at least one domain, and none that contains another")
    sample_df = labels_df.select(F.col(key).alias("key"), "domain").filter(
        F.col("domain").isin(*domains)
    )
    sample_df = (
        sample_df.distinct().orderBy(F.xxhash64("key"), "domain").limit(max_examples)
    )
    texts_df = docs_df.select(F.col(key).alias("key"), *_versioned_text_columns(text))

    with CheckpointStore(spark) as checkpoints:
        examples_df = checkpoints.table(
            texts_df.join(F.broadcast(sample_df), "key").drop("key").distinct()
        )
        n_examples = examples_df.agg(
            *[F.count_if(_is_in_domain(node)) + _UNSEEN_FEATURE_RATE for node in nodes]
        ).first()
        signatures = _fit_signatures(examples_df, nodes, n_examples, checkpoints)
        match_conditions = [
            _is_in_domain(node) & (F.col("evidence")[i] > 0)
            for i, node in enumerate(nodes)
        ]
        n_matches = (
            signatures.evidence(examples_df)
            .agg(*map(F.count_if, match_conditions))
            .first()
        )
    match_rates = [(n + 0.5) / (total + 1) for n, total in zip(n_matches, n_examples)]
    return DomainClassifier(tuple(domains), signatures, tuple(n_examples), match_rates)


def _fit_signatures(
    examples_df: DataFrame,
    nodes: list[str],
    n_examples: Sequence[float],
    checkpoints: CheckpointStore,
) -> Signatures:
    agg_exprs, node_indices = [], range(len(nodes))
    for i, in_domain in enumerate(map(_is_in_domain, nodes)):
        agg_exprs.append(F.count_if(in_domain).alias(f"docs_{i}"))
        agg_exprs.append(
            F.sum(F.when(in_domain, F.col("count")).otherwise(0)).alias(f"uses_{i}")
        )
    term_freqs_df = (
        _extract_features(examples_df).groupBy("version", "domain", "feature").count()
    )
    counts_df = checkpoints.table(term_freqs_df.groupBy("feature").agg(*agg_exprs))
    n_occurrences = counts_df.agg(
        *[F.zeroifnull(F.sum(f"uses_{i}")) + _UNSEEN_FEATURE_RATE for i in node_indices]
    ).first()

    columns = {}
    for i, node in enumerate(nodes):
        # A node without siblings is compared with itself, so it has no signature.
        siblings = [
            nodes.index(other) for other in _get_siblings(node, nodes) if other != node
        ] or [i]
        rate = F.col(f"uses_{i}") / n_occurrences[i]
        sibling_rate = (sum(F.col(f"uses_{j}") for j in siblings) + 0.5) / sum(
            n_occurrences[j] for j in siblings
        )
        g_stat = _g_statistic(
            [F.col(f"docs_{i}"), sum(F.col(f"docs_{j}") for j in siblings)],
            [n_examples[i], sum(n_examples[j] for j in siblings)],
        )
        in_signature = (g_stat >= _MIN_G_STATISTIC) & (
            rate >= _MIN_RATE_RATIO * sibling_rate
        )
        columns[f"weight_{i}"] = F.when(in_signature, F.log(rate / sibling_rate))
        columns[f"excess_{i}"] = F.when(in_signature, rate - sibling_rate)

    bias_df = examples_df.sparkSession.range(1).select(
        F.xxhash64(F.lit(_BIAS_FEATURE)).alias("feature")
    )
    weights_df = counts_df.withColumns(columns).select("feature", *columns)
    weights_df = weights_df.dropna("all", subset=list(columns))
    weights_df = materialize_result(
        weights_df.unionByName(bias_df, allowMissingColumns=True).fillna(0)
    )
    n_features, *rates = weights_df.agg(
        F.count("*"), *[F.sum(f"excess_{i}") for i in node_indices]
    ).first()
    return Signatures(weights_df, n_features, rates)


def _versioned_text_columns(text: str) -> list[Column]:
    return [F.xxhash64(text).alias("version"), text_or_empty(text).alias("text")]


def _is_in_domain(node: str) -> Column:
    return F.concat("domain", F.lit("/")).startswith(f"{node}/")


def _extract_features(texts_df: DataFrame) -> DataFrame:
    """Replace `text` with `n_tokens` and explode to one row per occurrence of a hashed `feature`.

    The features are the text's tokens, plus one vocabulary size marker for every eight tokens.
    """
    tokens_df = texts_df.withColumn(
        "tokens", F.regexp_extract_all("text", F.lit(_TOKEN_PATTERN), 0)
    ).drop("text")
    vocab_size_bucket = F.length(F.bin(F.size(F.array_distinct("tokens"))))
    marker = F.concat(F.lit("vocabulary "), vocab_size_bucket.cast("string"))
    markers = F.array_repeat(marker, F.ceil(F.size("tokens") / 8).cast("int"))
    features_df = tokens_df.withColumns(
        {
            "n_tokens": F.size("tokens").cast("long"),
            "tokens": F.concat("tokens", markers, F.array(F.lit(_BIAS_FEATURE))),
        }
    )
    exploded_df = features_df.withColumn("feature", F.explode_outer("tokens")).drop(
        "tokens"
    )
    return exploded_df.withColumn("feature", F.xxhash64("feature"))


def _g_statistic(observed: Sequence[Column], sizes: Sequence[float]) -> Column:
    pooled_rate = sum(observed) / sum(sizes)
    terms = (
        F.when(n > 0, n * F.log(n / (pooled_rate * size)))
        for n, size in zip(observed, sizes)
    )
    return 2 * sum(term.otherwise(0.0) for term in terms)


def _get_domain_nodes(domains: Sequence[str]) -> list[str]:
    """Return the domains and all their ancestors, sorted."""
    paths = [domain.split("/") for domain in domains]
    return sorted(
        {"/".join(path[: depth + 1]) for path in paths for depth in range(len(path))}
    )


def _get_parent(node: str) -> str:
    return node.rpartition("/")[0]


def _get_siblings(node: str, nodes: Sequence[str]) -> list[str]:
    return [other for other in nodes if _get_parent(other) == _get_parent(node)]
