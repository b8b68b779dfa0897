import math
from collections import Counter

import numpy as np
import pytest

from shoprelay.llm.domains import fit_domain_classifier
from shoprelay.llm.frames import read_table
from shoprelay.llm.mixing import ConvergenceError, fit_mixture, fit_rates
from shoprelay.llm.queries import MIX_WEIGHTS, domain_labels
from shoprelay.storage import folders
from tests.helpers import rows
from tests.llm.corpora import documents, prose, with_extra_columns

LABELS_SCHEMA = "doc_id long, domain string"


@pytest.fixture(scope="module")
def soft(spark):
    """Return documents with heavily overlapping domain memberships, and their token contributions per domain."""
    rng = np.random.default_rng(0)
    memberships = rng.dirichlet([1.5, 0.6, 0.4], 600)
    token_counts = rng.integers(1, 500, 600)
    docs = [
        (n, 0, 1, int(t), p.tolist())
        for n, (t, p) in enumerate(zip(token_counts, memberships))
    ]
    schema = (
        "key long, version long, n_rows long, n_tokens long, memberships array<double>"
    )
    return spark.createDataFrame(docs, schema), (memberships * token_counts[:, None]).T


def test_expected_token_counts_match_targets(soft):
    docs_df, contributions = soft
    mixture = fit_rates(docs_df, {"a": 4, "b": 3, "c": 3}, budget=100_000)
    _, rates, copies = np.array(rows(mixture.rates, "key", "rate", "copies")).T
    assert rates.min() >= 0 and rates.max() <= 4
    assert contributions @ rates == pytest.approx([40_000, 30_000, 30_000], rel=0.01)
    assert contributions @ rates == pytest.approx(list(mixture.expected.values()))
    assert contributions @ copies == pytest.approx(contributions @ rates, rel=0.08)
    assert np.abs(copies - rates).max() < 1


def test_infeasible_targets_yield_least_squares_optimum(soft):
    docs_df, contributions = soft
    mixture = fit_rates(docs_df, {"a": 0, "b": 0, "c": 1}, budget=40_000, max_rate=2)
    sizes = contributions.sum(axis=1)
    targets = np.array([0, 0, 40_000])
    # Compute the reference solution by coordinate descent, one document's rate at a time.
    best_rates = np.zeros(contributions.shape[1])
    residuals = -targets / sizes
    for i, doc_tokens in [*enumerate(contributions.T)] * 200:
        rate = np.clip(
            best_rates[i]
            - doc_tokens @ residuals / (doc_tokens @ (doc_tokens / sizes)),
            0,
            2,
        )
        best_rates[i], residuals = (
            rate,
            residuals + (rate - best_rates[i]) * doc_tokens / sizes,
        )
    assert list(mixture.expected.values()) == pytest.approx(
        contributions @ best_rates, rel=0.03
    )
    assert rows(mixture.rates.selectExpr("min(rate)", "max(rate)")) == [(0, 2)]


def test_cleans_up_all_checkpoints_except_final_rates(soft, folder, monkeypatch):
    monkeypatch.setattr(
        folders, "fresh_folder", lambda _, kind: folder / folders.make_unique_name(kind)
    )
    with pytest.raises(ConvergenceError):
        fit_rates(soft[0], {"a": 1, "b": 1, "c": 1}, tolerance=0, max_steps=10)
    mixture = fit_rates(soft[0], {"a": 1, "b": 1, "c": 1})
    assert sum(len((folder / name).names()) for name in folder.names()) == 1
    assert mixture.rates.count() == 600


def test_classifier_accuracy_on_held_out_documents(spark, data_dir):
    input_dir = str(data_dir / "sf0.1")
    domains = list(MIX_WEIGHTS)
    docs_df = read_table(spark, input_dir, "documents")
    labels_df = domain_labels(spark, input_dir)
    classifier = fit_domain_classifier(
        docs_df, labels_df.filter("doc_id % 3 > 0"), domains
    )
    held_out_df = labels_df.filter("doc_id % 3 = 0").withColumnRenamed("doc_id", "key")
    predictions = rows(
        classifier.posteriors(docs_df).join(held_out_df, "key"), "domain", "memberships"
    )
    assert all(sum(probs) == pytest.approx(1) for _, probs in predictions)
    assert (
        np.mean([domains[np.argmax(probs)] == domain for domain, probs in predictions])
        > 0.95
    )


def reference_posteriors(examples, texts):
    """Compute posteriors for two domains, each given as a list of example texts with space-separated tokens."""

    def extract_features(text):
        tokens = text.split()
        vocab_feature = f"vocabulary {max(len(set(tokens)).bit_length(), 1)}"
        return Counter(
            [*tokens, *[vocab_feature] * math.ceil(len(tokens) / 8), "any text"]
        )

    def score_domain(positives, negatives):
        bags = [list(map(extract_features, group)) for group in (positives, negatives)]
        term_freqs = [sum(group, Counter()) for group in bags]
        signature = {}
        for feature in term_freqs[0]:
            doc_freqs = [sum(feature in bag for bag in group) for group in bags]
            pooled_rate = sum(doc_freqs) / (len(positives) + len(negatives))
            g_stat = 2 * sum(
                n * math.log(n / pooled_rate / len(group))
                for n, group in zip(doc_freqs, bags)
                if n
            )
            rates = (
                term_freqs[0][feature] / term_freqs[0].total(),
                (term_freqs[1][feature] + 0.5) / term_freqs[1].total(),
            )
            if g_stat >= 12 and rates[0] >= 3 * rates[1]:
                signature[feature] = rates

        def log_likelihood_ratio(text):
            bag, n = extract_features(text), len(text.split())
            return sum(
                bag[f] * math.log(a / b) - n * (a - b)
                for f, (a, b) in signature.items()
            )

        coverage = (sum(log_likelihood_ratio(text) > 0 for text in positives) + 0.5) / (
            len(positives) + 1
        )
        return [
            len(positives)
            * (coverage * math.exp(log_likelihood_ratio(text)) + 1 - coverage)
            for text in texts
        ]

    odds = np.array([score_domain(*examples), score_domain(*examples[::-1])]).T
    return odds / odds.sum(axis=1, keepdims=True)


@pytest.mark.parametrize("is_broadcast", [True, False])
def test_posteriors_match_reference(spark, monkeypatch, is_broadcast):
    if not is_broadcast:
        monkeypatch.setattr("shoprelay.llm.domains._MAX_BROADCAST_WEIGHTS", 0)
    examples = [
        [prose(n, 30, lang).replace(".", "") for n in range(40)]
        for lang in ("en", "de")
    ]
    texts = [*examples[0], *examples[1], "the der", "of und die", "neither", ""]
    docs_df = documents(spark, texts)
    labels_df = spark.createDataFrame(
        [(n, "en" if n < 40 else "de") for n in range(80)], LABELS_SCHEMA
    )
    posteriors_df = fit_domain_classifier(docs_df, labels_df, ["en", "de"]).posteriors(
        docs_df
    )
    actual = np.array(
        [memberships for _, memberships in rows(posteriors_df, "key", "memberships")]
    )
    assert actual == pytest.approx(reference_posteriors(examples, texts), rel=1e-6)


def test_classifies_texts_lacking_minority_features_of_their_domain(spark):
    # The toxic and corrupted texts are synthetic test data.
    toxic = [prose(n, 300).replace(". ", " nitwit. ", 6) for n in range(60)]
    corrupted = [prose(n, 300).replace(" ", " ### ") for n in range(60, 100)]
    docs_df = documents(
        spark, toxic + corrupted + [prose(n, 300) for n in range(100, 220)]
    )
    labels_df = spark.createDataFrame(
        [(n, "rude" if n < 60 else "civil") for n in range(200)], LABELS_SCHEMA
    )
    posteriors_df = fit_domain_classifier(
        docs_df, labels_df, ["rude", "civil"]
    ).posteriors(docs_df)
    toxic_probs = [probs[0] for _, probs in rows(posteriors_df, "key", "memberships")]
    assert min(toxic_probs[:60]) > 0.99 and max(toxic_probs[60:]) < 0.05


def test_mixes_corpus_with_edge_case_rows(spark):
    english = [(n, prose(n, 120)) for n in range(90)]
    german = [(n, prose(n, 120, "de")) for n in range(100, 127)]
    edge_cases = [
        (200, None),
        (201, ""),
        (None, prose(0, 120, "de")),
        german[0],
        german[0],
    ]
    docs_df = with_extra_columns(
        documents(spark, english + german + edge_cases), "copies", "key", "rate"
    )
    labels = [(n, "en") for n in range(30)] + [(n, "de") for n in range(100, 120)]
    labels += [(1, "en"), (2, None), (None, "de"), (999, "de")]
    labels = spark.createDataFrame(labels, LABELS_SCHEMA)

    mixture = fit_mixture(docs_df, labels, {"en": 1, "de": 1, "absent": 5})
    assert mixture.expected == pytest.approx(
        {"en": 7800, "de": 7800, "absent": 0}, abs=20
    )
    counts = dict(mixture.apply(docs_df).groupBy("doc_id").count().collect())
    assert [counts.get(doc_id, 0) for doc_id in (100, 101, None, 200, 201)] == [
        6,
        2,
        2,
        0,
        0,
    ]
    assert 45 <= sum(counts.get(n, 0) for n in range(90)) <= 75
    assert mixture.apply(docs_df).columns == docs_df.columns


def test_samples_each_document_once_without_labels(spark):
    docs_df = documents(spark, ["a few words", prose(1, 200_000)])
    labels_df = spark.createDataFrame([], LABELS_SCHEMA)
    weights = {"a": 1, "b": 1}
    assert rows(fit_mixture(docs_df, labels_df, weights).apply(docs_df), "doc_id") == [
        (0,),
        (1,),
    ]
    assert fit_mixture(docs_df.limit(0), labels_df, weights).rates.isEmpty()
