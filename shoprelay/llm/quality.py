"""Filter out documents whose character and common-word distributions are atypical of their language.

A language's reference profile is the mean histogram of its documents. Documents are compared with
it by Jensen-Shannon distance, which ranges from 0 for identical to 1 for disjoint distributions.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoprelay.llm.batches import (
    Words,
    to_list_array,
    sizes_to_offsets,
    mix_hash64,
    slices,
    with_arrow_columns,
)
from shoprelay.llm.frames import CheckpointStore, text_or_empty

CHAR_CLASSES = (
    "lower",
    "upper",
    "uncased",
    "digit",
    "space",
    "punctuation",
    "symbol",
    "other",
)
SYMBOLS = "#*$%&|<>"

# Character class by Unicode category, falling back to the category's first letter.
_CATEGORY_CLASSES = {
    "Ll": "lower",
    "Lu": "upper",
    "L": "uncased",
    "M": "uncased",
    "N": "digit",
    "P": "punctuation",
}
# Leading and trailing punctuation that is stripped when normalising a word.
_TRIM_PUNCTUATION = ".,;:!?\"'()«»“”„¿¡"
# A document at this distance from its language's unweighted mean gets a weight of about one third.
_TYPICAL_DISTANCE = 0.2

_METRICS_SCHEMA = pa.schema(
    {
        "n_words": pa.int64(),
        "word_chars": pa.int64(),
        "n_symbols": pa.int64(),
        "n_dup_lines": pa.int64(),
        "n_repeat_words": pa.int64(),
        "reference_lang": pa.string(),
        "char_distance": pa.float64(),
        "word_distance": pa.float64(),
        "kept": pa.bool_(),
    }
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to pass the quality filter.

    The base rules require at least `min_words` words, with at most `max_repeat_percent` of them in
    repeated n-grams of `repeat_width` words. A histogram is compared only if the text has at least
    `min_histogram_chars` characters or `min_histogram_words` words, respectively. Short texts have
    noisy histograms, so each squared distance threshold is raised by the divergence expected from
    sampling noise plus `noise` standard deviations.
    """

    min_words: int = 20
    repeat_width: int = 8
    max_repeat_percent: int = 30
    min_histogram_chars: int = 80
    min_histogram_words: int = 40
    max_char_distance: float = 0.17
    max_word_distance: float = 0.2
    noise: float = 2.0


@dataclass(frozen=True)
class LanguageProfile:
    """A language's distributions over `CHAR_CLASSES` and its common `words` plus an "other" bin."""

    words: Sequence[str]
    char_shares: Sequence[float]
    word_shares: Sequence[float]


def fit_language_profiles(
    docs: DataFrame,
    n_common: int = 24,
    min_docs: int = 10,
    max_languages: int = 1000,
    rules: QualityRules = QualityRules(),
    text: str = "text",
    lang: str = "lang",
) -> dict[str, LanguageProfile]:
    """Fit a reference profile per language from all documents that are long enough to compare.

    The common words are the top `n_common` by document frequency, with ties broken alphabetically.
    Per-document distributions are first averaged with equal weight, regardless of length, and then
    averaged again with outliers down-weighted, so junk in the corpus barely affects the profile.

    Null languages and languages with fewer than `min_docs` documents get no profile. More than
    `max_languages` profiles raise a ValueError, because the profiles are sent to every task.
    """
    texts = docs.select(
        F.col(lang).cast("string").alias("lang"), text_or_empty(text).alias("text")
    )
    texts = texts.filter("lang IS NOT NULL")
    doc_frequencies = texts.mapInArrow(
        _count_document_frequencies, "lang string, word string, n long"
    )
    frequency_window = Window.partitionBy("lang").orderBy(F.desc("n"), "word")
    top_words = (
        doc_frequencies.groupBy("lang", "word")
        .agg(F.sum("n").alias("n"))
        .withColumn("rank", F.row_number().over(frequency_window))
        .filter(F.col("rank") <= n_common)
        .groupBy("lang")
        .agg(F.sort_array(F.collect_list("word")).alias("words"), F.max("n").alias("n"))
        .filter(F.col("n") >= min_docs)
    )
    common_words = {row.lang: row.words for row in top_words.take(max_languages + 1)}
    if len(common_words) > max_languages:
        raise ValueError(f"column {lang} holds more than {max_languages} languages")

    compute = partial(
        _compute_text_distributions,
        common=common_words,
        min_words=rules.min_histogram_words,
    )
    schema = pa.schema({"shares": pa.list_(pa.float64())})
    shares = with_arrow_columns(texts, [F.col("text"), F.col("lang")], compute, schema)
    with CheckpointStore(docs.sparkSession) as checkpoints:
        shares = checkpoints.table(shares.select("lang", "shares")).filter(
            F.size("shares") > 0
        )
        unweighted_means = _collect_mean_distributions(
            shares.withColumn("weight", F.lit(1.0)), min_docs, max_languages
        )
        inputs = [F.col("shares"), F.col("lang")]
        weight_schema = pa.schema({"weight": pa.float64()})
        weighted = with_arrow_columns(
            shares,
            inputs,
            partial(_compute_typicality_weights, means=unweighted_means),
            weight_schema,
        )
        means = _collect_mean_distributions(weighted, min_docs, max_languages)
    n_char_bins = len(CHAR_CLASSES)
    return {
        name: LanguageProfile(
            common_words[name], mean[:n_char_bins], mean[n_char_bins:]
        )
        for name, mean in means.items()
    }


def _collect_mean_distributions(
    shares: DataFrame, min_docs: int, max_languages: int
) -> dict[str, list[float]]:
    weighted_mean = F.try_divide(
        F.sum(F.col("share") * F.col("weight")), F.sum("weight")
    )
    means = (
        shares.select("lang", "weight", F.posexplode("shares").alias("bin", "share"))
        .groupBy("lang", "bin")
        .agg(F.round(weighted_mean, 9).alias("share"), F.count("*").alias("n"))
        .filter(F.col("n") >= min_docs)
        .groupBy("lang")
        .agg(F.sort_array(F.collect_list(F.struct("bin", "share")))["share"])
    )
    return dict(sorted(means.take(max_languages)))


def evaluate_quality(
    docs: DataFrame,
    references: Mapping[str, LanguageProfile],
    rules: QualityRules = QualityRules(),
    text: str = "text",
    lang: str = "lang",
) -> DataFrame:
    """Add quality metrics and the `base_failed` and `kept` flags to every row.

    Words are delimited by ASCII whitespace. The counts are `n_words`, `word_chars`, `n_symbols`,
    `n_dup_lines` (non-blank lines that duplicate an earlier line) and `n_repeat_words`.
    `char_distance` and `word_distance` are measured against `reference_lang`, which is normally the
    document's labelled language. The language with the smallest word distance is used instead if
    the label is null, or if the labelled language exceeds the word distance threshold and the text
    uses the nearest language's common words at no less than half their usual rate.

    A distance is null, and never causes rejection, if the text is too short or its language has no
    profile. Null text is treated as empty and fails the base rules. Each row is evaluated
    independently on its full text. Other columns pass through unless an output column replaces them.
    """
    inputs = [text_or_empty(text), F.col(lang).cast("string")]
    compute = partial(_compute_metrics, references=dict(references), rules=rules)
    metrics_df = with_arrow_columns(docs, inputs, compute, _METRICS_SCHEMA)
    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    return metrics_df.withColumns(
        {"base_failed": base_failed, "kept": F.col("kept") & ~base_failed}
    )


def jensen_shannon(counts: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """Return the base-2 Jensen-Shannon distance from each row of `counts` to `shares`."""
    observed = _normalise_counts(counts)
    mixture = np.maximum((observed + shares) / 2, 1e-300)
    kl_terms = sum(
        probs * np.log2(np.maximum(probs, 1e-300) / mixture)
        for probs in (observed, shares)
    )
    return np.sqrt(np.clip(kl_terms.sum(axis=1) / 2, 0, 1))


def _normalise_counts(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def _classify_char(char: str) -> int:
    if char in SYMBOLS:
        return CHAR_CLASSES.index("symbol")
    if char in " \t\n\x0b\x0c\r":
        return CHAR_CLASSES.index("space")
    category = unicodedata.category(char)
    class_name = _CATEGORY_CLASSES.get(category) or _CATEGORY_CLASSES.get(
        category[0], "other"
    )
    return CHAR_CLASSES.index(class_name)


def _char_histograms(texts: pa.StringArray) -> np.ndarray:
    code_points = np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le"), "<u4")
    code_point_counts = np.bincount(code_points, minlength=1)
    class_lookup = np.zeros(len(code_point_counts), np.uint8)
    class_lookup[code_point_counts > 0] = [
        _classify_char(chr(code_point))
        for code_point in np.flatnonzero(code_point_counts)
    ]
    classes_per_text = np.split(
        class_lookup[code_points],
        sizes_to_offsets(pc.utf8_length(texts).to_numpy())[1:-1],
    )
    return np.array(
        [
            np.bincount(classes, minlength=len(CHAR_CLASSES))
            for classes in classes_per_text
        ]
    )


def _normalise_vocabulary(words: Words) -> pa.StringArray:
    return pc.utf8_lower(pc.utf8_trim(words.vocabulary, _TRIM_PUNCTUATION))


def _word_histograms(
    words: Words, word_lists: Sequence[Sequence[str]]
) -> Iterator[np.ndarray]:
    """For each word list, yield per-text counts of its words, with a final bin for all others."""
    vocabulary = pa.array(
        sorted({word for common_words in word_lists for word in common_words}),
        pa.string(),
    )
    codes = (
        pc.index_in(_normalise_vocabulary(words), vocabulary)
        .fill_null(-1)
        .to_numpy()[words.codes]
    )
    doc_indices = words.owners[codes >= 0]
    codes = codes[codes >= 0]
    for common_words in word_lists:
        n_bins = len(common_words) + 1
        bins = (
            pc.index_in(vocabulary, pa.array(common_words, pa.string()))
            .fill_null(n_bins - 1)
            .to_numpy()
        )
        counts = np.bincount(
            doc_indices * n_bins + bins[codes], minlength=len(words.counts) * n_bins
        )
        counts = counts.reshape(-1, n_bins)
        counts[:, -1] = words.counts - counts[:, :-1].sum(axis=1)
        yield counts


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each word's document frequency per language, partially aggregated by batch slice."""
    for chunk in (chunk for batch in batches for chunk in slices(batch)):
        words = Words.of(chunk["text"])
        terms = _normalise_vocabulary(words).dictionary_encode()
        langs = chunk["lang"].dictionary_encode()
        n_terms = max(len(terms.dictionary), 1)
        doc_term_keys = np.sort(
            words.owners * n_terms + terms.indices.to_numpy()[words.codes]
        )
        doc_indices, term_ids = np.divmod(
            doc_term_keys[np.diff(doc_term_keys, prepend=-1) > 0], n_terms
        )
        lang_term_keys = (
            langs.indices.to_numpy().astype(np.int64)[doc_indices] * n_terms + term_ids
        )
        unique_keys, counts = np.unique(lang_term_keys, return_counts=True)
        lang = langs.dictionary.take(unique_keys // n_terms)
        word = terms.dictionary.take(unique_keys % n_terms)
        yield pa.record_batch({"lang": lang, "word": word, "n": counts}).filter(
            pc.not_equal(word, "")
        )


def _compute_text_distributions(
    texts: pa.StringArray,
    langs: pa.StringArray,
    common: Mapping[str, list[str]],
    min_words: int,
) -> list[pa.ListArray]:
    """Return each text's character and common-word distributions, concatenated.

    The list is empty if the text has fewer than `min_words` words or its language is not in `common`.
    """
    words = Words.of(texts)
    char_shares = _normalise_counts(_char_histograms(texts))
    doc_langs = langs.to_numpy(zero_copy_only=False)
    batch_langs = [lang for lang in set(doc_langs) if lang in common]
    shares = [np.empty(0)] * len(texts)
    for lang, counts in zip(
        batch_langs, _word_histograms(words, [common[lang] for lang in batch_langs])
    ):
        combined_shares = np.hstack([char_shares, _normalise_counts(counts)])
        for row in np.flatnonzero((doc_langs == lang) & (words.counts >= min_words)):
            shares[row] = combined_shares[row]
    return [to_list_array(np.concatenate(shares), np.array(list(map(len, shares))))]


def _compute_typicality_weights(
    shares: pa.ListArray, langs: pa.StringArray, means: Mapping[str, list[float]]
) -> list[np.ndarray]:
    """Weight each text by a Gaussian kernel of its distances from its language's mean."""
    weights = np.zeros(len(shares))
    n_char_bins = len(CHAR_CLASSES)
    for lang in means.keys() & langs.unique().to_pylist():
        lang_mask, mean = pc.equal(langs, lang).to_numpy(
            zero_copy_only=False
        ), np.array(means[lang])
        lang_shares = (
            shares.filter(lang_mask).flatten().to_numpy().reshape(-1, len(mean))
        )
        char_distances, word_distances = (
            jensen_shannon(lang_shares[:, bins], mean[bins])
            for bins in np.s_[:n_char_bins, n_char_bins:]
        )
        weights[lang_mask] = np.exp(
            -(char_distances**2 + word_distances**2) / _TYPICAL_DISTANCE**2
        )
    return [weights]


def _count_duplicate_lines(texts: pa.StringArray) -> np.ndarray:
    lines = pc.split_pattern(texts, "\n")
    is_non_blank = pc.not_equal(pc.ascii_trim_whitespace(lines.flatten()), "")
    line_ids = (
        lines.flatten().filter(is_non_blank).dictionary_encode().indices.to_numpy()
    )
    doc_line_keys = np.sort(
        pc.list_parent_indices(lines).filter(is_non_blank).to_numpy() << 32 | line_ids
    )
    return np.bincount(
        doc_line_keys[1:][doc_line_keys[1:] == doc_line_keys[:-1]] >> 32,
        minlength=len(texts),
    )


def _count_repeated_words(words: Words, width: int) -> np.ndarray:
    starts, hashes = words.windows(width)
    hashes = hashes + mix_hash64(words.owners[starts].astype(np.uint64))
    order = np.argsort(hashes)
    duplicate_indices = np.flatnonzero(np.diff(hashes[order]) == 0)
    repeated_starts = starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    is_covered = np.zeros(len(words.codes), bool)
    for offset in range(width):
        is_covered[repeated_starts + offset] = True
    return np.bincount(words.owners[is_covered], minlength=len(words.counts))


def _compute_distance_thresholds(
    base_threshold: float, n_bins: int, sample_sizes: np.ndarray, n_stddevs: float
) -> np.ndarray:
    """Return the maximum allowed distance for histograms with the given sample sizes.

    Under sampling noise alone, 8 ln(2) n times the divergence of n observations follows a
    chi-squared distribution.
    """
    chi_squared = n_bins - 1 + n_stddevs * np.sqrt(2 * (n_bins - 1))
    return np.sqrt(
        base_threshold**2 + chi_squared / (8 * np.log(2) * np.maximum(sample_sizes, 1))
    )


def _compare_to_profiles(
    words: Words,
    char_counts: np.ndarray,
    langs: pa.StringArray,
    references: Mapping[str, LanguageProfile],
    rules: QualityRules,
) -> list:
    """Return each text's reference language, character and word distances, and whether both pass."""
    profile_langs = pa.array(list(references), pa.string())
    profiles = list(references.values())
    rows = np.arange(len(char_counts))
    n_chars = char_counts.sum(axis=1)
    if not profiles:
        return [[None] * len(rows)] * 3 + [[True] * len(rows)]
    word_distances = np.zeros((len(profiles), len(rows)))
    within_threshold, uses_common_words = np.zeros((2, *word_distances.shape), bool)
    for i, counts in enumerate(
        _word_histograms(words, [profile.words for profile in profiles])
    ):
        word_distances[i] = jensen_shannon(counts, np.array(profiles[i].word_shares))
        word_thresholds = _compute_distance_thresholds(
            rules.max_word_distance, counts.shape[1], words.counts, rules.noise
        )
        within_threshold[i] = word_distances[i] <= word_thresholds
        uses_common_words[i] = (
            _normalise_counts(counts)[:, :-1].sum(axis=1)
            >= sum(profiles[i].word_shares[:-1]) / 2
        )

    label_idx = pc.index_in(langs, profile_langs).fill_null(-1).to_numpy()
    nearest_idx = word_distances.argmin(axis=0)
    # Lacking the labelled language's common words is not enough to reassign a text to another.
    selected_idx = np.where(
        (label_idx >= 0)
        & (within_threshold[label_idx, rows] | ~uses_common_words[nearest_idx, rows]),
        label_idx,
        nearest_idx,
    )
    char_shares = np.array([profile.char_shares for profile in profiles])[selected_idx]
    char_distances = jensen_shannon(char_counts, char_shares)
    # Characters within a word tend to share a class, so each word counts as one observation.
    char_thresholds = _compute_distance_thresholds(
        rules.max_char_distance, len(CHAR_CLASSES), words.counts, rules.noise
    )

    is_unknown_lang = (label_idx < 0) & langs.is_valid().to_numpy(zero_copy_only=False)
    skip_chars = is_unknown_lang | (n_chars < rules.min_histogram_chars)
    skip_words = is_unknown_lang | (words.counts < rules.min_histogram_words)
    return [
        profile_langs.take(pa.array(selected_idx, mask=skip_chars & skip_words)),
        pa.array(char_distances, mask=skip_chars),
        pa.array(word_distances[selected_idx, rows], mask=skip_words),
        (skip_chars | (char_distances <= char_thresholds))
        & (skip_words | within_threshold[selected_idx, rows]),
    ]


def _compute_metrics(
    texts: pa.StringArray,
    langs: pa.StringArray,
    references: Mapping[str, LanguageProfile],
    rules: QualityRules,
) -> list:
    words = Words.of(texts)
    char_counts = _char_histograms(texts)
    return [
        words.counts,
        char_counts.sum(axis=1) - char_counts[:, CHAR_CLASSES.index("space")],
        char_counts[:, CHAR_CLASSES.index("symbol")],
        _count_duplicate_lines(texts),
        _count_repeated_words(words, rules.repeat_width),
        *_compare_to_profiles(words, char_counts, langs, references, rules),
    ]
