"""Corpus preprocessing pipeline: filter, deduplicate, mix and tokenize raw documents.

Each stage takes a SparkSession, the previous stage's output and the corpus directory. All stages
except the last return exactly the `documents` columns, so extra input columns of any name are
ignored. No stage truncates long texts, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoprelay.llm.bpe import get_default_tokenizer_file, round_trip
from shoprelay.llm.domains import fit_domain_classifier
from shoprelay.llm.frames import (
    TABLE_SCHEMAS,
    CheckpointStore,
    read_table,
    text_or_empty,
)
from shoprelay.llm.jaccard import drop_near_duplicates
from shoprelay.llm.line_dedup import dedup_lines
from shoprelay.llm.mixing import fit_rates
from shoprelay.llm.quality import QualityRules, fit_language_profiles, evaluate_quality
from shoprelay.llm.queries import ENGLISH, JUNK, OTHER_LANGUAGES, TOXIC, domain_labels
from shoprelay.llm.token_counts import estimate_token_count
from shoprelay.session import build_session

COLUMNS = list(TABLE_SCHEMAS["documents"])

# Target share of tokens per domain in the final corpus.
DOMAIN_WEIGHTS = {ENGLISH: 0.6, OTHER_LANGUAGES: 0.4, JUNK: 0.0, TOXIC: 0.0}


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents that pass the quality rules. Null and empty texts always fail.

    Duplicate rows get the same result.
    """
    return (
        evaluate_quality(docs, fit_language_profiles(docs))
        .filter("kept")
        .select(COLUMNS)
    )


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that already appear in an earlier document.

    A document is dropped if this takes it below the minimum word count of the quality rules. Texts
    with no lines removed, including nulls, pass through unchanged. Rows with the same id and text
    are treated as one document and all get the same result.
    """
    deduped_df = dedup_lines(docs.select(COLUMNS))
    is_unchanged = F.col("n_exact_lines") + F.col("n_near_lines") == 0
    has_min_words = F.col("text").rlike(rf"^(?:\s*+\S++){{{QualityRules.min_words}}}")
    filtered_df = deduped_df.filter(is_unchanged | has_min_words)
    return filtered_df.withColumn("n_chars", F.length("text").cast("long")).select(
        COLUMNS
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Documents are clustered on both their current and original text, because line deduplication
    reduces a near-duplicate to its edited lines. A text with no words forms its own cluster.
    Duplicate rows that contain words are reduced to one.
    """
    return drop_near_duplicates(
        docs.select(COLUMNS), originals=read_table(spark, sf_dir, "documents")
    )


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the largest sample, without replacement, whose token shares match `DOMAIN_WEIGHTS`.

    The domain classifier is trained on the labelled raw documents, since earlier stages remove most
    examples of the unwanted domains. Token counts are estimated from the vocabulary, so the stage
    stays in the JVM. Texts with no tokens are not sampled, and duplicate rows share one random draw.
    """
    raw_docs = read_table(spark, sf_dir, "documents")
    classifier = fit_domain_classifier(
        raw_docs, domain_labels(spark, sf_dir), list(DOMAIN_WEIGHTS)
    )
    docs = docs.select(COLUMNS)
    posteriors = classifier.posteriors(
        docs, n_tokens=estimate_token_count(get_default_tokenizer_file())
    )
    return fit_rates(posteriors, DOMAIN_WEIGHTS, max_rate=1.0).apply(docs)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and flag whether it decodes back to its text, treating null as empty."""
    return round_trip(docs.select(COLUMNS), get_default_tokenizer_file()).select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        (F.col("decoded") == text_or_empty("text")).alias("decodes_to_text"),
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", cut_repeated_lines),
    ("jaccard_join", keep_one_of_near_copies),
    ("domain_mixing", mix_domains),
    ("bpe_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, checkpointing each result to shared storage."""
    checkpoints = CheckpointStore(spark)
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoints.table(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=run.__doc__)
    parser.add_argument("corpus", help="folder of the corpus's Parquet tables")
    parser.add_argument("output", help="new folder for the token ids")
    folders = parser.parse_args()
    run(build_session(), folders.corpus).write.parquet(folders.output)
