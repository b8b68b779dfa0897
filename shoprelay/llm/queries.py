"""Queries that run each operator with production settings on a full table from a corpus folder."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoprelay.llm import ranked_bpe
from shoprelay.llm.bpe import get_default_tokenizer_file, round_trip
from shoprelay.llm.chat import format_chats
from shoprelay.llm.frames import CheckpointStore, read_table
from shoprelay.llm.html_extraction import extract_main_text, fit_extractor
from shoprelay.llm.jaccard import find_jaccard_components
from shoprelay.llm.line_dedup import dedup_lines
from shoprelay.llm.mixing import fit_mixture
from shoprelay.llm.neighbours import build_index
from shoprelay.llm.pii import replace_pii
from shoprelay.llm.quality import fit_language_profiles, evaluate_quality
from shoprelay.llm.warc import read_warc, write_warc
from shoprelay.operators.joins import lookup_join
from shoprelay.storage.folders import fresh_folder

# Spark config key for the PII surrogate secret. The default is public, so use it only for testing.
SECRET_SETTING = "spark.shoprelay.pii.secret"
TRIAL_SECRET = "trial run"

# WARC records require a capture timestamp, which the pages table does not have.
CAPTURED_AT = datetime.datetime(2026, 1, 1, tzinfo=datetime.UTC)

# Domains derived from the labels. Text of any quality can be toxic, so toxicity takes precedence.
TOXIC, JUNK = "toxic", "civil/junk"
ENGLISH = "civil/prose/english"
OTHER_LANGUAGES = "civil/prose/other_languages"

# Target token share per domain, for a data mixture that upweights non-English languages.
MIX_WEIGHTS = {ENGLISH: 0.5, OTHER_LANGUAGES: 0.45, JUNK: 0.05, TOXIC: 0.0}


def domain_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each labelled document a `domain`, checking toxicity, then quality, then language."""
    docs = read_table(spark, folder, "documents")
    doc_langs = docs.groupBy("doc_id").agg(F.min("lang").alias("lang"))
    is_clean = (F.col("quality") == 1) & (F.col("toxic") == 0)
    domain = (
        F.when(F.col("toxic") == 1, TOXIC)
        .when(F.col("quality") == 0, JUNK)
        .when(is_clean & (F.col("lang") == "en"), ENGLISH)
        .when(is_clean & (F.col("lang") != "en"), OTHER_LANGUAGES)
    )
    labels = read_table(spark, folder, "labels").distinct()
    return labels.join(doc_langs, "doc_id").select("doc_id", domain.alias("domain"))


def pii_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """Replace each document's PII with surrogates and report the replacement count and PII types."""
    secret = spark.conf.get(SECRET_SETTING, TRIAL_SECRET).encode()
    return replace_pii(read_table(spark, folder, "documents"), secret).select(
        "doc_id",
        "text",
        F.size("surrogates").cast("long").alias("n_replaced"),
        F.array_join(F.sort_array(F.array_distinct("surrogates.kind")), ",").alias(
            "kinds"
        ),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics, language profile distances and filter result."""
    docs = read_table(spark, folder, "documents")
    return evaluate_quality(docs, fit_language_profiles(docs)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "reference_lang",
        "char_distance",
        "word_distance",
    )


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ten nearest neighbours of every hundredth embedding by id, excluding itself."""
    embeddings = read_table(spark, folder, "embeddings")
    return build_index(embeddings).search(embeddings.filter("vec_id % 100 = 0"))


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that duplicate an earlier line, either exactly or with one word different."""
    docs = read_table(spark, folder, "documents")
    return dedup_lines(docs).select("doc_id", "text", "n_exact_lines", "n_near_lines")


def mixing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's domain posteriors, sampling rate and copy count for `MIX_WEIGHTS`."""
    docs = read_table(spark, folder, "documents")
    rates = fit_mixture(docs, domain_labels(spark, folder), MIX_WEIGHTS).rates
    posteriors = [
        F.round(F.col("memberships")[i], 6).alias(f"p_{domain.rpartition('/')[2]}")
        for i, domain in enumerate(MIX_WEIGHTS)
    ]
    return rates.select(
        F.col("key").alias("doc_id"), "n_tokens", *posteriors, "rate", "copies"
    )


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC and read back verified records, linking revisits to original pages."""
    pages = read_table(spark, folder, "pages")
    records = read_warc(
        write_warc(pages, fresh_folder(spark, "warc").path, CAPTURED_AT)
    ).select(
        "page_id",
        "record_type",
        F.coalesce("refers_to", "record_id").alias("response_id"),
        F.length("payload").cast("long").alias("stored_bytes"),
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
    )
    records = CheckpointStore(spark).table(records)
    is_response = F.col("record_type") == "response"
    responses = records.filter(is_response).selectExpr(
        "response_id", "page_id AS response_page", "stored_bytes AS payload_bytes"
    )
    return lookup_join(records, responses.distinct(), "response_id").select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.when(~is_response, F.col("response_page")).alias("refers_to"),
    )


def repaired_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Repair each conversation's roles at minimum cost and render it for training."""
    return format_chats(read_table(spark, folder, "conversations"))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    tokenized = round_trip(
        read_table(spark, folder, "documents"), get_default_tokenizer_file()
    )
    joined_ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return tokenized.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(joined_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the main text extracted from each page and its length in characters."""
    pages = read_table(spark, folder, "pages")
    extracted = extract_main_text(pages, fit_extractor(pages))
    return extracted.selectExpr(
        "page_id", "url", "text", "BIGINT(length(text)) AS n_chars"
    )


def jaccard_components(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity of at least 0.75 on 5-word shingles."""
    return find_jaccard_components(read_table(spark, folder, "documents"))


def ranked_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Like `bpe_round_trip`, but with the multilingual rank file and token ids packed as bytes."""
    docs = read_table(spark, folder, "documents")
    return ranked_bpe.round_trip(docs, ranked_bpe.get_default_rank_file()).selectExpr(
        "doc_id",
        "length(packed_ids) DIV 4 AS n_tokens",
        "sha2(packed_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )
