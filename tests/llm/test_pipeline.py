import pytest
from pyspark.sql import GroupedData
from tokenizers import Tokenizer

import corpus_pipeline
from shoprelay.llm import sharing
from shoprelay.llm.bpe import get_default_tokenizer_file
from shoprelay.llm.frames import CheckpointStore
from tests.helpers import collect_as_dict
from tests.llm.corpora import DOCUMENTS_SCHEMA, documents, prose, with_extra_columns

LABELS_SCHEMA = "doc_id long, quality int, toxic int"
BANNER = "Welcome to the pages of this made up site, dear"


def write_corpus(spark, corpus_dir, docs, labels):
    spark.createDataFrame(docs, DOCUMENTS_SCHEMA).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    spark.createDataFrame(labels, LABELS_SCHEMA).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Write a corpus with content for each stage to remove, including two very long texts.

    The token counts of the clean texts match the mixture weights. The toxic texts are synthetic.
    """
    texts = {n: prose(n, 150, "en" if n < 60 else "de") for n in range(100)}
    texts |= {n: prose(n, 150).replace(". ", " nitwit dolt. ") for n in range(100, 120)}
    texts |= {0: f"{BANNER} guest\n{texts[0]}", 1: f"{BANNER} friend\n{texts[1]}"}
    texts |= {200: texts[2].upper(), 201: None, 202: "", 203: texts[3]}
    texts |= {6: prose(6, 40_000), 60: prose(60, 25_600, "de")}
    texts[204] = texts[4].replace(". ", ".\n")
    texts[205] = f"{texts[7]}\n{prose(205, 24)}"
    docs = [
        (n, text, "de" if 60 <= n < 100 else "en", None, None)
        for n, text in texts.items()
    ]
    labels = [(n, 1, int(n >= 100)) for n in range(120) if n % 3]
    return texts, write_corpus(
        spark, tmp_path_factory.mktemp("planted"), [*docs, docs[5]], labels
    )


def test_each_stage_processes_previous_stage_output(spark, planted):
    (texts, corpus_dir), checkpoints, outputs = planted, CheckpointStore(spark), {}
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = checkpoints.table(
            stage(
                spark,
                with_extra_columns(docs_df, "kept", "copies", "n_rows"),
                corpus_dir,
            )
        )
        assert docs_df.columns == corpus_pipeline.COLUMNS
        outputs[name] = {row.doc_id: row for row in docs_df.collect()}
    assert outputs["quality_rules"].keys() == texts.keys() - {200, 201, 202}
    assert outputs["line_dedup"].keys() == {*range(120), 204, 205}
    assert outputs["line_dedup"][205].text == prose(205, 24)
    assert outputs["line_dedup"][1][1::3] == (prose(1, 150), len(prose(1, 150)))
    assert outputs["jaccard_join"].keys() == set(range(120))
    assert outputs["domain_mixing"].keys() <= set(range(100))
    assert [outputs["domain_mixing"][doc_id].text for doc_id in (6, 60)] == [
        texts[6],
        texts[60],
    ]
    assert docs_df.count() == len(outputs["domain_mixing"]) >= 97

    tokenizer = Tokenizer.from_file(get_default_tokenizer_file())
    encoded_df = corpus_pipeline.encode_documents(
        spark, with_extra_columns(docs_df, "token_ids"), corpus_dir
    )
    assert collect_as_dict(
        encoded_df.filter("decodes_to_text"), "doc_id", "token_ids"
    ) == {
        doc_id: tokenizer.encode(row.text).ids
        for doc_id, row in outputs["domain_mixing"].items()
    }


def test_drops_documents_trimmed_below_minimum_word_count(spark):
    texts = [
        BANNER,
        f"{BANNER}\n {prose(1, 19)} ",
        f"{BANNER}\n {prose(2, 20)}",
        prose(3, 5),
    ]
    deduped_df = corpus_pipeline.cut_repeated_lines(
        spark, documents(spark, texts), "unused"
    )
    assert collect_as_dict(deduped_df, "doc_id", "text") == {
        0: BANNER,
        2: f" {prose(2, 20)}",
        3: texts[3],
    }


def test_near_duplicate_removal_avoids_row_per_document_and_group(
    spark, tmp_path, monkeypatch
):
    original_apply = GroupedData.applyInArrow
    row_counts = []

    def spy_apply(*args):
        result_df = original_apply(*args)
        row_counts.append(result_df.count())
        return result_df

    monkeypatch.setattr(GroupedData, "applyInArrow", spy_apply)
    monkeypatch.setattr(sharing, "_TEXT_BYTES_PER_GROUP", 10_000)
    docs = [(n, f"{prose(n // 2, 100)} {n}", "en", None, None) for n in range(200)]
    corpus_dir = write_corpus(spark, tmp_path, docs, [])
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    deduped_df = corpus_pipeline.keep_one_of_near_copies(spark, docs_df, corpus_dir)
    assert collect_as_dict(deduped_df, "doc_id", "text") == dict(
        doc[:2] for doc in docs[::2]
    )
    assert max(row_counts) <= len(docs)


def test_mixed_token_counts_match_domain_weights(spark, tmp_path):
    # A word in the synthetic second language encodes to about twice as many tokens as an English word.
    accents = str.maketrans("abcfgh", "äßçøğħ")
    docs = [(n, prose(n, 40), "en", None, None) for n in range(2000)]
    docs += [
        (n, prose(n, 40, "de").translate(accents), "de", None, None)
        for n in range(-2000, 0)
    ]
    corpus_dir = write_corpus(
        spark, tmp_path, docs, [(n, 1, 0) for n in range(-200, 200)]
    )
    mixed_df = corpus_pipeline.mix_domains(
        spark, spark.createDataFrame(docs, DOCUMENTS_SCHEMA), corpus_dir
    )
    encoded_df = corpus_pipeline.encode_documents(spark, mixed_df, corpus_dir)
    tokens_by_lang = dict(encoded_df.groupBy("lang").sum("n_tokens").collect())
    assert tokens_by_lang["en"] / sum(tokens_by_lang.values()) == pytest.approx(
        0.6, abs=0.02
    )


@pytest.mark.parametrize(
    ("position", "n_kept"), [(0, 0), (1, 3), (2, 3), (3, 0), (4, 3)]
)
def test_stage_handles_null_rows(spark, planted, position, n_kept):
    docs_df = spark.createDataFrame(
        [[None] * 5, [1, *[None] * 4], [2, "", "", "", 0]], DOCUMENTS_SCHEMA
    )
    _, stage = corpus_pipeline.STAGES[position]
    assert len(stage(spark, docs_df, planted[1]).collect()) == n_kept


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).isEmpty()
