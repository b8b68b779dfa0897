import json
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from shoprelay.llm.bpe import get_default_tokenizer_file, get_token_bytes
from shoprelay.llm.frames import read_table
from shoprelay.llm.token_counts import estimate_token_count
from tests.helpers import collect_as_dict, execute_with_shuffle_metrics
from tests.llm.corpora import documents, prose, with_extra_columns


def count_longest_matches(text, tokens, prefixes):
    data = (text or "").encode()
    position = 0
    n_matches = 0
    while position < len(data):
        end = match_end = position + 1
        while end <= len(data) and data[position:end] in prefixes:
            match_end = end if data[position:end] in tokens else match_end
            end = end + 1
        position, n_matches = match_end, n_matches + 1
    return n_matches


def test_estimate_counts_longest_matches_without_python_udf(spark):
    tokens = set(
        get_token_bytes(
            json.loads(Path(get_default_tokenizer_file()).read_bytes())
        ).values()
    )
    prefixes = {token[:n] for token in tokens for n in range(len(token) + 1)}
    texts = [None, "", " ", "a\x00b\r\n", "Grüße, 世界 🙂", r"(?:\|)[", "-" * 70_000]
    texts += [prose(1, 40_000), "".join(map(chr, range(0x800)))]
    docs_df = with_extra_columns(documents(spark, texts), "n")
    counts_df = docs_df.withColumn(
        "n", estimate_token_count(get_default_tokenizer_file())
    )
    expected = [count_longest_matches(text, tokens, prefixes) for text in texts]
    assert collect_as_dict(counts_df, "doc_id", "n") == dict(enumerate(expected))
    assert "EvalPython" not in execute_with_shuffle_metrics(counts_df)[0]


def test_estimate_is_within_four_percent_for_every_language(spark, sample):
    tokenizer = Tokenizer.from_file(get_default_tokenizer_file())
    docs_pdf = read_table(spark, sample, "documents").fillna("").toPandas()
    docs_pdf["n"] = list(map(len, tokenizer.encode_batch(docs_pdf.text.tolist())))
    docs_df = read_table(spark, sample, "documents").fillna("")
    totals_df = (
        docs_df.withColumn("n", estimate_token_count(get_default_tokenizer_file()))
        .groupBy("lang")
        .sum("n")
    )
    assert dict(totals_df.collect()) == pytest.approx(
        docs_pdf.groupby("lang").n.sum().to_dict(), rel=0.04
    )
