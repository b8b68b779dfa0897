"""Small test corpora. All text is synthetic."""

import hashlib
import random
from pathlib import Path

import duckdb

from shoprelay.llm.frames import TABLE_SCHEMAS

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

_COMMON_WORDS = {
    "en": "the of and to in a is that it for".split(),
    "de": "der die und von zu den das mit sich des".split(),
}


def prose(seed, n_words, lang="en"):
    """Generate random sentences in which about a third of the words are stop words of `lang`."""
    rng = random.Random(f"{seed} {lang}")

    def random_word():
        if rng.random() < 1 / 3:
            return rng.choice(_COMMON_WORDS[lang])
        return "".join(rng.choices("abcdefghiklmnoprstu", k=rng.randint(3, 8)))

    words = [random_word() for _ in range(n_words)]
    sentences = (" ".join(words[start : start + 12]) for start in range(0, n_words, 12))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def documents(spark, texts, lang="en"):
    """Create a documents DataFrame from a list of texts or (doc_id, text) pairs."""
    pairs = texts if texts and isinstance(texts[0], tuple) else enumerate(texts)
    return spark.createDataFrame(
        [(doc_id, text, lang, "web", None) for doc_id, text in pairs], DOCUMENTS_SCHEMA
    )


def with_extra_columns(df, *names):
    """Add the given columns, plus some whose names could collide or need quoting."""
    names = [*names, "_result", "a.b"]
    return df.selectExpr("*", *[f"'mine' AS `{name}`" for name in names])


def sha256(value):
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def run_duckdb_query(folder, query):
    """Run a DuckDB query against a corpus directory and return an Arrow table."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            path = Path(folder, f"{table}.parquet")
            connection.sql(f"CREATE VIEW {table} AS SELECT * FROM '{path}'")
        return connection.sql(query).to_arrow_table()
