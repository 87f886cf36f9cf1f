"""Small synthetic corpora for testing the corpus operators."""

import random

import duckdb
import pyarrow as pa

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
PAGES = pa.schema({"page_id": pa.int64(), "url": pa.string(), "html": pa.string()})

# Syllables for each synthetic language.
SYLLABLES = {
    "aa": "ka lo mi tu ne sa ri po".split(),
    "bb": "schw ung keit zer pf öl ach icht".split(),
    "cyrillic": "ка ло ми ту не ша ри по".split(),
    "greek": "κα λο μι τυ νε σα ρι πο".split(),
}


def random_text(seed, n_words, language="aa"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def _create_df(spark, rows, schema):
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def documents(spark, rows):
    """Create a DataFrame from (doc_id, text) rows, optionally followed by lang and source."""
    return _create_df(spark, rows, DOCUMENTS)


def pages(spark, rows):
    return _create_df(spark, rows, PAGES)


def with_conflicting_columns(df, *names):
    """Add columns whose names collide with an operator's own, plus a map column with a dot in its name."""
    return df.selectExpr(
        "*", *(f"'theirs' AS `{name}`" for name in names), "map('a', 1) AS `odd.name`"
    )


def run_corpus_sql(data_dir, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = connection.execute(statement)
        return [
            dict(zip((column[0] for column in result.description), row))
            for row in result.fetchall()
        ]
