"""Synthetic text for the corpus tests, and a helper for comparing a job with its reference SQL."""

import random
from itertools import product

import duckdb

from railshed.llm.tables import REQUIRED_COLUMNS
from tests.helpers import assert_rows, make_df

DOCS_SCHEMA = "doc_id long, text string"
VOCABULARY = [
    "".join(syllables)
    for size in (1, 2, 3)
    for syllables in product("ba de fi go lü mé".split(), repeat=size)
]

# Names that operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = """row score predicted size group label count key block template words hash position depth tree node
    content run _salt _run _line""".split()


def words(chance, count):
    """Sample words from the vocabulary, weighted towards shorter ones."""
    return chance.choices(
        VOCABULARY, [1 / (rank + 5) for rank in range(len(VOCABULARY))], k=count
    )


def prose(chance, sentences=6):
    """Generate random sentences from the synthetic vocabulary."""
    return " ".join(
        " ".join(words(chance, chance.randint(6, 14))).capitalize() + "."
        for _ in range(sentences)
    )


def documents(spark, texts):
    """Build a three-partition DataFrame of texts with sequential ids starting at 0."""
    return make_df(spark, DOCS_SCHEMA, list(enumerate(texts))).repartition(3)


def edge_case_rows():
    """Return rows covering null, empty, blank and very long text, a duplicate row and a null id."""
    long_text = prose(random.Random(0), 30_000)
    duplicate_text = prose(random.Random(1))
    return [
        (1, None),
        (2, ""),
        (3, " \n\t"),
        (4, long_text),
        (5, duplicate_text),
        (5, duplicate_text),
        (None, prose(random.Random(2))),
    ]


def with_conflicting_columns(df):
    """Add columns whose names could collide with an operator's own columns or require quoting."""
    return df.selectExpr(
        "*",
        *[
            f"'extra' AS `{name}`"
            for name in [*CONFLICTING_COLUMNS, "a.b"]
            if name not in df.columns
        ],
    )


def assert_matches_corpus_sql(df, data_dir, sql):
    """Assert that a DataFrame's column names and rows match a DuckDB query on the corpus tables."""
    with duckdb.connect() as connection:
        for name in REQUIRED_COLUMNS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = connection.sql(sql)
        assert df.columns == result.columns
        assert_rows(df, result.fetchall())
