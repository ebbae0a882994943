"""Shared test helpers and small test corpora. All text is synthetic."""

import random

import duckdb
from pyspark.sql import functions as F

from offermill.session import create_local_table

SYLLABLES = {
    "de": "sch ein ung keit ge ber ä ö ü lich".split(),
    "en": "th ing er on an he wh ly ed ou".split(),
    "es": "ción as os do ñ que ll mente ra í".split(),
}

# Column names the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = (
    "row",
    "order",
    "piece",
    "id_hash",
    "text_hash",
    "count",
    "size",
    "start",
    "term",
    "host",
    "edited",
    "set",
)


def words(seed, num_words, language="en"):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def generate_text(seed, num_words, language="en"):
    return " ".join(words(seed, num_words, language))


def mutate_text(text, seed, num_edits):
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng, tokens = random.Random(seed), text.split(" ")
    for pos in rng.sample(range(len(tokens)), num_edits):
        tokens[pos] = f"new{rng.randrange(4)}"
    return " ".join(tokens)


def table(spark, rows):
    """Create a documents DataFrame from (doc_id, text) tuples or bare texts, which use their index as the ID."""
    records = [
        row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)
    ]
    return create_local_table(spark, records, "doc_id bigint, text string")


def with_conflicting_columns(df):
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})


def collect_sorted_rows(df, *columns):
    """Collect rows as tuples in a deterministic, null-safe order."""
    return sort_rows(tuple(row) for row in df.select(*columns or df.columns).collect())


def sort_rows(rows):
    return sorted(rows, key=repr)


def query_duckdb_rows(data_dir, table_name, query):
    """Run a DuckDB query on one Parquet table in ``data_dir`` and sort the rows like ``collect_sorted_rows``."""
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(table_name)
        return sort_rows(conn.execute(query).fetchall())


def uses_python_udf(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("Python", "Pandas", "InArrow"))


LONG_TEXT = "\n".join(generate_text(seed, 500) for seed in range(900, 1000))

EDGE_CASE_ROWS = [
    (1000, None),
    (1001, ""),
    (1002, " \t\n "),
    (None, generate_text("unnamed", 40)),
    (None, None),
    (1003, generate_text("twice", 30)),
    (1003, generate_text("twice", 30)),
    (1003, generate_text("same id", 30)),
    (-(2**63), "Émile ÉMILE 😀 中文 x\x00y"),
    (2**63 - 1, "echo " * 3000),
    (1004, LONG_TEXT),
]
