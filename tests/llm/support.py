"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
DOCUMENT_COLUMNS = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
}

# Covers null and empty text, no words, non-Latin scripts, non-BMP characters, non-ASCII whitespace and a very long word.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "12 34 !",
    "Émile 😀 ÉMILE\xa0x\u2003y",
    "漢字かな交じり文",
    "\x00",
    "x" * 30_000,
]


def create_df(spark, columns, rows):
    """Create a DataFrame from tuples and a ``columns`` name-to-type mapping. Omitted trailing values are null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(columns, row)) for row in rows], pa.schema(columns)
        )
    )


def create_documents_df(spark, rows):
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    return create_df(spark, DOCUMENT_COLUMNS, rows)


def with_conflicting_columns(df, *names):
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in ("original", "_salt", "a.b", *names))
    )


def random_words(seed, count, vocabulary=5000):
    """Return a list of ``count`` random words."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def read_stored_rows(data_dir, table_name, *columns):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in table.to_pylist()]


def collect_records(df):
    return df.toArrow().to_pylist()
