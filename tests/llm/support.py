"""Edge-case texts and helpers for building corpus tables."""

import hashlib
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from swellmark.llm.tables import SCHEMAS
from tests.support import arrow_table, create_df

# All addresses, numbers and credentials here are synthetic test data.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "😀 é x y\x1fz\x00 İ a@b.c_d@e.f 😀 1.2.3.4.5.6.7.8 256.1.1.1 001.02.3.255",
    "4111 1111 1111 1111, 4111-1111-1111-1112, +49 (30) 1234.5678, +1 555, +41111111111114, ٤١١١",
    "API_KEY : 'abcdefghijkl' token=short paſſword=abcdefghijklm secret=token=0123456789abcdef",
    "AKIA0123456789ABC AKIA0123456789ABCD 0123456789abcde 0123456789abcdef0123456789abcdefg",
    "MIT\nLicense; the GNU General-Public  LICENSE, cc cc by by CC-BY, Apache Licenseé, permit license",
    "a b\na b\n \n \na b\r\nc\n" + "one two three four five six seven eight nine. " * 3,
    "a, b " * 9 + "a , b " * 2 + "#*$%&|<>",
    "x " * 40,
    "a" * 100_000 + "@",
    " ".join(f"word{i % 5003}" for i in range(40_000))
    + " late@example.com MIT License",
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "row",
    "doc",
    "key",
    "size",
    "score",
    "spans",
    "words",
    "digest",
    "count",
    "part",
    "start",
    "a.b",
]


def write_corpus_table(directory, table_name, rows):
    """Write a corpus table from tuples, or from dicts that may omit columns."""
    pq.write_table(
        arrow_table(SCHEMAS[table_name], rows),
        Path(directory) / f"{table_name}.parquet",
    )


def create_docs_df(spark, texts):
    """Create a ``doc_id, text`` DataFrame, using each text's list index as its ID."""
    return create_df(spark, "doc_id bigint, text string", list(enumerate(texts)))


def with_conflicting_columns(df):
    """Add columns whose names collide with the operators' internal columns."""
    return df.select("*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def collect_ordered_by_doc_id(df, column):
    """Collect a column's values, ordered by ``doc_id``."""
    return [row[1] for row in df.select("doc_id", column).orderBy("doc_id").collect()]


def sha256(text):
    """Return the SHA-256 hex digest of ``text``."""
    return hashlib.sha256(text.encode()).hexdigest()


def span_summary(spans_by_kind):
    """Return the span count per kind and a digest of all spans, in the span reports' format."""
    spans = sorted(
        (
            (kind, *span)
            for kind, kind_spans in spans_by_kind.items()
            for span in kind_spans
        ),
        key=lambda s: s[1],
    )
    return *map(len, spans_by_kind.values()), sha256(
        ",".join(":".join(map(str, span)) for span in spans)
    )
