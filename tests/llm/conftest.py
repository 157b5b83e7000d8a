"""Fixtures for the smallest sample corpus with added edge-case rows."""

import duckdb
import pyarrow.parquet as pq
import pytest

from swellmark.llm.tables import SCHEMAS
from tests.llm.support import EDGE_CASE_TEXTS, write_corpus_table


@pytest.fixture(scope="session")
def documents(test_data):
    """Return the sample and edge-case rows of the ``documents`` table as dicts."""
    sample_rows = pq.read_table(test_data / "sf0.001" / "documents.parquet").to_pylist()
    sources = [None, "src1", "Ünusual"]
    edge_case_rows = [
        {"doc_id": -1 - i, "text": text, "source": sources[i % 3]}
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    return sample_rows + edge_case_rows


@pytest.fixture(scope="session")
def corpus_dir(spark, test_data, documents, tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("corpus")
    for table_name in SCHEMAS:
        sample_rows = pq.read_table(
            test_data / "sf0.001" / f"{table_name}.parquet"
        ).to_pylist()
        write_corpus_table(
            tables_dir,
            table_name,
            documents if table_name == "documents" else sample_rows,
        )
    return str(tables_dir)


@pytest.fixture(scope="session")
def corpus_duck(corpus_dir):
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.read_parquet(f"{corpus_dir}/{table_name}.parquet").create_view(
                table_name
            )
        yield connection
