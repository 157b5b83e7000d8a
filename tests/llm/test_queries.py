"""Tests for report queries: parity with the reference SQL, empty inputs and physical plans."""

from importlib import resources

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from swellmark.llm import queries
from swellmark.llm.tables import SCHEMAS
from tests.llm.support import write_corpus_table
from tests.support import assert_same_rows, collect_rows

NATIVE_QUERIES = [queries.chat_texts, queries.source_mix, queries.quality_report]
SCAN_QUERIES = [
    queries.personal_data_report,
    queries.toxicity_report,
    queries.license_report,
    queries.secret_report,
]


@pytest.mark.parametrize(
    ("report", "statement"),
    list(
        zip(
            NATIVE_QUERIES, ["maximal_conversations", "source_targets", "text_measures"]
        )
    ),
)
def test_report_matches_reference_sql(
    spark, corpus_dir, corpus_duck, report, statement
):
    expected = corpus_duck.sql(
        resources.files("swellmark.llm").joinpath(f"sql/{statement}.sql").read_text()
    )
    assert_same_rows(
        collect_rows(report(spark, corpus_dir).select(expected.columns)),
        expected.fetchall(),
    )


@pytest.mark.parametrize(
    "report",
    [
        *NATIVE_QUERIES,
        *SCAN_QUERIES,
        queries.nearest_embeddings,
        queries.near_duplicate_classes,
        queries.token_report,
    ],
)
def test_empty_tables_produce_empty_reports(spark, tmp_path, report):
    for name in SCHEMAS:
        write_corpus_table(tmp_path, name, [])
    assert report(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize("report", NATIVE_QUERIES)
def test_native_reports_avoid_python_udfs_and_cross_joins(
    spark, corpus_dir, monkeypatch, capsys, report
):
    original_write = DataFrame.write.fget
    monkeypatch.setattr(
        DataFrame, "write", property(lambda df: df.explain() or original_write(df))
    )
    report(spark, corpus_dir).explain()
    plans = capsys.readouterr().out
    assert not any(
        node in plans
        for node in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
    )


@pytest.mark.parametrize("report", SCAN_QUERIES)
def test_scans_prune_columns_and_run_one_udf_without_shuffle(
    spark, corpus_dir, capsys, report
):
    report(spark, corpus_dir).explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan
