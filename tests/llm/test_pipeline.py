"""Tests for the documents-to-tokens pipeline. Insults and email addresses are synthetic test data."""

import random

import pytest

import corpus_pipeline
from swellmark.llm.byte_bpe import Vocabulary, decode_tokens
from swellmark.llm.tables import SCHEMAS
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    write_corpus_table,
)
from tests.support import create_df, collect_rows


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = random.Random(0)
    words = ["".join(rng.choices("abcefghklnsuw", k=5)) for _ in range(300)]
    texts = [" ".join(rng.choices(words, k=100)) for _ in range(90)]
    texts[:30] = [f"{text}. You idiot." for text in texts[:30]]
    texts[31:33] = [texts[30], f"{texts[30]} indeed"]
    texts[34] += " kim@example.com"
    write_corpus_table(
        tmp_path,
        "documents",
        [(n, text, "en", "ab"[n % 2], len(text)) for n, text in enumerate(texts)],
    )
    write_corpus_table(tmp_path, "labels", [(n, 1, int(n < 30)) for n in range(5, 80)])

    rows = decode_tokens(
        corpus_pipeline.run(spark, str(tmp_path)), Vocabulary.load()
    ).collect()
    assert all(row.round_trip and row.n_tokens == len(row.token_ids) for row in rows)
    assert sorted(row.doc_id for row in rows if row.source == "a") == sorted(
        [30, *range(34, 90, 2)] * 2
    )
    assert {row.doc_id for row in rows if row.source == "b"} <= set(range(33, 90, 2))
    assert sum(len(row.decoded.split()) for row in rows) == pytest.approx(
        1.5 * 5801, abs=16
    )
    assert {bytes(row.decoded[-8:]) for row in rows if row.doc_id == 34} == {
        b" [EMAIL]"
    }


def test_remove_toxic_filters_new_documents_using_stored_labels(spark, corpus_dir):
    rows = [
        (10**9, "You worthless moron, you disgusting loser."),
        (10**9 + 1, "The tide turns at noon."),
    ]
    docs_df = create_df(spark, "doc_id bigint, text string", rows)
    assert (
        collect_rows(corpus_pipeline.remove_toxic(spark, docs_df, corpus_dir))
        == rows[1:]
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_handle_edge_cases_duplicates_and_extra_columns(
    spark, corpus_dir, name, stage
):
    rows = [
        (n or None, text, None, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, SCHEMAS["documents"], rows + rows[:5])
    )
    result_df = stage(spark, docs_df, corpus_dir)
    n_rows = len(result_df.collect())
    assert name == "tokens" or result_df.dtypes == docs_df.dtypes
    if name == "source_mix":
        assert n_rows > len(rows) + 5 - 6
    else:
        assert n_rows == len(rows) + (1 if name == "near_duplicates" else 5)


def test_empty_tables_produce_no_tokens(spark, tmp_path):
    for name in SCHEMAS:
        write_corpus_table(tmp_path, name, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
