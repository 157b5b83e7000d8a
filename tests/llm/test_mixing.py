"""Tests that Sainte-Lague apportionment matches sequential allocation and that source mixes meet their targets."""

import random
from collections import Counter
from fractions import Fraction

import pytest

from swellmark.llm import mixing
from swellmark.llm.queries import source_mix
from tests.llm.support import with_conflicting_columns
from tests.support import create_df, collect_rows

SCHEMA = "doc_id bigint, text string, source string"


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(0)
    sources = rng.choices(["big", "mid", "small", None], [12, 5, 1, 2], k=400)
    texts = [
        " ".join(f"{doc_id}.{i}" for i in range(rng.randint(1, 60)))
        for doc_id in range(400)
    ]
    return create_df(spark, SCHEMA, list(zip(range(400), texts, sources)))


def test_sainte_lague_matches_sequential_allocation(spark):
    rng, rows, expected = random.Random(0), [], []
    for group_id in range(60):
        votes = [
            rng.choice([0, 1, 3, 9, rng.randrange(1000)])
            for _ in range(rng.randint(0, 8))
        ] + [3]
        n_seats, seats = rng.choice([0, 1, 2, 7, 500]), [0] * len(votes)
        for _ in range(n_seats):
            seats[
                max(
                    range(len(votes)),
                    key=lambda party: Fraction(votes[party], 2 * seats[party] + 1),
                )
            ] += 1
        rows += [
            (group_id, party, n_votes, n_seats) for party, n_votes in enumerate(votes)
        ]
        expected += [
            (group_id, party, n_allocated) for party, n_allocated in enumerate(seats)
        ]
    votes_df = create_df(
        spark, "house int, party int, votes bigint, n_seats bigint", rows
    )
    assert (
        sorted(
            collect_rows(
                mixing.allocate_sainte_lague(votes_df, ["house"], "party").select(
                    "house", "party", "seats"
                )
            )
        )
        == expected
    )


def test_source_mix_meets_targets_within_repeat_limit(spark, corpus_dir):
    report_pdf = source_mix(spark, corpus_dir).toPandas()
    assert report_pdf.eval("0 <= taken <= 2 * size").all()
    source_totals_pdf = report_pdf.groupby("source", dropna=False).agg(
        taken=("taken", "sum"), target=("target", "max")
    )
    assert (abs(source_totals_pdf.taken - source_totals_pdf.target) <= 16).all()


def test_mix_matches_planned_word_counts_regardless_of_partitioning(docs):
    mix_options = {
        "weights": {"big": 3, "mid": 1, "small": 8},
        "block_size": 8,
        "shard_docs": 50,
    }
    plan = mixing.plan_mix(mixing.with_sizes(docs), **mix_options).collect()
    totals = {row.source: (row.source_size, row.target) for row in plan}
    budget_per_weight = (
        sum(size for size, _ in totals.values()) - 2 * totals["small"][0]
    ) / 4
    targets = [totals[source][1] for source in ("big", "mid", "small", None)]
    assert targets == [
        3 * budget_per_weight,
        budget_per_weight,
        2 * totals["small"][0],
        0,
    ]

    mixed_rows = collect_rows(mixing.mix_documents(docs.repartition(7), **mix_options))
    word_counts = Counter(
        doc_id for doc_id, text, _ in mixed_rows for _ in text.split()
    )
    assert word_counts == {row.doc_id: row.taken for row in plan if row.taken}
    assert (
        max(
            Counter(word for _, text, _ in mixed_rows for word in text.split()).values()
        )
        == 2
    )
    original_texts = {row.doc_id: row.text for row in plan}
    assert all(text in original_texts[doc_id] for doc_id, text, _ in mixed_rows)
    assert (
        sum(text != original_texts[doc_id] for doc_id, text, _ in mixed_rows) <= 2 * 8
    )
    assert sorted(
        collect_rows(mixing.mix_documents(docs, **mix_options, seed=1))
    ) != sorted(mixed_rows)


def test_handles_edge_case_rows_and_budget_exceeding_all_sources(spark):
    rows = [
        (1, " a b ", "s"),
        (1, " a b ", "s"),
        (None, "c", None),
        (2, None, "s"),
        (3, "", "wordless"),
    ]
    docs_df = with_conflicting_columns(create_df(spark, SCHEMA, rows))
    mixed_df = mixing.mix_documents(docs_df, [1], budget_share=9)
    assert mixed_df.columns == docs_df.columns
    assert Counter(collect_rows(mixed_df)) == Counter(collect_rows(docs_df)[:3] * 2)


@pytest.mark.parametrize(
    "settings", [{"weights": []}, {"weights": [-1]}, {"weights": [1], "block_size": 0}]
)
def test_invalid_settings_raise_value_error(docs, settings):
    with pytest.raises(ValueError):
        mixing.mix_documents(docs, **settings)
