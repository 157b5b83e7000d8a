"""Tests for text quality metrics (against hand-computed values) and host filtering with a fitted prior."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from swellmark.llm.host_quality import (
    extract_host,
    evaluate_host_quality,
    evaluate_document_quality,
    compute_text_metrics,
)
from tests.llm.support import create_docs_df, with_conflicting_columns
from tests.support import create_df, collect_rows

HIGH_QUALITY_TEXT = " ".join(f"word{i}" for i in range(20))


def test_text_metrics_match_hand_computed_values(spark):
    texts = [
        None,
        "é b#\n\né b#\n \n \né b#\r",
        "a b c d e f g h i - a b c d e f g h i",
        "x " * 9,
        "x " * 8,
    ]
    assert collect_rows(
        compute_text_metrics(create_docs_df(spark, texts), F.lit("h")).drop(
            "doc_id", "host"
        )
    ) == [
        (0, 0, 0, 0, 0, 0),
        (6, 9, 3, 3, 1, 0),
        (19, 19, 0, 1, 0, 18),
        (9, 9, 0, 1, 0, 9),
        (8, 8, 0, 1, 0, 0),
    ]


def test_drops_good_page_from_low_quality_host_but_not_from_small_sample_host(spark):
    page_counts = {
        "junk": (1, 39),
        "unlucky": (1, 2),
        **{f"fine{i}": (38, 2) for i in range(20)},
    }
    rows = [
        (
            host,
            text,
            f"https://{'WWW.' * (text == HIGH_QUALITY_TEXT)}{host}.example.com/page",
        )
        for host, (n_good, n_bad) in page_counts.items()
        for text in [HIGH_QUALITY_TEXT] * n_good + ["too short"] * n_bad
    ]
    rows += [
        ("no host", HIGH_QUALITY_TEXT, None),
        *[("no host", None, "not a url")] * 30,
        ("cluttered", f"{HIGH_QUALITY_TEXT} ######", None),
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, "doc_id string, text string, url string", rows)
    )
    evaluated_df = evaluate_document_quality(docs_df, extract_host(F.col("url")))
    assert evaluated_df.count() == len(rows)
    retained_counts = dict(
        collect_rows(evaluated_df.where("kept").groupBy("doc_id").count())
    )
    assert retained_counts == {"no host": 1} | {
        host: n_good for host, (n_good, _) in page_counts.items() if host != "junk"
    }


def test_smoothed_failure_rates_match_posterior_mean_under_true_prior(spark):
    rng = np.random.default_rng(0)
    true_rates = rng.beta(2, 8, 1500)
    rows = [
        (str(host), bool(failed))
        for host, rate in enumerate(true_rates)
        for failed in rng.random(rng.integers(1, 40)) < rate
    ]
    hosts_pdf = evaluate_host_quality(
        create_df(spark, "host string, failed boolean", rows)
    ).toPandas()
    assert list(hosts_pdf.host_failure_rate) == pytest.approx(
        list((hosts_pdf.n_failed + 2) / (hosts_pdf.n_docs + 10)), abs=0.02
    )
