"""Tests for PII detection, checking the CRF against brute-force enumeration and the patterns against regexes."""

import re
from collections import Counter
from itertools import product

import numpy as np
import pytest

from swellmark.llm import crf, pii
from swellmark.llm.crf import ChainCRF
from swellmark.llm.pii_examples import generate_training_examples
from swellmark.llm.queries import personal_data_report
from tests.llm.support import (
    collect_ordered_by_doc_id,
    create_docs_df,
    span_summary,
    with_conflicting_columns,
)
from tests.support import collect_rows


@pytest.fixture(scope="module")
def tagger(spark):
    return pii.train_tagger(generate_training_examples(spark))


@pytest.fixture
def chains():
    rng = np.random.default_rng(1)
    lengths = np.array([2, 5, 1, 4, 5])
    return (
        ChainCRF(rng.normal(size=(6, 3)), rng.normal(size=(3, 3))),
        rng.integers(6, size=(2, 17)),
        lengths,
    )


def path_scores(model, features, lengths):
    """Yield a dict for each chain that maps every possible tag path to its score."""
    for emissions in np.split(
        model.weights[features].sum(axis=0), np.cumsum(lengths)[:-1]
    ):
        paths = product(range(3), repeat=len(emissions))
        yield {
            p: emissions[range(len(p)), p].sum()
            + model.transitions[p[:-1], p[1:]].sum()
            for p in paths
        }


def test_viterbi_matches_brute_force(chains):
    model, features, lengths = chains
    expected = [
        tag for scores in path_scores(*chains) for tag in max(scores, key=scores.get)
    ]
    assert model.decode(features, lengths).tolist() == expected


@pytest.mark.parametrize("segment_tokens", [1, 2, 7])
def test_segmented_decoding_matches_unsegmented(monkeypatch, segment_tokens):
    rng = np.random.default_rng(2)
    lengths = np.arange(1, 60)
    model = ChainCRF(rng.normal(size=(500, 4)), 3 * rng.normal(size=(4, 4)))
    features = rng.integers(500, size=(3, lengths.sum()))
    expected = model.decode(features, lengths).tolist()
    monkeypatch.setattr(crf, "SEGMENT_TOKENS", segment_tokens)
    monkeypatch.setattr(crf, "LONG_CHAIN_SEGMENTS", 1)
    assert model.decode(features, lengths).tolist() == expected


def test_gradients_match_finite_differences(chains):
    model, features, lengths = chains
    tags = np.arange(17) % 3

    def log_likelihood():
        paths = zip(
            map(tuple, np.split(tags, np.cumsum(lengths)[:-1])), path_scores(*chains)
        )
        return sum(
            scores[path] - np.logaddexp.reduce([*scores.values()])
            for path, scores in paths
        )

    for parameter, gradient in zip(
        (model.weights, model.transitions), model.gradients(features, tags, lengths)
    ):
        for index in np.ndindex(parameter.shape):
            baseline = log_likelihood()
            parameter[index] += 1e-7
            assert (log_likelihood() - baseline) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )


def test_report_matches_reference_regexes(spark, corpus_dir, documents):
    def passes_luhn(digits):
        return (
            sum(
                int(c)
                for n, d in enumerate(digits[::-1])
                for c in str(int(d) * (1 + n % 2))
            )
            % 10
            == 0
        )

    def find_spans(pattern, text, is_valid):
        return [
            m.span()
            for m in re.finditer(pattern, text)
            if is_valid(m[0], re.sub("[^0-9]", "", m[0]))
        ]

    expected = {}
    for doc in documents:
        text = (doc["text"] or "").removeprefix("a" * 100_000)
        spans_by_kind = {
            "email": find_spans(
                r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
                text,
                lambda m, d: True,
            ),
            "ip": find_spans(
                r"[0-9]+(\.[0-9]+){3}",
                text,
                lambda m, d: max(map(int, m.split("."))) <= 255,
            ),
            "card": find_spans(
                r"[0-9]([ -]?[0-9])+",
                text,
                lambda m, d: 14 <= len(d) <= 19 and passes_luhn(d),
            ),
            "phone": find_spans(
                r"\+[0-9][ ().0-9-]+[0-9]", text, lambda m, d: 10 <= len(d) <= 15
            ),
        }
        expected[doc["doc_id"]] = span_summary(spans_by_kind)
    report = collect_rows(personal_data_report(spark, corpus_dir))
    assert {row[0]: row[1:6] for row in report} == expected
    assert [
        row for row in report if row[0] >= 0 and "_" in row[6]
    ] == [], "the sample holds only pattern spans"


def test_tagger_recovers_held_out_spans(spark, tagger):
    held_out_df = generate_training_examples(spark, 600, seed=1).withColumnRenamed(
        "spans", "truth"
    )
    rows = pii.find_personal_data(held_out_df, tagger).collect()

    def get_offsets(spans):
        # Skip IP addresses and card numbers, since random digits do not always pass validation.
        return {
            span[1:] for span in spans if span.kind not in ("ip", "card", "card_number")
        }

    assert (
        np.mean([get_offsets(row.spans) == get_offsets(row.truth) for row in rows])
        > 0.96
    )


def test_redacts_pii_missed_by_patterns(spark, tagger):
    # All names, addresses and numbers are synthetic test data.
    cases = {
        "😀 We asked Dr. Élise Quorn about it.": "😀 We asked Dr. [PERSON_NAME] about it.",
        "It moved to 42 Larkspur Street last year.": "It moved to [STREET_ADDRESS] last year.",
        "Please call (555) 010-4477 or write to kim [at] example [dot] org today.": (
            "Please call [PHONE_NUMBER] or write to [EMAIL_ADDRESS] today."
        ),
        "The number 000-12-3456 is on file.": "The number [SOCIAL_SECURITY_NUMBER] is on file.",
        "Pay with 4111111111111111 27.10.0.1, order 4111111111111112": (
            "Pay with [CARD_NUMBER] [IP], order 4111111111111112"
        ),
        "It is +1 (555) 010-4477 4111111111111111 now": "It is [PHONE_NUMBER] [CARD_NUMBER] now",
        "a@b.co, +41111111111114.\nThen 10.0.0.1": "[EMAIL], [PHONE].\nThen [IP]",
    }
    cases |= {
        text: text
        for text in (
            "The Apache License, Version 2.0 dates from 2004-01-21.",
            "La " * 60,
        )
    }
    assert collect_ordered_by_doc_id(
        pii.redact_personal_data(create_docs_df(spark, cases), tagger), "text"
    ) == list(cases.values())


def test_redacts_every_email_in_multi_megabyte_document(spark, tagger):
    # The email address is synthetic test data.
    docs_df = create_docs_df(spark, ["é write to kim@example.com\n" * 100_000])
    (text,) = collect_ordered_by_doc_id(
        pii.redact_personal_data(docs_df, tagger), "text"
    )
    assert Counter(text.splitlines()) == {"é write to [EMAIL]": 100_000}


def test_redaction_preserves_nulls_duplicates_and_extra_columns(spark, tagger):
    docs_df = with_conflicting_columns(create_docs_df(spark, [None, "", "plain"]))
    redacted_df = pii.redact_personal_data(docs_df.union(docs_df), tagger)
    assert (redacted_df.columns, collect_rows(redacted_df)) == (
        docs_df.columns,
        collect_rows(docs_df) * 2,
    )


def test_empty_training_set_yields_only_pattern_matches(spark):
    untrained_tagger = pii.train_tagger(generate_training_examples(spark, 3).limit(0))
    result_df = pii.find_personal_data(
        create_docs_df(spark, ["Dr. No at 1.1.1.1"]), untrained_tagger
    )
    assert collect_ordered_by_doc_id(result_df, "spans") == [[("ip", 10, 17)]]
