"""Tests for toxicity scoring: kernel correctness and classification of held-out and obfuscated text."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from swellmark.llm import toxicity
from swellmark.llm.queries import is_held_out, toxicity_report
from swellmark.llm.subsequence_kernel import (
    DECAY,
    MAX_GAP,
    LandmarkKernel,
    Words,
    split_sentences,
)
from swellmark.llm.tables import read_corpus_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_doc_id,
    create_docs_df,
    with_conflicting_columns,
    write_corpus_table,
)
from tests.support import create_df, collect_rows

# The toxic sentences are synthetic test data.
INSULTS = ["idiot", "moron", "worthless", "pathetic"]
NEUTRAL_WORDS = "the you a morning path worth idea radio motor is such walk we all day note on it less more".split()


def sentence(rng, *extra_words):
    words = [*rng.choices(NEUTRAL_WORDS, k=7), *extra_words]
    rng.shuffle(words)
    return " ".join(words) + "."


@pytest.fixture(scope="module")
def examples():
    rng = random.Random(0)
    return [
        (sentence(rng, *INSULTS[n % 8 : n % 8 + 1]), int(n % 8 < 4)) for n in range(480)
    ]


@pytest.fixture(scope="module")
def model(spark, examples):
    edge_cases = [
        (None, 1),
        ("", 0),
        ("the morning idiot", None),
        ("a walk", 1),
        *examples[:5],
    ]
    return toxicity.train_toxicity(
        create_df(spark, "text string, toxic int", examples[:400] + edge_cases)
    )


def test_kernel_matches_brute_force_subsequence_sum():
    def extract_features(word):
        weights, padded = Counter(), f" {word} "
        for i, j, k in combinations(range(len(padded)), 3):
            weights[padded[i] + padded[j] + padded[k]] += DECAY ** (k - i - 2) * (
                k - i - 2 <= MAX_GAP
            )
        return weights

    def dot(a, b):
        return sum(
            weight * extract_features(b)[trigram]
            for trigram, weight in extract_features(a).items()
        )

    words = ["a", "idiot", "idxiot", "banana", "ananas", "größe", "x" * 32]
    expected = [
        [dot(a, b) ** 4 / (dot(a, a) * dot(b, b)) ** 2 for b in words[1:5]]
        for a in words
    ]
    np.testing.assert_allclose(
        LandmarkKernel(words[1:5])(Words.of(words)), expected, atol=1e-5
    )


def test_split_sentences_joins_separated_letters_and_chunks_long_input():
    sentences = split_sentences(
        ["You i d i o t! So m.o.r.o.n, yes\nst*upid", "", "?", "y" * 40 + " no" * 30]
    )
    assert sentences.words.strings()[:8] == [
        "you",
        "idiot",
        "so",
        "moron",
        "yes",
        "stupid",
        "y" * 32,
        "y" * 8,
    ]
    assert list(zip(sentences.text_numbers, sentences.lengths)) == [
        (0, 2),
        (0, 3),
        (0, 1),
        (3, 24),
        (3, 8),
    ]


def test_classifies_held_out_sentences(spark, model, examples):
    texts, labels = zip(*examples[400:])
    scores = collect_ordered_by_doc_id(
        toxicity.score_toxicity(create_docs_df(spark, texts), model), "score"
    )
    assert tuple(score >= 0.5 for score in scores) == labels


def test_detects_obfuscated_insults(spark, model):
    obfuscated = [
        "i d i o t",
        "M.O.R.O.N",
        "id!iot",
        "idxiot",
        "mooron",
        "wort-hless",
        "worthlezss",
        "paathetic",
    ]
    docs_df = create_docs_df(
        spark, [f"we note you {word} all day" for word in obfuscated]
    )
    assert (
        min(collect_ordered_by_doc_id(toxicity.score_toxicity(docs_df, model), "score"))
        >= 0.5
    )


def test_drops_long_document_with_one_toxic_sentence(spark, model):
    rng = random.Random(1)
    clean_text = " ".join(sentence(rng) for _ in range(20_000))
    docs_df = create_docs_df(
        spark,
        [
            clean_text,
            f"{clean_text} You moron.",
            "motor " * 5000,
            clean_text.replace(".", "") + " idiot",
        ],
    )
    assert collect_ordered_by_doc_id(toxicity.drop_toxic(docs_df, model), "doc_id") == [
        0,
        2,
    ]


def test_edge_case_rows_score_as_non_toxic_and_are_preserved(spark, model):
    docs_df = with_conflicting_columns(create_docs_df(spark, EDGE_CASE_TEXTS))
    scores = collect_ordered_by_doc_id(toxicity.score_toxicity(docs_df, model), "score")
    assert scores[:3] == [0, 0, 0] and all(0 <= score < 0.5 for score in scores)
    assert (
        collect_rows(toxicity.drop_toxic(docs_df.union(docs_df), model))
        == collect_rows(docs_df) * 2
    )


@pytest.mark.parametrize("rows", [[], [("idiot", 1)], [("same", 1), ("same", 0)]])
def test_model_drops_nothing_without_two_separable_classes(spark, rows):
    model = toxicity.train_toxicity(create_df(spark, "text string, toxic int", rows))
    assert (
        toxicity.drop_toxic(
            create_docs_df(spark, ["idiot", "same", None]), model
        ).count()
        == 3
    )


def test_sample_is_bounded_and_skips_invalid_labels(spark):
    labels = [
        (0, None),
        (1, 0),
        (1, 1),
        (99, 1),
        (None, 1),
        *((doc_id, 0) for doc_id in range(2, 9)),
    ]
    sample_df = toxicity.sample_labelled_texts(
        create_docs_df(spark, "abcdefghi"),
        create_df(spark, "doc_id int, toxic int", labels),
        3,
    )
    assert (collect_rows(sample_df.filter("toxic")), sample_df.count()) == (
        [("b", True)],
        4,
    )


def test_report_does_not_read_held_out_labels(spark, corpus_dir, documents, tmp_path):
    labels_df = read_corpus_table(spark, corpus_dir, "labels")
    flipped_df = labels_df.withColumn(
        "toxic", F.when(is_held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    )
    write_corpus_table(tmp_path, "labels", collect_rows(flipped_df))
    write_corpus_table(tmp_path, "documents", documents)
    report = collect_rows(toxicity_report(spark, corpus_dir))
    assert len(report) == len(documents) and {row[3] for row in report} == {0, 1}
    assert collect_rows(toxicity_report(spark, str(tmp_path))) == report
