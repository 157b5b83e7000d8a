"""Tests comparing the MinHash similarity join with a brute-force all-pairs join."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from swellmark.llm import bucket_links
from swellmark.llm.jaccard_join import deduplicate_by_class, similarity_classes
from swellmark.llm.minhash import Banding, signatures
from swellmark.llm.queries import near_duplicate_classes
from tests.llm.support import create_docs_df, with_conflicting_columns
from tests.support import assert_same_rows, create_df, collect_rows


def brute_force_jaccard_join(texts_by_id):
    shingles = {}
    for doc_id, text in texts_by_id.items():
        words = (text or "").lower().split()
        shingles[doc_id] = {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
    classes, n_links = {doc_id: doc_id for doc_id in shingles}, dict.fromkeys(
        shingles, 0
    )
    for a, b in combinations(shingles, 2):
        intersection_size = len(shingles[a] & shingles[b])
        if intersection_size and 5 * intersection_size >= 4 * (
            len(shingles[a]) + len(shingles[b]) - intersection_size
        ):
            n_links[a], n_links[b] = n_links[a] + 1, n_links[b] + 1
            min_root, max_root = sorted([classes[a], classes[b]])
            classes = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in classes.items()
            }
    return sorted((doc_id, classes[doc_id], n_links[doc_id]) for doc_id in shingles)


def test_chooses_most_selective_banding_that_meets_target_recall():
    assert Banding.for_recall(0.8, 0.999999, 192) == Banding(35, 5)
    assert (
        Banding(34, 5).recall_at(0.8) < 0.999999
        and Banding(32, 6).recall_at(0.8) < 0.999999
    )
    with pytest.raises(ValueError, match="cannot reach"):
        Banding.for_recall(0.1, 0.999, 8)


def test_band_collision_rate_matches_recall_formula():
    banding = Banding(20, 5, spare=5)
    texts = [
        " ".join(f"{pair_id}.{i}" for i in range(length))
        for pair_id in range(2000)
        for length in (84, 104)
    ]
    bands = np.array([bands for _, _, bands in signatures(5, banding, pa.array(texts))])
    assert np.mean((bands[::2] == bands[1::2]).sum(axis=1) > 5) == pytest.approx(
        banding.recall_at(0.8), abs=0.03
    )


def test_dense_clusters_and_shared_boilerplate_require_few_comparisons(
    spark, monkeypatch
):
    def make_text(prefix, n_words):
        return " ".join(f"{prefix}.{i}" for i in range(n_words))

    def tile_and_check_count(
        memberships_df, tile_size, original_tiled=bucket_links._tiled
    ):
        members_df = original_tiled(memberships_df, tile_size)
        assert members_df.count() < 100
        return members_df

    texts = [f"{make_text('page', 100)} visitor {i}" for i in range(1000)]
    texts += [f"{make_text('footer', 50)} {make_text(i, 80)}" for i in range(2000)]
    monkeypatch.setattr(bucket_links, "_tiled", tile_and_check_count)
    classes = sorted(
        collect_rows(similarity_classes(create_docs_df(spark, texts), tile_size=40))
    )
    assert classes == [
        (doc_id, 0, 999) if doc_id < 1000 else (doc_id, doc_id, 0)
        for doc_id in range(3000)
    ]


def test_near_duplicate_report_matches_brute_force(spark, corpus_dir, documents):
    expected = brute_force_jaccard_join(
        {doc["doc_id"]: doc["text"] for doc in documents}
    )
    assert any(n_links for _, _, n_links in expected)
    assert sorted(collect_rows(near_duplicate_classes(spark, corpus_dir))) == expected


def test_handles_skewed_buckets_transitive_matches_and_threshold_boundary(spark):
    rng = random.Random(0)
    words = [f"w{i}" for i in range(4000)]

    def make_near_duplicate(base_words):
        return " ".join(
            f"x{rng.random()}" if rng.random() < 0.012 else word for word in base_words
        )

    texts = [make_near_duplicate(words[:100]) for _ in range(120)] + [
        make_near_duplicate(words[1000:]) for _ in range(5)
    ]
    texts += [" ".join(words[start : start + 100]) for start in range(200, 500, 8)]
    texts += [" ".join(words[700:end]) for end in (714, 712, 710)] + [
        "One  two",
        "one two\n",
        "two one",
    ]
    rng.shuffle(texts)
    classes_df = similarity_classes(create_docs_df(spark, texts), tile_size=16)
    assert sorted(collect_rows(classes_df)) == brute_force_jaccard_join(
        dict(enumerate(texts))
    )


def test_handles_null_and_duplicate_ids_empty_texts_and_extra_columns(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "a b"),
        (2, "a b"),
        (None, "a b"),
        (3, None),
        (4, ""),
        (5, "c"),
        (5, "d"),
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, "doc_id bigint, text string", rows)
    )
    classes_df = similarity_classes(docs_df)
    assert sorted(collect_rows(classes_df)) == [
        (1, 1, 1),
        (2, 1, 1),
        (3, 3, 0),
        (4, 4, 0),
        (5, 5, 0),
    ]
    deduplicated_df = deduplicate_by_class(docs_df, classes_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        collect_rows(deduplicated_df.select("doc_id", "text")),
        [(1, "a b"), (None, "a b"), (3, None), (4, ""), (5, "c")],
    )
