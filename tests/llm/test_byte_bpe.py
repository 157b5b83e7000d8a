"""Tests that chunked BPE tokenization matches tiktoken and round-trips losslessly."""

import random

import pytest
import tiktoken

from swellmark.llm.byte_bpe import Vocabulary, decode_tokens, encode_texts
from swellmark.llm.queries import token_report
from tests.llm.support import (
    collect_ordered_by_doc_id,
    create_docs_df,
    sha256,
    with_conflicting_columns,
)
from tests.support import create_df, collect_rows


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="module")
def encode(vocabulary):
    pattern = vocabulary.pattern
    ranks = vocabulary.ranks
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def test_token_report_matches_tiktoken(spark, corpus_dir, documents, encode):
    expected = {}
    for doc in documents:
        token_ids = encode(doc["text"] or "")
        expected[doc["doc_id"]] = (
            len(token_ids),
            sha256(" ".join(map(str, token_ids))),
            sha256(doc["text"] or ""),
        )
    assert {
        row[0]: row[1:] for row in collect_rows(token_report(spark, corpus_dir))
    } == expected


@pytest.mark.parametrize(("chunk_chars", "overlap"), [(5, 5), (16, 8), (61, 20)])
def test_token_ids_are_independent_of_chunk_boundaries(
    spark, vocabulary, encode, chunk_chars, overlap
):
    rng = random.Random(chunk_chars)
    fragments = [
        *"' \n\t\xa0\x1f\x85!lsé7😀中",
        "'ll",
        "'re",
        "  ",
        "\n\n",
        " the",
        "<|endoftext|>",
        "ab" * 40,
        " " * 50,
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(300)]
    decoded_df = decode_tokens(
        encode_texts(create_docs_df(spark, texts), vocabulary, chunk_chars, overlap),
        vocabulary,
    )
    assert sorted(collect_rows(decoded_df)) == [
        (doc_id, text, encode(text), text.encode()) for doc_id, text in enumerate(texts)
    ]


def test_encode_allows_null_and_duplicate_ids_and_preserves_columns(
    spark, vocabulary, encode
):
    rows = [
        (None, "a long text " * 9),
        (None, "another long text " * 9),
        *[(1, "twice " * 9)] * 2,
        (2, None),
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, "doc_id bigint, text string", rows)
    )
    encoded_df = encode_texts(docs_df, vocabulary, 20, 10)
    assert encoded_df.columns == [*docs_df.columns, "token_ids"]
    assert sorted(map(repr, collect_rows(encoded_df))) == sorted(
        repr((*row, encode(row[1] or ""))) for row in collect_rows(docs_df)
    )


def test_decode_returns_raw_bytes_or_null(spark, vocabulary):
    token_id_lists = [
        [vocabulary.ranks[b"a"], vocabulary.ranks[b"\xc3"]],
        [],
        None,
        [0, None],
        [-1],
        [10**6],
        [0],
    ]
    docs_df = create_df(
        spark, "doc_id bigint, token_ids array<int>", list(enumerate(token_id_lists))
    ).coalesce(1)
    assert collect_ordered_by_doc_id(decode_tokens(docs_df, vocabulary), "decoded") == [
        b"a\xc3",
        b"",
        None,
        None,
        None,
        None,
        b"!",
    ]


def test_decode_plan_has_no_python_udf(spark, vocabulary, capsys):
    decode_tokens(
        create_df(spark, "token_ids array<int>", [([0],)]).repartition(2), vocabulary
    ).explain()
    assert "Python" not in capsys.readouterr().out
