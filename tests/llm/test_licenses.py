"""Tests for license template automata (against regular expressions) and scanning of real license notices."""

import random
import re

import pytest

from swellmark.llm.license_templates import TEMPLATES
from swellmark.llm.licenses import WordAutomaton, scan_licenses, split_words
from swellmark.llm.queries import license_report
from tests.llm.support import (
    collect_ordered_by_doc_id,
    create_docs_df,
    with_conflicting_columns,
)
from tests.support import collect_rows


def render_license_template(template):
    """Render a template using a placeholder copyright holder and the first alternative of each variable."""
    text = re.sub(r'<<var;[^>]*match="\.\{1,20\}">>', "Example Widgets, Inc.", template)
    text = re.sub(r'<<var;[^>]*match="\.\{0,1\}">>', "1.", text)
    return re.sub(
        "<<.*?>>", " ", re.sub(r'<<var;[^>]*match="([^|"]*)[^>]*>>', r"\1", text)
    )


def test_automaton_matches_equivalent_regex():
    optional_markup = (
        "<<beginOptional>> b <<beginOptional>> b <<endOptional>> c <<endOptional>>"
    )
    automaton = WordAutomaton(
        f'a {optional_markup} <<var;name="x";match=".{{1,2}}">> <<var;name="y";match="b c|a|">> d'
    )
    pattern = re.compile("a(bb?c)?.{1,2}(bc|a|)d")
    rng = random.Random(0)
    for _ in range(3000):
        letters = "".join(rng.choices("abcd", k=9))
        spans = list(automaton.find(split_words(" ".join(letters))))
        assert all(pattern.fullmatch(letters[start:end]) for start, end in spans)
        assert [start for start, _ in spans[:1]] == [
            match.start() for match in [pattern.search(letters)] if match
        ]


@pytest.mark.parametrize(
    "template",
    [
        "<<beginOptional>> a",
        "a <<endOptional>>",
        "a <<what>>",
        'a <<var;match=".+">>',
        "",
    ],
)
def test_invalid_markup_raises_value_error(template):
    with pytest.raises(ValueError):
        WordAutomaton(template)


def test_each_template_matches_only_its_own_text_in_code_comment(spark):
    texts = [
        "int x;\n/* " + render_license_template(template).replace("\n", "\n * ")
        for _, template in TEMPLATES
    ]
    matches_per_doc = collect_ordered_by_doc_id(
        scan_licenses(create_docs_df(spark, texts)), "licenses.matches"
    )
    assert [
        [(match.label, match.start) for match in matches] for matches in matches_per_doc
    ] == [[(t[0], 2)] for t in TEMPLATES]


def test_changing_required_words_prevents_match(spark):
    text = render_license_template(TEMPLATES[0][1])
    replacements = [
        ("(including the next paragraph)", ""),
        ("hereby granted", "hereby not granted"),
        ("and/or sell", ""),
    ]
    scanned_df = scan_licenses(
        create_docs_df(
            spark, [text.replace(*replacement) for replacement in replacements]
        )
    )
    assert collect_ordered_by_doc_id(scanned_df, "licenses.matches.label") == [
        ["mit"],
        [],
        [],
    ]


def test_handles_null_text_duplicate_rows_and_extra_columns(spark):
    docs_df = with_conflicting_columns(create_docs_df(spark, [None]))
    assert (
        collect_ordered_by_doc_id(scan_licenses(docs_df.union(docs_df)), "licenses")
        == [(0, [], [])] * 2
    )


def test_license_report_counts_all_phrase_occurrences(spark, corpus_dir, documents):
    labels_by_phrase = {
        "gnu general public license": "gpl",
        "apache license": "apache",
        "cc by": "cc-by",
        "mit license": "mit",
    }
    expected = {}
    for doc in documents:
        lowercase_text = re.sub(
            "[A-Z]", lambda match: match[0].lower(), doc["text"] or ""
        )
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_text)
        ngrams = [
            (start, " ".join(words[start : start + n]))
            for n in (2, 4)
            for start in range(len(words) - n + 1)
        ]
        starts = [start for start, ngram in ngrams if ngram in labels_by_phrase]
        labels = ",".join(
            sorted(
                {
                    labels_by_phrase[ngram]
                    for _, ngram in ngrams
                    if ngram in labels_by_phrase
                }
            )
        )
        first_start = min(starts, default=None)
        last_start = max(starts, default=None)
        expected[doc["doc_id"]] = (
            len(words),
            len(starts),
            first_start,
            last_start,
            labels,
        )
    report = collect_rows(license_report(spark, corpus_dir))
    assert {row[0]: row[1:6] for row in report} == expected
    assert all(
        set(filter(None, row[5].split(","))) <= set(row[6].split(",")) for row in report
    )
    assert {row[7] for row in report} == {0, 0.5, 1}
