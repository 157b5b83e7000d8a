"""Licence detection using templates with optional and replaceable regions, compiled into word-level automata.

A template matches where all of its mandatory words appear exactly and in order. Case, punctuation, line
breaks and comment markers are ignored, but a single changed word prevents a match, since inserting a
"not" changes the licence. Scanning is map-only and needs no shuffle.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from swellmark.llm.batches import map_texts
from swellmark.llm.license_templates import MENTIONS, TEMPLATES

# Words are runs of digits, ASCII letters and non-ASCII bytes.
WORD_BYTES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()
ANY_WORD = b"*"
MATCH_SPANS = pa.list_(
    pa.struct({"label": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
SCAN_RESULT = pa.struct(
    {"n_words": pa.int64(), "mentions": MATCH_SPANS, "matches": MATCH_SPANS}
)


def split_words(text: str) -> list[bytes]:
    """Split text into UTF-8 encoded words, lower-casing ASCII letters only."""
    return text.encode().translate(WORD_BYTES).split()


class WordAutomaton:
    """Glushkov automaton for a template, with one state per word, no epsilon transitions and start state 0."""

    def __init__(self, template: str) -> None:
        self.moves: dict[tuple[int, bytes], list[int]] = defaultdict(list)
        self.mandatory: set[bytes] = set()
        self._n_states = 1
        end_states, optional_stack = {0}, []
        for index, part in enumerate(re.split("<<(.*?)>>", template, flags=re.DOTALL)):
            if index % 2 == 0:
                end_states = self._append(end_states, split_words(part))
                self.mandatory.update([] if optional_stack else split_words(part))
            elif part.startswith("beginOptional"):
                optional_stack.append(end_states)
            elif part == "endOptional" and optional_stack:
                end_states = end_states | optional_stack.pop()
            elif variable := re.fullmatch(r'var;.*match="(.*)"', part, re.DOTALL):
                end_states = self._append_variable(end_states, variable[1])
            else:
                raise ValueError(f"Unexpected markup <<{part}>>.")
        if optional_stack or not self.mandatory:
            raise ValueError(
                "A template needs mandatory words, and must close each optional region."
            )
        self.accepting = end_states

    def find(self, words: Sequence[bytes]) -> Iterator[tuple[int, int]]:
        """Return ``start, end`` word offsets of matches, keeping the longest when several share a start or end."""
        first_words = {word for state, word in self.moves if state == 0}
        active_starts: dict[int, int] = {}
        end_by_start: dict[int, int] = {}
        for index, word in enumerate(words):
            if active_starts or word in first_words or ANY_WORD in first_words:
                next_starts: dict[int, int] = {}
                for state, start in [*active_starts.items(), (0, index)]:
                    for target in self.moves.get((state, word), []) + self.moves.get(
                        (state, ANY_WORD), []
                    ):
                        next_starts.setdefault(target, start)
                end_by_start.update(
                    {
                        next_starts[state]: index + 1
                        for state in self.accepting.intersection(next_starts)
                    }
                )
                active_starts = next_starts
        return iter(sorted(end_by_start.items()))

    def _append(self, end_states: set[int], words: Sequence[bytes]) -> set[int]:
        for word in words:
            for state in end_states:
                self.moves[state, word].append(self._n_states)
            end_states, self._n_states = {self._n_states}, self._n_states + 1
        return end_states

    def _append_variable(self, end_states: set[int], pattern: str) -> set[int]:
        bounds = re.fullmatch(r"\.\{(\d+),(\d+)\}", pattern)
        if not bounds:
            if re.search(r"[\\*+?()\[\]{}]", pattern):
                raise ValueError(
                    f"{pattern!r} is neither a list of alternatives nor a number of words."
                )
            return set().union(
                *(
                    self._append(end_states, split_words(choice))
                    for choice in pattern.split("|")
                )
            )
        end_states = last_states = self._append(end_states, [ANY_WORD] * int(bounds[1]))
        for _ in range(int(bounds[1]), int(bounds[2])):
            last_states = self._append(last_states, [ANY_WORD])
            end_states = end_states | last_states
        return end_states


LabelledAutomata = list[tuple[str, WordAutomaton]]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    mentions: Mapping[str, str] = MENTIONS,
) -> DataFrame:
    """Add a ``licenses`` struct with each text's ``n_words``, licence name ``mentions`` and template ``matches``.

    Both lists hold ``label, start, end`` spans in word offsets, sorted by start, then label. A null or
    empty text has zero words and empty lists. Duplicate rows each get their own result.
    """
    automata = [
        [(label, WordAutomaton(text)) for label, text in pairs]
        for pairs in (mentions.items(), templates)
    ]
    return map_texts(docs, "licenses", partial(_scan_texts, *automata), SCAN_RESULT)


def _scan_texts(
    mentions: LabelledAutomata, templates: LabelledAutomata, texts: pa.Array
) -> list[tuple]:
    results = []
    for words in map(split_words, texts.to_pylist()):
        word_set = set(words)
        results.append(
            (
                len(words),
                _find_matches(mentions, words, word_set),
                _find_matches(templates, words, word_set),
            )
        )
    return results


def _find_matches(
    automata: LabelledAutomata, words: list[bytes], word_set: set[bytes]
) -> list[tuple]:
    candidates = [
        (label, automaton)
        for label, automaton in automata
        if automaton.mandatory <= word_set
    ]
    matches = sorted(
        (start, label, end)
        for label, automaton in candidates
        for start, end in automaton.find(words)
    )
    return [(label, start, end) for start, label, end in matches]
