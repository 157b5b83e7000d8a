"""PII detection and redaction using validated regexes and a conditional random field (CRF).

Regexes detect values that a rule can validate: email addresses, IP addresses, card numbers and
international phone numbers. The CRF uses word shapes in context to detect the rest, such as names,
street addresses, local phone numbers, obfuscated email addresses, and card numbers adjacent to other
digits. Detection and redaction require no shuffle.
"""

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swellmark.llm.batches import SPANS, Span, map_texts, run_lengths, run_starts
from swellmark.llm.columns import text_or_empty
from swellmark.llm.crf import ChainCRF
from swellmark.llm.word_shapes import LINE_START, N_FEATURES, tokenize

PATTERN_KINDS = ("email", "ip", "card", "phone")
# BIO encoding: tag 0 is outside any span; tags 2k + 1 and 2k + 2 are the B and I tags of the k-th kind.
TAGGED_KINDS = (
    "person_name",
    "street_address",
    "email_address",
    "phone_number",
    "social_security_number",
    "card_number",
)
FORBIDDEN_TRANSITION_SCORE = -100.0

# The optional suffix lets a failed candidate consume its characters, which keeps the scan linear.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+)?")
IP_ADDRESS = re.compile(r"[0-9]+((?:\.[0-9]++){3})?")
CARD = re.compile(r"[0-9](?:[ -]?[0-9]+)+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def train_tagger(examples: DataFrame, max_examples: int = 10_000) -> ChainCRF:
    """Train the CRF on at most ``max_examples`` sentences, given as ``text`` and ``spans`` columns.

    Null spans and spans of unknown kinds are ignored. With no examples, the tagger detects nothing.
    """
    sample_df = examples.select(text_or_empty().alias("text"), "spans").orderBy(
        F.xxhash64("text", "spans")
    )
    rows = sample_df.take(max_examples)
    tokens = tokenize([row.text for row in rows])
    token_offsets = np.searchsorted(tokens.text_numbers, np.arange(len(rows) + 1))
    tags = np.zeros(len(tokens.starts), np.intp)
    for row, row_start, row_end in zip(rows, token_offsets, token_offsets[1:]):
        for span in row.spans or []:
            if span and None not in span and span.kind in TAGGED_KINDS:
                start, end = row_start + np.searchsorted(
                    tokens.starts[row_start:row_end], [span.start, span.end]
                )
                tags[start:end] = (
                    2 * TAGGED_KINDS.index(span.kind)
                    + 1
                    + (np.arange(start, end) > start)
                )
    return _init_tagger().fit(tokens.features, tags, tokens.line_lengths)


def find_personal_data(docs: DataFrame, tagger: ChainCRF) -> DataFrame:
    """Add a ``spans`` column with the ``kind, start, end`` of all PII detected in ``text``.

    Spans are sorted by start offset, with ties in ``PATTERN_KINDS`` order. Regex spans of different kinds
    may overlap; CRF spans fully covered by regex spans are dropped. Null or empty text yields no spans,
    and duplicate rows are preserved.
    """
    return map_texts(docs, "spans", partial(_find_all_spans, tagger), SPANS)


def redact_personal_data(docs: DataFrame, tagger: ChainCRF) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder such as ``[EMAIL]``, keeping all rows and columns.

    Overlapping spans are merged under the first span's placeholder. Null texts stay null, and texts
    without PII are not serialized back from the Python worker.
    """
    nested_df = docs.select(F.struct("*").alias("row"), "text")
    redacted_df = map_texts(
        nested_df, "redacted", partial(_redact_batch, tagger), pa.string()
    )
    redacted_row = F.col("row").withField("text", F.coalesce("redacted", "text"))
    return redacted_df.select(redacted_row.alias("row")).select("row.*")


def _init_tagger() -> ChainCRF:
    """Create an untrained CRF with the BIO constraint that an I tag must continue a span of the same kind."""
    tags = np.arange(2 * len(TAGGED_KINDS) + 1)
    kinds = (tags - 1) // 2
    is_inside = (tags > 0) & (tags % 2 == 0)
    weights = np.zeros((N_FEATURES, len(tags)))
    weights[LINE_START, is_inside] = FORBIDDEN_TRANSITION_SCORE
    return ChainCRF(
        weights, FORBIDDEN_TRANSITION_SCORE * (is_inside & (kinds[:, None] != kinds))
    )


def _redact_batch(tagger: ChainCRF, batch: pa.Array) -> list[str | None]:
    return [
        _redact(text.as_py(), spans) if spans else None
        for text, spans in zip(batch, _find_all_spans(tagger, batch))
    ]


def _redact(text: str, spans: list[Span]) -> str:
    parts, position = [], 0
    for span in spans:
        if span.start >= position:
            parts += [text[position : span.start], f"[{span.kind.upper()}]"]
        position = max(position, span.end)
    return "".join([*parts, text[position:]])


def _find_all_spans(tagger: ChainCRF, batch: pa.Array) -> list[list[Span]]:
    texts = batch.to_pylist()
    candidate_mask = pc.match_substring_regex(batch, "[0-9@]").to_pylist()
    spans = [
        list(_find_pattern_spans(text)) if is_candidate else []
        for text, is_candidate in zip(texts, candidate_mask)
    ]
    coverage_masks = list(map(_coverage_mask, texts, spans))
    for text_idx, span in _find_tagged_spans(tagger, texts):
        is_valid = span.kind != "card_number" or _is_card_number(
            _extract_digits(texts[text_idx][span.start : span.end])
        )
        if is_valid and not coverage_masks[text_idx][span.start : span.end].all():
            spans[text_idx].append(span)
    return [sorted(text_spans, key=lambda span: span.start) for text_spans in spans]


def _coverage_mask(text: str, spans: list[Span]) -> np.ndarray:
    mask = np.zeros(len(text), bool)
    for span in spans:
        mask[span.start : span.end] = True
    return mask


def _find_tagged_spans(
    tagger: ChainCRF, texts: list[str]
) -> Iterator[tuple[int, Span]]:
    tokens = tokenize(texts)
    tags = tagger.decode(tokens.features, tokens.line_lengths)
    kinds = (tags - 1) // 2
    is_run_start = (tags % 2 == 1) | (np.diff(kinds, prepend=-1) != 0)
    is_run_start[run_starts(tokens.line_lengths)] = True
    first_indices = np.flatnonzero(is_run_start)
    last_indices = first_indices + run_lengths(is_run_start) - 1
    is_entity = tags[first_indices] > 0
    for first, last in zip(first_indices[is_entity], last_indices[is_entity]):
        span = Span(
            TAGGED_KINDS[kinds[first]],
            int(tokens.starts[first]),
            int(tokens.ends[last]),
        )
        yield tokens.text_numbers[first], span


def _find_pattern_spans(text: str) -> Iterator[Span]:
    rules = (
        (EMAIL, lambda match: match[1]),
        (
            IP_ADDRESS,
            lambda match: match[1]
            and all(float(octet) <= 255 for octet in match[0].split(".")),
        ),
        (CARD, lambda match: _is_card_number(_extract_digits(match[0]))),
        (PHONE, lambda match: 10 <= len(_extract_digits(match[0])) <= 15),
    )
    for kind, (pattern, is_valid) in zip(PATTERN_KINDS, rules):
        yield from (
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match)
        )


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdecimal()]


def _is_card_number(digits: list[int]) -> bool:
    luhn_sum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
