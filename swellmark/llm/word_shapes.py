"""Language-independent word-shape features for each token and its context window."""

import unicodedata
from dataclasses import dataclass

import numpy as np

from swellmark.llm.batches import code_points, run_lengths, run_positions

# Context words that indicate PII, limited to eight ASCII letters. Words in the same class share a shape.
CUE_WORDS = {
    "title": "mr mrs ms miss dr prof herr frau madame monsieur mme sr sra",
    "greeting": "dear hello hi regards signed author patient customer",
    "name": "name nom nombre",
    "street": "street avenue ave road rd lane drive blvd",
    "phone": "phone tel telefon mobile call fax",
    "at": "at",
    "dot": "dot",
    "domain": "com org net edu",
}
LOWER = 1
UPPER = 2
DIGIT = 4
CASELESS = 8
SYMBOL = 16
CONTEXT_RADIUS = 3
CONJUNCTIONS = ((-1, 0), (0, 1), (-2, -1, 0), (-1, 0, 1), (0, 1, 2))
N_SHAPES, N_CONJOINED = 2048, 8191
N_FEATURES = (2 * CONTEXT_RADIUS + 1) * N_SHAPES + N_CONJOINED
# Index of the feature that marks the first token of a line.
LINE_START = (CONTEXT_RADIUS - 1) * N_SHAPES


def _character_class(character: str) -> int:
    category = unicodedata.category(character)
    fallback = CASELESS if category[0] in "LM" else SYMBOL
    return (
        0
        if character.isspace()
        else {"Ll": LOWER, "Lu": UPPER, "Nd": DIGIT}.get(category, fallback)
    )


CHARACTER_CLASSES = np.array(
    [_character_class(chr(code)) for code in range(2**16)], np.uint8
)
CUE_KEYS, CUE_CLASSES = np.array(
    sorted(
        (int.from_bytes(word.encode(), "little"), class_idx)
        for class_idx, words in enumerate(CUE_WORDS.values())
        for word in words.split()
    )
).T


@dataclass(frozen=True)
class Tokens:
    """Tokens for a batch of texts: alphanumeric runs and runs of the same symbol. Each line is one CRF sequence."""

    text_numbers: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray
    line_lengths: np.ndarray


def tokenize(texts: list[str]) -> Tokens:
    """Split texts into tokens and extract word-shape features from each token's context window."""
    codes, text_starts = code_points(texts)
    classes = CHARACTER_CLASSES.take(codes, mode="clip")
    run_keys = np.where(classes == SYMBOL, codes + 2, classes > 0)
    boundaries = np.flatnonzero(run_keys[1:] != run_keys[:-1]) + 1
    starts = boundaries[classes[boundaries] > 0]
    ends = boundaries[classes[boundaries - 1] > 0]
    line_indices = np.searchsorted(np.flatnonzero(codes == ord("\n")), starts)
    line_lengths = run_lengths(np.diff(line_indices, prepend=-1) > 0)
    text_indices = np.searchsorted(text_starts, starts, "right") - 1
    features = _extract_features(
        _encode_shapes(codes, classes, starts, ends - starts), line_lengths
    )
    text_offsets = text_starts[text_indices]
    return Tokens(
        text_indices, starts - text_offsets, ends - text_offsets, features, line_lengths
    )


def _encode_shapes(
    codes: np.ndarray, classes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return an integer shape ID for each token.

    The ID encodes the token's symbol, its cue word class, or its character classes and length.
    The lowest bit indicates preceding whitespace.
    """
    class_mask = np.bitwise_or.reduceat(classes, starts).astype(np.int64)
    is_capitalized = classes[starts] == UPPER
    shapes = (
        256
        + (2 * class_mask + is_capitalized) * 16
        + np.minimum(lengths, np.where(class_mask == DIGIT, 12, 3))
    )
    shapes = np.where(class_mask == SYMBOL, 1 + np.minimum(codes[starts], 127), shapes)

    lowercased = np.concatenate(
        [np.minimum(codes, 127).astype(np.uint8) | 32, np.zeros(8, np.uint8)]
    )
    prefix_bytes = np.ndarray(len(codes), "<i8", lowercased, strides=(1,))[starts]
    keys = prefix_bytes & np.array([2 ** (8 * n) - 1 for n in range(8)] + [-1, 0]).take(
        lengths, mode="clip"
    )
    cue_indices = np.minimum(np.searchsorted(CUE_KEYS, keys), len(CUE_KEYS) - 1)
    shapes = np.where(
        CUE_KEYS[cue_indices] == keys,
        130 + 2 * CUE_CLASSES[cue_indices] + is_capitalized,
        shapes,
    )
    return 2 * shapes + (classes[starts - 1] == 0)


def _extract_features(shapes: np.ndarray, line_lengths: np.ndarray) -> np.ndarray:
    positions = np.repeat(
        np.cumsum(line_lengths + CONTEXT_RADIUS) - line_lengths, line_lengths
    ) + run_positions(line_lengths)
    padded = np.zeros(len(shapes) + CONTEXT_RADIUS * (len(line_lengths) + 1), np.uint32)
    padded[positions] = shapes
    context = {
        offset: padded[positions + offset]
        for offset in range(-CONTEXT_RADIUS, CONTEXT_RADIUS + 1)
    }
    features = [shape + i * N_SHAPES for i, shape in enumerate(context.values())]
    for i, offsets in enumerate(CONJUNCTIONS):
        hashes = np.full(len(shapes), i, np.uint32)
        for offset in offsets:
            hashes = (hashes + context[offset]) * np.uint32(2654435761) + np.uint32(i)
        features.append(len(context) * N_SHAPES + hashes % N_CONJOINED)
    return np.stack(features)
