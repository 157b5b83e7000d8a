"""Gap-weighted subsequence kernel for word similarity (Lodhi et al., 2002).

Two words are similar if they share gapped character trigrams. Each character skipped within a trigram
multiplies its weight by ``DECAY``, which makes the kernel robust to inserted letters.
Trigrams that skip more than ``MAX_GAP`` characters are ignored, so the cost per word is linear in
its length. The kernel is normalized and raised to the fourth power so that unrelated words score
near zero.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

from swellmark.llm.batches import code_points, run_lengths, run_positions, run_starts

DECAY, MAX_GAP = 0.8, 3
# Longer words and sentences are split into chunks of at most these sizes.
WORD_CHARS, SENTENCE_WORDS = 32, 24
TRIPLE_BITS = 21
HASH_MULTIPLIERS = (
    np.random.default_rng(0).integers(2**63, size=WORD_CHARS, dtype=np.uint64) * 2 + 1
)
LOWER_CASE = np.array(
    [ord(chr(code).lower()[0]) * chr(code).isalnum() for code in range(2**16)],
    np.uint16,
)


@dataclass(frozen=True)
class Words:
    """Words stored as offsets and lengths into a shared character array."""

    chars: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, strings: list[str]) -> "Words":
        """Create an instance with one word per input string."""
        return cls(
            *code_points(strings),
            np.array([len(string) for string in strings], np.int64)
        )

    def __len__(self) -> int:
        return len(self.starts)

    def __getitem__(self, index: np.ndarray | slice) -> "Words":
        return Words(self.chars, self.starts[index], self.lengths[index])

    def strings(self) -> list[str]:
        """Return the words as Python strings."""
        delimited = self.chars.take(
            np.repeat(self.starts, self.lengths + 1) + run_positions(self.lengths + 1),
            mode="clip",
        )
        delimited[np.cumsum(self.lengths + 1) - 1] = ord(" ")
        return delimited.astype("<u4").tobytes().decode("utf-32-le").split()


@dataclass(frozen=True)
class Sentences:
    """Tokenized sentences for a batch of texts.

    ``keys`` holds a 64-bit hash of each word. ``starts``, ``lengths`` and ``text_numbers`` hold each
    sentence's first word index, word count and source text index.
    """

    words: Words
    keys: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    text_numbers: np.ndarray


def split_sentences(texts: list[str]) -> Sentences:
    """Split texts into sentences of lowercase words, merging fragments like ``w o r d``, ``w.o.r.d`` and ``wo*rd``."""
    codes, text_starts = code_points(texts)
    lowercased = LOWER_CASE.take(codes, mode="clip")
    is_alnum = lowercased > 0
    starts, ends = (np.flatnonzero(is_alnum[1:] != is_alnum[:-1]) + 1).reshape(-1, 2).T

    delimiter_positions = np.flatnonzero(~is_alnum)
    next_fragments = np.searchsorted(starts, delimiter_positions)

    def is_preceded_by(delimiters: str) -> np.ndarray:
        is_match = np.isin(codes[delimiter_positions], list(map(ord, delimiters)))
        return np.bincount(next_fragments[is_match], minlength=len(starts) + 1)[:-1] > 0

    lengths = ends - starts
    prev_lengths = np.roll(ends - starts, 1)
    after_newline = is_preceded_by("\n")
    after_space = is_preceded_by(" \t\r\xa0,;:")
    after_terminator = is_preceded_by(".!?")
    is_continuation = ~after_newline & np.where(
        after_space,
        np.maximum(prev_lengths, lengths) == 1,
        np.minimum(prev_lengths, lengths) <= 4,
    )

    chars = lowercased[is_alnum]
    merged_lengths = np.diff(run_starts(lengths)[~is_continuation], append=len(chars))
    word_lengths, merged_indices = _cut(merged_lengths, WORD_CHARS)
    fragment_indices = np.flatnonzero(~is_continuation)[merged_indices]
    is_sentence_start = (after_newline | after_terminator & after_space)[
        fragment_indices
    ] & (np.diff(merged_indices, prepend=-1) > 0)
    sentence_lengths, _ = _cut(run_lengths(is_sentence_start), SENTENCE_WORDS)
    words = Words(chars, run_starts(word_lengths), word_lengths)
    sentence_starts = run_starts(sentence_lengths)
    word_hashes = np.add.reduceat(
        HASH_MULTIPLIERS[run_positions(word_lengths)] * chars, words.starts
    )
    text_indices = (
        np.searchsorted(text_starts, starts[fragment_indices[sentence_starts]], "right")
        - 1
    )
    return Sentences(
        words, word_hashes, sentence_starts, sentence_lengths, text_indices
    )


class LandmarkKernel:
    """Subsequence kernel between input words and a fixed list of landmark words."""

    def __init__(self, landmarks: list[str]) -> None:
        self._patterns = [
            _triple_positions(length + 2) for length in range(WORD_CHARS + 1)
        ]
        words = Words.of(landmarks)
        features = [self._expand(words[i : i + 1]) for i in range(len(words))]
        vocabulary = np.unique(
            [trigram for trigrams, _ in features for trigram in trigrams[0]]
        ).astype(np.intp)
        self._rows = np.zeros(2**TRIPLE_BITS, np.int32)
        self._rows[vocabulary] = np.arange(1, len(vocabulary) + 1)
        self._table = np.zeros((len(vocabulary) + 1, len(words)), np.float32)
        for i, (trigrams, weights) in enumerate(features):
            np.add.at(self._table[:, i], self._rows[trigrams[0]], weights[0])

    def __call__(self, words: Words) -> np.ndarray:
        """Return the word-by-landmark kernel matrix, with values from 0 (no shared trigrams) to 1 (identical)."""
        cosines = np.zeros((len(words), 1, self._table.shape[1]), np.float32)
        for length in np.unique(words.lengths):
            word_indices = np.flatnonzero(words.lengths == length)
            trigrams, weights = self._expand(words[word_indices])
            rows = self._rows[trigrams]
            # Use small batches so the gathered rows fit in the CPU cache.
            batch_size = max(1, 512 // rows.shape[1])
            for start in range(0, len(word_indices), batch_size):
                batch = slice(start, start + batch_size)
                cosines[word_indices[batch]] = weights[batch, None] @ self._table.take(
                    rows[batch], axis=0
                )
        return np.square(np.square(cosines[:, 0]))

    def _expand(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return hashed trigrams and L2-normalized weights for equal-length words, padded with boundary markers."""
        length = words.lengths[0]
        positions, gaps = self._patterns[length]
        padded = np.full((len(words), length + 2), ord(" "), np.uint32)
        padded[:, 1:-1] = words.chars[words.starts[:, None] + np.arange(length)]
        hashes = sum(
            (padded * factor)[:, position]
            for position, factor in zip(positions, HASH_MULTIPLIERS.astype(np.uint32))
        )
        packed = np.sort(hashes >> (32 - TRIPLE_BITS) << 8 | gaps)
        trigrams = packed >> 8
        weights = (DECAY ** np.arange(MAX_GAP + 1, dtype=np.float32))[packed & 255]
        is_run_start = np.ones(trigrams.shape, bool)
        is_run_start[:, 1:] = trigrams[:, 1:] != trigrams[:, :-1]
        weight_sums = np.add.reduceat(weights.ravel(), np.flatnonzero(is_run_start))
        return (
            trigrams,
            weights
            / np.sqrt(
                np.add.reduceat(weight_sums**2, run_starts(is_run_start.sum(axis=1)))
            )[:, None],
        )


def _triple_positions(length: int) -> tuple[np.ndarray, np.ndarray]:
    positions = np.array(list(combinations(range(length), 3)), np.intp).reshape(-1, 3)
    gaps = positions[:, 2] - positions[:, 0] - 2
    return positions[gaps <= MAX_GAP].T, gaps[gaps <= MAX_GAP].astype(np.uint32)


def _cut(lengths: np.ndarray, max_length: int) -> tuple[np.ndarray, np.ndarray]:
    """Split runs into chunks of at most ``max_length`` and return each chunk's length and source run index."""
    n_chunks = -(-lengths // max_length)
    run_indices = np.repeat(np.arange(len(lengths)), n_chunks)
    return (
        np.minimum(
            lengths[run_indices] - max_length * run_positions(n_chunks), max_length
        ),
        run_indices,
    )
