"""Word n-gram sets, MinHash band hashes, and LSH parameter selection for a target recall."""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from swellmark.llm.batches import list_slices

SIGNATURE = pa.struct(
    {"digest": pa.binary(), "size": pa.int32(), "bands": pa.list_(pa.int64())}
)
GRAM_SET = pa.struct({"digest": pa.binary(), "grams": pa.list_(pa.int64())})
GRAMS_PER_STEP = 512


@dataclass(frozen=True)
class Banding:
    """LSH parameters: two texts collide in one of the ``bands`` when all its ``rows`` MinHash values match.

    Each text may skip its ``spare`` largest buckets. A pair that collides in more than ``spare`` bands
    is still found in the smallest bucket it shares.
    """

    bands: int
    rows: int
    spare: int = 0

    @classmethod
    def for_recall(
        cls, threshold: float, recall: float, max_hashes: int, spare: int = 0
    ) -> "Banding":
        """Return the most selective banding within ``max_hashes`` that achieves ``recall`` at ``threshold``."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError(
                "The threshold must lie in (0, 1] and the recall in (0, 1)."
            )
        for rows in range(max_hashes, 0, -1):
            for bands in range(spare + 1, max_hashes // rows + 1):
                if cls(bands, rows, spare).recall_at(threshold) >= recall:
                    return cls(bands, rows, spare)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {threshold}."
        )

    def recall_at(self, similarity: float) -> float:
        """Return the probability that two texts with this similarity collide in more than ``spare`` bands."""
        p_band, bands = similarity**self.rows, self.bands
        return 1 - sum(
            math.comb(bands, n) * p_band**n * (1 - p_band) ** (bands - n)
            for n in range(self.spare + 1)
        )


def signatures(
    n: int, banding: Banding, texts: pa.Array
) -> list[tuple[bytes, int, np.ndarray]]:
    """Return the digest and size of each text's ``n``-gram set, plus one hash per band."""
    permutations = _random_odd_integers(banding.bands * banding.rows, np.uint32)
    band_coeffs = _random_odd_integers((banding.bands, banding.rows), np.uint64)
    results = []
    for grams in _hashed_grams(n, texts):
        grams32 = (grams >> 32).astype(np.uint32)
        minima = np.full(len(permutations), 2**32 - 1, np.uint32)
        for start in range(0, len(grams), GRAMS_PER_STEP):
            np.minimum(
                minima,
                (grams32[start : start + GRAMS_PER_STEP, None] * permutations).min(
                    axis=0
                ),
                out=minima,
            )
        results.append(
            (
                _digest(grams),
                len(grams),
                np.vecdot(band_coeffs, minima.reshape(band_coeffs.shape)).view(
                    np.int64
                ),
            )
        )
    return results


def gram_sets(n: int, texts: pa.Array) -> list[tuple[bytes, np.ndarray]]:
    """Return the digest and contents of each text's hashed ``n``-gram set."""
    return [(_digest(grams), grams.view(np.int64)) for grams in _hashed_grams(n, texts)]


def _hashed_grams(n: int, texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield each text's distinct n-grams as sorted 64-bit hashes."""
    tokenized = pc.utf8_split_whitespace(pc.utf8_lower(texts))
    words = tokenized.flatten().dictionary_encode()
    vocabulary = words.dictionary.to_numpy(zero_copy_only=False)
    hashes = (pd.util.hash_array(vocabulary, categorize=False) * (vocabulary != ""))[
        words.indices.to_numpy()
    ]
    coeffs = _random_odd_integers(n, np.uint64)
    for bounds in list_slices(tokenized):
        word_hashes = hashes[bounds][hashes[bounds] != 0]
        grams = (
            np.sort(np.correlate(word_hashes, coeffs[: len(word_hashes)]))
            if len(word_hashes)
            else word_hashes
        )
        yield np.concatenate([grams[:1], grams[1:][grams[1:] != grams[:-1]]])


def _digest(grams: np.ndarray) -> bytes:
    return hashlib.sha256(grams).digest()[:16]


def _random_odd_integers(shape: int | tuple[int, ...], dtype: type) -> np.ndarray:
    return (
        np.random.default_rng(0).integers(np.iinfo(dtype).max, size=shape, dtype=dtype)
        | 1
    )
