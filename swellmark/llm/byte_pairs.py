"""BPE encoding of individual pre-tokens: repeatedly merge the lowest-ranked adjacent pair, leftmost first."""

import heapq
from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa

MAX_CACHED_PIECES = 400_000
# Pre-tokens up to this length use a vectorized merge with quadratic cost; longer ones each use a heap.
MATRIX_BYTES = 40
NO_MERGE = 2**31 - 1


class PieceEncoder:
    """Per-task BPE encoder with a bounded cache from pre-tokens to packed token ids."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self._ranks = ranks
        self._memo: dict[str, bytes] = {}

    def __call__(self, piece_lists: list[list[str]]) -> pa.Array:
        """Encode each list of pre-tokens into a flat, ordered list of token ids."""
        cache = self._memo
        pieces_by_length = defaultdict(list)
        long_pieces = []
        if len(cache) > MAX_CACHED_PIECES:
            cache.clear()
        for piece in set().union(*piece_lists).difference(cache):
            piece_bytes = piece.encode()
            if piece_bytes in self._ranks:
                cache[piece] = np.int32(self._ranks[piece_bytes]).tobytes()
            else:
                (
                    pieces_by_length[len(piece_bytes)]
                    if len(piece_bytes) <= MATRIX_BYTES
                    else long_pieces
                ).append(piece)
        cache.update(self._merge_together(pieces_by_length))
        cache.update(
            (piece, self._merge_alone(piece.encode())) for piece in long_pieces
        )
        packed_ids = [
            b"".join(map(cache.__getitem__, pieces)) for pieces in piece_lists
        ]
        for piece in long_pieces:
            del cache[piece]
        offsets = pa.array(np.cumsum([0, *map(len, packed_ids)]) // 4, pa.int32())
        return pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(packed_ids), np.int32)
        )

    @cached_property
    def _tables(self) -> tuple[np.ndarray, pd.Index, np.ndarray]:
        """Lookup tables: single-byte ids, mergeable id pairs, and their merged ids followed by ``NO_MERGE``."""
        ranks = self._ranks
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        return (
            byte_ids,
            pd.Index(list(merges), dtype=np.int64),
            np.array([*merges.values(), NO_MERGE]),
        )

    def _merge_together(
        self, pieces_by_length: dict[int, list[str]]
    ) -> Iterator[tuple[str, bytes]]:
        """Encode pieces in a matrix, longest first. Each step merges one pair per row, so shorter pieces fit next."""
        byte_ids, pairs, merged_ids = self._tables
        ids = np.empty(0, np.int64)
        pieces = np.empty(0, object)
        for length in range(max(pieces_by_length, default=0), 1, -1):
            new_ids = byte_ids[
                np.frombuffer("".join(pieces_by_length[length]).encode(), np.uint8)
            ]
            ids = np.append(ids, new_ids).reshape(-1, length)
            pieces = np.append(pieces, np.array(pieces_by_length[length], object))
            ranks = merged_ids[
                pairs.get_indexer((ids[:, :-1] << 32 | ids[:, 1:]).ravel())
            ].reshape(-1, length - 1)
            rows = np.arange(len(ids))
            merge_positions = ranks.argmin(axis=1)
            done = ranks[rows, merge_positions] == NO_MERGE
            yield from zip(
                pieces[done],
                ids[done].astype(np.int32).view(f"V{4 * length}").ravel().tolist(),
            )
            ids[rows, merge_positions] = ranks[rows, merge_positions]
            ids = ids[
                ~done[:, None] & (np.arange(length) != merge_positions[:, None] + 1)
            ]
            pieces = pieces[~done]

    def _merge_alone(self, piece: bytes) -> bytes:
        n, merge_heap = len(piece), []
        ends = list(range(1, n + 2))
        starts = list(range(-1, n))

        def push_candidate(left: int, right: int) -> None:
            if left >= 0 and right <= n and piece[left:right] in self._ranks:
                heapq.heappush(
                    merge_heap, (self._ranks[piece[left:right]], left, right)
                )

        for left in range(n - 1):
            push_candidate(left, left + 2)
        while merge_heap:
            _, left, right = heapq.heappop(merge_heap)
            middle = ends[left]
            if middle and ends[middle] == right:
                ends[left], ends[middle], starts[right] = right, 0, left
                push_candidate(starts[left], right)
                push_candidate(left, ends[right])
        return np.int32(
            [
                self._ranks[piece[left:right]]
                for left, right in enumerate(ends[:n])
                if right
            ]
        ).tobytes()
