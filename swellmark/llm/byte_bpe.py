"""Byte-level BPE encoding over overlapping chunks, and decoding.

Long texts are split into overlapping chunks that are pre-tokenised in parallel. A chunk starts at an
arbitrary character, so its first pre-tokens may be wrong. The split pattern has no look-behind, however,
so adjacent chunks agree from their first common boundary onwards. That boundary (the ``seam`` column) is
used as the split point. If the overlap has no common boundary, the two chunks are merged and pre-tokenised
again. The pre-tokens between split points are then encoded. Single-chunk texts are never shuffled.
"""

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swellmark.llm.batches import map_slices, map_texts
from swellmark.llm.byte_pairs import PieceEncoder
from swellmark.llm.columns import text_or_empty
from swellmark.operators.partitioning import broadcast_if_small
from swellmark.workspace import materialize, prompt_shuffle_cleanup

# Pre-tokenisation pattern used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Boundaries within this many characters of a chunk's end may be truncation artefacts.
LOOKAHEAD = 4
BOUNDARIES = pa.struct({"head": pa.list_(pa.int32()), "tail": pa.list_(pa.int32())})
TOKEN_IDS = pa.list_(pa.int32())
# Placeholder for unknown tokens. It is invalid hex, so unhex returns null for the whole text.
NOT_HEX = "??"


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from token bytes to ranks (also the token ids), and a split pattern without look-behind."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def load(
        cls, name: str = "byte_bpe_50k.tiktoken", folder: str | None = None
    ) -> "Vocabulary":
        """Load a file with one base64 token and rank per line from ``folder`` (default: ``$TOKENIZER_DIR``)."""
        lines = (
            Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes().splitlines()
        )
        return cls(
            {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, filter(None, lines))
            }
        )


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    chunk_chars: int = 16_384,
    overlap: int = 128,
) -> DataFrame:
    """Encode each row's full ``text`` into a ``token_ids`` column, without special tokens.

    The result does not depend on ``chunk_chars`` or ``overlap``. Null or empty text produces an empty
    array. Duplicate rows are preserved, and no id column is required.
    """
    if not LOOKAHEAD < overlap <= chunk_chars:
        raise ValueError(
            f"The overlap must exceed {LOOKAHEAD} characters and fit into a chunk."
        )
    encoder = PieceEncoder(vocabulary.ranks)
    pattern = vocabulary.pattern

    def encode_full_texts(texts: pa.Array) -> pa.Array:
        return encoder([_pretokenize(pattern, text) for text in texts.to_pylist()])

    def encode_spans(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        spans = zip(texts.to_pylist(), starts.to_pylist(), ends.to_pylist())
        return encoder([_pretokenize(pattern, *span) for span in spans])

    @F.arrow_udf("array<int>")
    def encode_spans_udf(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        return map_slices(encode_spans, TOKEN_IDS, texts, starts, ends)

    rows = docs.select(
        F.struct("*").alias("row"), F.make_valid_utf8(text_or_empty()).alias("text")
    )
    is_single_chunk = F.length("text") <= chunk_chars + overlap
    short_encoded = map_texts(
        rows.filter(is_single_chunk), "token_ids", encode_full_texts, TOKEN_IDS
    )
    with prompt_shuffle_cleanup(docs.sparkSession):
        # Materialize so that the generated row ids stay stable across task retries.
        long_docs = materialize(
            rows.filter(~is_single_chunk).select(
                "row", F.monotonically_increasing_id().alias("row_no")
            )
        )
        texts = long_docs.select("row_no", F.make_valid_utf8("row.text").alias("text"))
        chunks = texts.mapInArrow(
            partial(_cut, chunk_chars, overlap),
            "row_no bigint, start bigint, text string",
        )
        aligned_chunks = _align_chunk_boundaries(
            chunks.repartition("row_no", "start"), pattern, overlap
        )
    token_ids = encode_spans_udf(
        "text", F.col("seam") - F.col("start"), F.col("next_seam") - F.col("start")
    )
    long_encoded = (
        aligned_chunks.select(
            "row_no", F.struct("start", token_ids.alias("ids")).alias("part")
        )
        .repartition("row_no")
        .groupBy("row_no")
        .agg(F.flatten(F.sort_array(F.collect_list("part")).ids).alias("token_ids"))
        .join(long_docs, "row_no")
    )
    columns = [
        F.col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() != "token_ids"
    ]
    return short_encoded.select(*columns, "token_ids").union(
        long_encoded.select(*columns, "token_ids")
    )


def decode_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a ``decoded`` column with the concatenated raw bytes of each row's ``token_ids``.

    The output is binary because a slice of ids may end mid-character. It is null if the array is null or
    contains a null or unknown id. The lookup runs in the JVM, so a task that encodes and then decodes
    needs one Python worker instead of two.
    """
    hex_by_id = {rank: token.hex() for token, rank in vocabulary.ranks.items()}
    hex_lookup = F.split(
        F.lit(
            ",".join(hex_by_id.get(rank, NOT_HEX) for rank in range(max(hex_by_id) + 1))
        ),
        ",",
    )
    hex_tokens = F.transform(
        "token_ids", lambda token_id: F.get(hex_lookup, token_id.try_cast("int"))
    )
    return docs.withColumn("decoded", F.unhex(F.array_join(hex_tokens, "", NOT_HEX)))


def _pretokenize(
    pattern: str, text: str, start: int = 0, end: int | None = None
) -> list[str]:
    """Return the pre-tokens between two boundaries. Matching runs past ``end``, as the pattern may look ahead."""
    pieces = regex.compile(pattern).findall(text, start, concurrent=False)
    excess_chars = 0 if end is None else len(text) - end
    while excess_chars > 0:
        excess_chars -= len(pieces.pop())
    return pieces


def _find_chunk_boundaries(
    pattern: str, overlap: int, chunks: pa.Array
) -> list[tuple[list[int], ...]]:
    """Return pre-token boundaries in each chunk's leading and trailing overlap, as offsets into that overlap."""
    boundaries = []
    for chunk in chunks.to_pylist():
        head = np.cumsum([0, *map(len, _pretokenize(pattern, chunk))])
        tail = head - (len(chunk) - overlap)
        boundaries.append(
            tuple(
                pos[(pos >= 0) & (pos <= overlap - LOOKAHEAD)].tolist()
                for pos in (head, tail)
            )
        )
    return boundaries


def _cut(
    chunk_chars: int, overlap: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_no, text in zip(*batch.to_pydict().values()):
            starts = range(0, len(text) - overlap, chunk_chars)
            chunks = [text[start : start + chunk_chars + overlap] for start in starts]
            yield pa.record_batch(
                {
                    "row_no": [row_no] * len(starts),
                    "start": list(starts),
                    "text": chunks,
                }
            )


def _align_chunk_boundaries(chunks: DataFrame, pattern: str, overlap: int) -> DataFrame:
    """Add ``seam`` and ``next_seam``, the start and end of the span each chunk encodes, as full-text offsets."""
    doc_window = Window.partitionBy("row_no").orderBy("start")
    common_boundary = F.array_min(
        F.array_intersect("head", F.lag("tail").over(doc_window))
    )
    while True:
        scanned_chunks = map_texts(
            chunks,
            "found",
            partial(_find_chunk_boundaries, pattern, overlap),
            BOUNDARIES,
        )
        scanned_chunks = materialize(
            scanned_chunks.select("row_no", "start", "text", "found.*")
        )
        split_points = materialize(
            scanned_chunks.withColumn(
                "seam",
                F.when(F.col("start") == 0, 0).otherwise(
                    F.col("start") + common_boundary
                ),
            )
            .withColumn("next_seam", F.lead("seam").over(doc_window))
            .withColumn(
                "fused_start",
                F.max(F.when(F.col("seam").isNotNull(), F.col("start"))).over(
                    doc_window
                ),
            )
            .select("row_no", "start", "seam", "next_seam", "fused_start")
        )
        aligned_chunks = scanned_chunks.join(
            broadcast_if_small(split_points), ["row_no", "start"]
        )
        if split_points.filter(F.col("seam").isNull()).isEmpty():
            return aligned_chunks
        new_text = F.when(
            F.col("seam").isNull(), F.substr("text", F.lit(overlap + 1))
        ).otherwise(F.col("text"))
        sorted_parts = F.sort_array(
            F.collect_list(F.struct("start", new_text.alias("fresh")))
        )
        merged = aligned_chunks.groupBy("row_no", "fused_start").agg(
            F.array_join(sorted_parts.fresh, "").alias("text")
        )
        chunks = merged.withColumnRenamed("fused_start", "start")
