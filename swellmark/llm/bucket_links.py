"""Link texts that share a MinHash bucket by exact Jaccard similarity, even when buckets are heavily skewed.

Each bucket is split into size-bounded tiles, and each pair of tiles is a separate work unit. A candidate pair
is assigned to the first band in which it collides. Full n-gram sets are shuffled only to work units that have
candidate pairs, where one matrix product verifies them all. Each unit emits one row per text, never one per pair.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swellmark.llm.batches import list_slices
from swellmark.operators.components import local_roots
from swellmark.operators.partitioning import skew_aware_join
from swellmark.workspace import materialize

WORK_UNIT_KEYS = ("bucket", "low_tile", "high_tile")
# Number of n-grams per extra tile slot that a text occupies.
GRAMS_PER_SLOT = 1024
GRAMS_PER_STEP = 1024


def verify_buckets(texts: DataFrame, threshold: float, tile_size: int) -> DataFrame:
    """Verify candidate pairs and return ``doc_id``, a connected ``root`` and partial ``n_links`` counts to be summed.

    ``texts`` must have ``grams``, their ``size``, a ``copies`` count, and ``bands`` with nulls where the text is
    excluded from a bucket. Texts in the same ``clique`` are already known to be linked and are not compared.
    """
    # Fill null hashes with the unique doc_id so they never match another text.
    hashes = F.transform(
        F.array_prepend("bands", F.col("clique")),
        lambda value: F.coalesce(value, "doc_id"),
    )
    texts = texts.withColumn("hashes", hashes)
    earlier_hashes = F.slice("hashes", 1, F.col("band").cast("int") + 1).alias(
        "earlier"
    )
    memberships = texts.select(
        "doc_id",
        "size",
        "clique",
        "hashes",
        F.posexplode("bands").alias("band", "bucket"),
    )
    candidates = (
        _group_work_units(
            _tiled(memberships.dropna(subset="bucket"), tile_size),
            "band",
            earlier_hashes,
        )
        .mapInArrow(
            _members_with_pairs,
            ", ".join(
                f"{name} bigint" for name in (*WORK_UNIT_KEYS, "doc_id", "tile", "band")
            ),
        )
        .join(
            texts.select("doc_id", "hashes", "copies", "grams").hint("merge"), "doc_id"
        )
    )
    work_units = _group_work_units(candidates, earlier_hashes, "copies", "grams")
    return work_units.mapInArrow(
        partial(_verify_candidate_pairs, threshold),
        "doc_id bigint, root bigint, n_links bigint",
    )


def _tiled(memberships: DataFrame, tile_size: int) -> DataFrame:
    """Assign each bucket member to a tile and replicate it to that tile's work units.

    A bucket's largest clique occupies the last tiles, which are never compared with themselves or each other.
    """

    def count_tiles(weight: Column) -> Column:
        return F.ceil(F.zeroifnull(weight) / (GRAMS_PER_SLOT * tile_size))

    largest_clique = F.max(
        F.when(F.col("clique").isNotNull(), F.struct("places", "clique"))
    )
    total_weight = F.sum(
        F.least(F.col("size") + GRAMS_PER_SLOT, F.lit(GRAMS_PER_SLOT * tile_size))
    )
    buckets = materialize(
        memberships.groupBy("bucket", "clique")
        .agg(total_weight.alias("places"), F.count("*").alias("n_texts"))
        .groupBy("bucket")
        .agg(
            (F.sum("n_texts") > 1).alias("is_shared"),
            largest_clique.clique.alias("main_clique"),
            count_tiles(largest_clique.places).alias("n_main"),
            count_tiles(F.sum("places") - F.zeroifnull(largest_clique.places)).alias(
                "n_other"
            ),
        )
        .where(F.col("is_shared") & (F.col("n_other") > 0))
        .drop("is_shared")
    )
    in_largest = F.col("clique") == F.col("main_clique")
    n_other = F.col("n_other")
    doc_hash = F.xxhash64("doc_id")
    n_paired_tiles = F.when(in_largest, n_other).otherwise(n_other + F.col("n_main"))
    return (
        skew_aware_join(memberships, buckets, ["bucket"], "doc_id")
        .withColumn(
            "tile",
            F.when(in_largest, n_other + F.pmod(doc_hash, "n_main")).otherwise(
                F.pmod(doc_hash, n_other)
            ),
        )
        .withColumn("other_tile", F.explode(F.sequence(F.lit(0), n_paired_tiles - 1)))
        .withColumns(
            {
                "low_tile": F.least("tile", "other_tile"),
                "high_tile": F.greatest("tile", "other_tile"),
            }
        )
    )


def _group_work_units(members: DataFrame, *extra_cols: Column | str) -> DataFrame:
    nested_df = members.select(
        *WORK_UNIT_KEYS, F.struct("doc_id", "tile", *extra_cols).alias("member")
    )
    return (
        nested_df.repartition(*WORK_UNIT_KEYS)
        .groupBy(*WORK_UNIT_KEYS)
        .agg(F.collect_list("member").alias("members"))
    )


def _candidate_pairs(
    batch: pa.RecordBatch,
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield each work unit's member slice and the index pairs across its two tiles that share no earlier band."""
    members = batch["members"].flatten()
    tiles = members.field("tile").to_numpy()
    earlier_hashes = members.field("earlier")
    band_hashes = earlier_hashes.values.to_numpy()
    offsets = earlier_hashes.offsets.to_numpy()
    same_tile_flags = pc.equal(batch["low_tile"], batch["high_tile"]).to_pylist()
    for unit_slice, is_same_tile in zip(list_slices(batch["members"]), same_tile_flags):
        order = (
            np.arange(unit_slice.stop - unit_slice.start)
            if is_same_tile
            else tiles[unit_slice]
        )
        left, right = np.nonzero(order[:, None] < order)
        for band in (
            band_hashes[offsets[unit_slice.start] : offsets[unit_slice.stop]]
            .reshape(len(order), -1)
            .T
        ):
            if not len(left):
                break
            hashes_differ = band[left] != band[right]
            left = left[hashes_differ]
            right = right[hashes_differ]
        if len(left):
            yield unit_slice, left, right


def _members_with_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        members = batch["members"].flatten()
        has_pair = np.zeros(len(members), bool)
        for unit_slice, left, right in _candidate_pairs(batch):
            has_pair[unit_slice][left] = has_pair[unit_slice][right] = True
        columns = {
            name: batch[name].take(pc.list_parent_indices(batch["members"]))
            for name in WORK_UNIT_KEYS
        }
        columns |= {
            name: members.field(name).cast(pa.int64())
            for name in ("doc_id", "tile", "band")
        }
        yield pa.record_batch(columns).filter(has_pair)


def _verify_candidate_pairs(
    threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        members = batch["members"].flatten()
        doc_ids = members.field("doc_id").to_numpy()
        copies = members.field("copies").to_numpy()
        roots = doc_ids.copy()
        n_links = np.zeros(len(doc_ids), np.int64)
        for unit_slice, left, right in _candidate_pairs(batch):
            gram_sets = members.field("grams")[unit_slice]
            sizes = np.diff(gram_sets.offsets.to_numpy())
            intersections = _intersection_sizes(gram_sets.flatten().to_numpy(), sizes)[
                left, right
            ]
            is_similar = (
                intersections / (sizes[left] + sizes[right] - intersections)
                >= threshold
            )
            left, right = left[is_similar], right[is_similar]
            np.add.at(n_links[unit_slice], left, copies[unit_slice][right])
            np.add.at(n_links[unit_slice], right, copies[unit_slice][left])
            roots[unit_slice] = doc_ids[unit_slice][
                local_roots(left, right, len(sizes))
            ]
        yield pa.record_batch(
            {"doc_id": doc_ids, "root": roots, "n_links": n_links}
        ).filter(n_links > 0)


def _intersection_sizes(all_grams: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Count the n-grams shared by each pair of different sets, using blockwise products of their incidence matrix."""
    gram_ids, _ = pd.factorize(all_grams)
    is_shared = np.bincount(gram_ids) > 1
    set_ids = np.repeat(np.arange(len(sizes)), sizes)[is_shared[gram_ids]]
    columns = np.cumsum(is_shared)[gram_ids[is_shared[gram_ids]]]
    block_ids, columns = np.divmod(columns, GRAMS_PER_STEP)
    intersections = np.zeros((len(sizes), len(sizes)), np.int32)
    for block_id in range(block_ids.max(initial=-1) + 1):
        in_block = block_ids == block_id
        block_set_ids, rows = np.unique(set_ids[in_block], return_inverse=True)
        incidence = np.zeros((len(block_set_ids), GRAMS_PER_STEP), np.float32)
        incidence[rows, columns[in_block]] = 1
        intersections[np.ix_(block_set_ids, block_set_ids)] += (
            incidence @ incidence.T
        ).astype(np.int32)
    return intersections
