"""Exact similarity join on field sets using prefix filtering (Chaudhuri, Ganti and Kaushik, 2006).

Files with identical field sets are first deduplicated into one layout. With each set sorted by ascending
field frequency, two sets can meet the threshold only if their prefixes overlap, so layouts are bucketed by
prefix field. Large buckets are split by set size into tiles, which separate tasks compare using matrix
multiplication. A layout is replicated only to tiles whose set sizes allow it to meet the threshold, and
pairs below the threshold are never emitted as rows.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swellmark.operators.layouts import collect_field_lists, hash_field_list
from swellmark.workspace import materialize

TILE_SIZE = 2000
PAIR_SCHEMA = "layout_a string, layout_b string, n_shared int, jaccard double, n_files_a bigint, n_files_b bigint"


def find_similar_pairs(
    catalog: DataFrame, threshold: float = 0.9, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return all pairs of distinct layouts whose Jaccard similarity is at least ``threshold``."""
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must lie in (0, 1].")

    def compare_tiles(pdf: pd.DataFrame) -> pd.DataFrame:
        return _compute_block_similarity(pdf, threshold)

    size = F.size("fields")
    prefix = F.slice(
        "fields", 1, (size - F.ceil(size * threshold - 1e-9) + 1).cast("int")
    )
    layouts = materialize(_sort_fields_by_frequency(_aggregate_layouts(catalog)))
    prefix_index = layouts.select(
        "layout", size.alias("size"), F.posexplode(prefix).alias("depth", "bucket")
    )
    return (
        prefix_index.join(
            _size_ranges(prefix_index, threshold, tile_size), ["bucket", "size"]
        )
        .join(layouts.hint("merge"), "layout")
        .withColumn(
            "tile",
            F.floor(
                (F.col("start") + F.pmod(F.xxhash64("layout"), "count")) / tile_size
            ),
        )
        .withColumn("other_tile", F.explode(F.sequence("first_tile", "last_tile")))
        .withColumns(
            {
                "low_tile": F.least("tile", "other_tile"),
                "high_tile": F.greatest("tile", "other_tile"),
            }
        )
        .repartition("bucket", "low_tile", "high_tile")
        .groupBy("bucket", "low_tile", "high_tile")
        .applyInPandas(compare_tiles, PAIR_SCHEMA)
    )


def _size_ranges(
    prefix_index: DataFrame, threshold: float, tile_size: int
) -> DataFrame:
    """Compute the ``start`` offset (ordered by size) and the candidate tile range for each bucket and set size."""
    # A bound on the size ratio becomes a fixed window range on a log scale, measured here in thousandths.
    max_log_distance = math.ceil(-1000 * math.log(threshold)) + 1
    candidate_window = (
        Window.partitionBy("bucket")
        .orderBy(F.floor(1000 * F.log("size")))
        .rangeBetween(-max_log_distance, max_log_distance)
    )
    return (
        prefix_index.groupBy("bucket", "size")
        .count()
        .withColumn(
            "end", F.sum("count").over(Window.partitionBy("bucket").orderBy("size"))
        )
        .withColumn("start", F.col("end") - F.col("count"))
        .withColumns(
            {
                "first": F.min("start").over(candidate_window),
                "last": F.max("end").over(candidate_window) - 1,
            }
        )
        .where(F.col("last") > F.col("first"))
        .withColumns(
            {
                f"{bound}_tile": F.floor(F.col(bound) / tile_size)
                for bound in ("first", "last")
            }
        )
        .drop("end", "first", "last")
    )


def _aggregate_layouts(catalog: DataFrame) -> DataFrame:
    """Return one row per layout and field, with the file count. A layout's ID is its minimum file path."""
    layouts = (
        collect_field_lists(catalog)
        .groupBy(hash_field_list(F.sort_array("fields")))
        .agg(
            F.min("file_path").alias("layout"),
            F.count("*").alias("n_files"),
            F.first("fields").alias("fields"),
        )
    )
    return materialize(
        layouts.select("layout", "n_files", F.explode("fields").alias("field_name"))
    )


def _sort_fields_by_frequency(layout_fields: DataFrame) -> DataFrame:
    sorted_fields = F.sort_array(
        F.collect_list(F.struct("count", "field_name"))
    ).field_name
    return (
        layout_fields.join(layout_fields.groupBy("field_name").count(), "field_name")
        .groupBy("layout", "n_files")
        .agg(sorted_fields.alias("fields"))
    )


def _compute_block_similarity(pdf: pd.DataFrame, threshold: float) -> pd.DataFrame:
    pdf = pdf.sort_values("layout")
    sizes = pdf["fields"].map(len).to_numpy()
    row_indices = np.repeat(np.arange(len(pdf)), sizes)
    field_positions = np.arange(sizes.sum()) - (sizes.cumsum() - sizes)[row_indices]
    codes, _ = pd.factorize(np.concatenate(pdf["fields"].to_numpy()))

    def count_overlaps(mask: np.ndarray) -> np.ndarray:
        # Skip fields that occur in only one layout: they add no overlap and would only widen the matrix.
        mask = mask & (np.bincount(codes)[codes] > 1)
        unique_codes, col_indices = np.unique(codes[mask], return_inverse=True)
        incidence = np.zeros((len(pdf), len(unique_codes)), np.float32)
        incidence[row_indices[mask], col_indices] = 1
        return (incidence @ incidence.T).astype(np.int32)

    n_shared = count_overlaps(np.full(len(codes), True))
    jaccard = n_shared / (sizes[:, None] + sizes - n_shared)
    # To avoid duplicates, emit a pair only from the bucket of its rarest shared field and from its own tile pair.
    is_first_shared_bucket = (
        count_overlaps(field_positions < pdf["depth"].to_numpy()[row_indices]) == 0
    )
    in_tile_pair = pdf["tile"].to_numpy()[:, None] == pdf["other_tile"].to_numpy()
    a, b = np.nonzero(
        np.triu((jaccard >= threshold) & is_first_shared_bucket & in_tile_pair, 1)
    )
    layouts = pdf["layout"].to_numpy()
    n_files = pdf["n_files"].to_numpy()
    return pd.DataFrame(
        {
            "layout_a": layouts[a],
            "layout_b": layouts[b],
            "n_shared": n_shared[a, b],
            "jaccard": jaccard[a, b],
            "n_files_a": n_files[a],
            "n_files_b": n_files[b],
        }
    )
