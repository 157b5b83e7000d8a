"""Approximate k-nearest-neighbour graph on cosine similarity, built by NN-descent (Dong, Charikar and Li, 2011).

NN-descent assumes that a neighbour of a neighbour is likely to be a neighbour. Starting from random groups,
each iteration joins every node's neighbours and reverse neighbours to their vectors, compares them pairwise,
and keeps each node's top links. A neighbourhood has at most twice ``degree`` members, even for a hub, so each
iteration is linear in the number of vectors. No task or broadcast ever holds the full dataset.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swellmark.llm.batches import limit_arrow_batch_size, run_starts
from swellmark.operators.ordered import top_n_per_group
from swellmark.operators.partitioning import core_count
from swellmark.workspace import (
    materialize,
    materialize_bucketed,
    prompt_shuffle_cleanup,
    scratch_tables,
)

RANDOM_GROUP_SIZE = 32
PROPOSALS_PER_MEMBER = 2
NEIGHBOURHOODS_PER_STEP = 64
TASK_BYTES = 32 * 2**20
COSINE_SENTINEL = -2.0


@dataclass(frozen=True)
class NeighbourGraph:
    """Nearest-neighbour index used by ``search_graph``.

    ``nodes`` has one row per distinct vector, with the smallest ``ids`` among its duplicates. ``adjacency`` has
    each node's neighbourhood ``members`` and their half-precision ``codes``, so a search step needs one lookup.
    ``entries`` has the same schema and holds the ``n_entries`` random groups used as search entry points.
    ``n_tasks`` scales with the graph size and sets the parallelism of the many short build and search stages.
    """

    nodes: DataFrame
    adjacency: DataFrame
    entries: DataFrame
    n_nodes: int
    n_entries: int
    n_tasks: int
    dimension: int
    max_k: int


def select_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return ``vec_id`` and a double-precision ``embedding`` for rows with a non-null id and a valid vector.

    Drops vectors that are null, empty or all zeros, or that contain a null, NaN or infinity. For duplicate
    ids, the smallest vector is kept.
    """
    is_finite = F.forall("embedding", lambda component: F.abs(component) < float("inf"))
    return (
        vectors.select(
            F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
        )
        .filter(
            F.col("vec_id").isNotNull()
            & is_finite
            & F.exists("embedding", lambda component: component != 0)
        )
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )


def build_graph(
    vectors: DataFrame, degree: int = 24, settled_share: float = 0.3, max_k: int = 32
) -> NeighbourGraph:
    """Index the output of ``select_valid_vectors`` for searches of up to ``max_k`` neighbours.

    Stops once an iteration replaces at most ``settled_share`` of the links, since it is cheaper to make up
    for the rest at search time. Identical vectors share a node, shorter vectors are zero-padded to the
    longest, and other columns are ignored.
    """
    limit_arrow_batch_size(vectors.sparkSession)
    with prompt_shuffle_cleanup(vectors.sparkSession):
        n_rows, dimension = vectors.select(
            F.count("*"), F.greatest(F.max(F.size("embedding")), F.lit(1))
        ).first()
        n_tasks = core_count(vectors) * (
            1 + n_rows * 2 * degree * 2 * dimension // TASK_BYTES // core_count(vectors)
        )
        nodes = materialize(
            top_n_per_group(
                select_valid_vectors(vectors), ["embedding"], ["vec_id"], max_k + 1
            )
            .groupBy("embedding")
            .agg(F.min("vec_id").alias("node"), F.collect_list("vec_id").alias("ids"))
            .coalesce(n_tasks)
            .withColumn("code", encode_unit_vector(F.col("embedding"), dimension))
        )
        n_nodes = nodes.count()
        n_groups = max(1, n_nodes // RANDOM_GROUP_SIZE)
        members = nodes.select(
            F.col("node").alias("member"), "code", F.lit(COSINE_SENTINEL).alias("floor")
        )
        group_ids = [
            F.pmod(F.xxhash64("member", F.lit(n)), F.lit(n_groups)) + n * n_groups
            for n in range(2)
        ]
        entries = materialize(
            _collect_members(
                members.withColumn("node", F.explode(F.array(*group_ids))), n_tasks
            )
        )
        with scratch_tables():
            links = _run_nn_descent(nodes, entries, degree, settled_share, n_tasks)
            adjacency = _build_neighbourhoods(links, nodes, degree, n_tasks).drop(
                "floors"
            )
            adjacency = materialize_bucketed(adjacency, ["node"], n_tasks, lasting=True)
    return NeighbourGraph(
        nodes,
        adjacency,
        entries.drop("floors"),
        n_nodes,
        2 * n_groups,
        n_tasks,
        dimension,
        max_k,
    )


def encode_unit_vector(embedding: Column, dimension: int) -> Column:
    """L2-normalize a vector and encode it as the bytes of ``dimension`` float16 values."""

    @F.arrow_udf("binary")
    def encode(vectors: pa.Array) -> pa.Array:
        padded = np.zeros((len(vectors), dimension))
        padded[
            np.arange(dimension) < pc.list_value_length(vectors).to_numpy()[:, None]
        ] = vectors.flatten()
        padded /= np.maximum(
            np.abs(padded).max(axis=1, keepdims=True),
            np.finfo(float).smallest_subnormal,
        )
        padded /= np.maximum(np.linalg.norm(padded, axis=1, keepdims=True), 1)
        return pa.array(
            [row.tobytes() for row in padded.astype(np.float16)], pa.binary()
        )

    return encode(F.slice(embedding, 1, dimension))


def code_matrix(codes: pa.Array) -> np.ndarray:
    """Decode codes into matrix rows. float64 holds their products exactly, so a pair's score is deterministic."""
    joined = pc.binary_join(
        pa.ListArray.from_arrays([0, len(codes)], codes.cast(pa.binary())), b""
    )[0]
    return (
        np.frombuffer(joined.as_buffer(), np.float16)
        .reshape(len(codes), -1)
        .astype(np.float64)
    )


def pairwise_cosine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the cosine similarity of each row of ``left`` with each row of ``right``. Supports batched matrices."""
    squared_norm_products = (
        np.vecdot(left, left)[..., :, None] * np.vecdot(right, right)[..., None, :]
    )
    return left @ right.mT / np.sqrt(np.maximum(squared_norm_products, 1e-30))


def _run_nn_descent(
    nodes: DataFrame, groups: DataFrame, degree: int, settled_share: float, n_tasks: int
) -> DataFrame:
    links = _top_k_links(_propose_links(groups, degree), degree, n_tasks)
    while (
        links.select(F.avg(F.col("is_new").cast("int"))).first()[0] or 0
    ) > settled_share:
        candidates = _propose_links(
            _build_neighbourhoods(links, nodes, degree, n_tasks), PROPOSALS_PER_MEMBER
        )
        links = _top_k_links(
            candidates.union(links.withColumn("is_new", F.lit(False))), degree, n_tasks
        )
    return links


def _collect_members(members: DataFrame, n_tasks: int) -> DataFrame:
    member_structs = F.collect_list(F.struct("member", "floor", "code"))
    grouped = (
        members.groupBy("node").agg(member_structs.alias("listed")).coalesce(n_tasks)
    )
    return grouped.selectExpr(
        "node",
        "listed.member as members",
        "listed.floor as floors",
        "listed.code as codes",
    )


def _build_neighbourhoods(
    links: DataFrame, nodes: DataFrame, degree: int, n_tasks: int
) -> DataFrame:
    """Collect each node's neighbours and top reverse neighbours, with the scores (``floors``) new links must exceed."""
    min_score = F.when(F.count("*") >= degree, F.min("score")).otherwise(
        COSINE_SENTINEL
    )
    members = (
        links.groupBy("node")
        .agg(min_score.alias("floor"))
        .join(nodes.select("node", "code"), "node")
    )
    bidirectional_links = links.selectExpr(
        "stack(2, node, other, 2D, other, node, score) as (node, member, priority)"
    )
    joined = bidirectional_links.join(
        members.withColumnRenamed("node", "member").hint("shuffle_hash"), "member"
    )
    top_members = top_n_per_group(
        joined.coalesce(n_tasks), ["node"], [F.desc("priority"), "member"], 2 * degree
    )
    return _collect_members(
        top_members.select("node", "member", "floor", "code").distinct(), n_tasks
    )


def _propose_links(neighbourhoods: DataFrame, per_member: int) -> DataFrame:
    candidates = neighbourhoods.mapInArrow(
        partial(_local_join, per_member), "node bigint, other bigint, score double"
    )
    return candidates.withColumn("is_new", F.lit(True))


def _top_k_links(links: DataFrame, degree: int, n_tasks: int) -> DataFrame:
    by_score_desc = Window.partitionBy("node").orderBy(F.desc("score"), "other")
    return materialize(
        links.withColumn("rank", F.dense_rank().over(by_score_desc))
        .filter(F.col("rank") <= degree)
        .groupBy("node", "other", "score")
        .agg(F.bool_and("is_new").alias("is_new"))
        .coalesce(n_tasks)
    )


def _local_join(
    per_member: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Run the NN-descent local join: yield candidate links from each member to its nearest in the neighbourhood."""
    step = NEIGHBOURHOODS_PER_STEP
    for chunk in (
        batch[start : start + step]
        for batch in batches
        for start in range(0, len(batch), step)
    ):
        sizes = pc.list_value_length(chunk["members"]).to_numpy()
        valid_mask = np.arange(sizes.max()) < sizes[:, None]
        indices = run_starts(sizes)[:, None] + np.arange(sizes.max()) * valid_mask
        ids, min_scores = (
            chunk[name].flatten().to_numpy()[indices] for name in ("members", "floors")
        )
        vectors = code_matrix(chunk["codes"].flatten())[indices]
        scores = pairwise_cosine(vectors, vectors)
        scores[(ids[:, :, None] == ids[:, None, :]) | ~valid_mask[:, None, :]] = -np.inf
        candidates = []
        for _ in range(per_member):
            nearest = scores.argmax(axis=2, keepdims=True)
            score = np.take_along_axis(scores, nearest, axis=2)[..., 0]
            np.put_along_axis(scores, nearest, -np.inf, axis=2)
            improved = valid_mask & (score > min_scores)
            candidates.append(
                (
                    ids[improved],
                    np.take_along_axis(ids, nearest[..., 0], axis=1)[improved],
                    score[improved],
                )
            )
        yield pa.record_batch(
            [np.concatenate(column) for column in zip(*candidates)],
            ["node", "other", "score"],
        )
