"""Approximate nearest neighbour search using greedy beam search on a neighbour graph.

All queries are processed together. Each iteration joins the unvisited nodes of every beam with the graph,
scores their neighbours and keeps the top candidates as the new beam, until no beam has an unvisited node.
The graph is bucketed by node, so only the query side is shuffled.
"""

import logging
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swellmark.llm.batches import list_slices
from swellmark.llm.columns import let_bind
from swellmark.llm.neighbour_graph import (
    COSINE_SENTINEL,
    NeighbourGraph,
    code_matrix,
    pairwise_cosine,
    encode_unit_vector,
    select_valid_vectors,
)
from swellmark.operators.ordered import top_n_per_group
from swellmark.workspace import materialize, prompt_shuffle_cleanup

# Queries visiting a node are collected in blocks, so that hub nodes do not produce oversized rows.
QUERIES_PER_BLOCK = 4096
# Oversampling factor: this many times k nodes of the final beam are rescored on the original vectors.
RESCORED_PER_RESULT = 8
SCORED_SCHEMA = "query_id bigint, node bigint, score double"


def search_graph(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int = 5,
    beam_width: int = 256,
    target_recall: float = 0.93,
    audit_queries: int = 200,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each ``vec_id, embedding`` query row.

    Returns ``query_id, rank, vec_id, score``, where ``score`` is the double-precision cosine similarity of
    the original vectors. Ties go to the smaller id. Results exclude the query's own id and include all
    candidates if there are fewer than ``k``. Queries dropped by ``select_valid_vectors`` return no rows.

    Recall is measured against a brute-force search for up to ``audit_queries`` queries, sampled by hash.
    While it is below ``target_recall``, the beam width is doubled and all searches continue.
    """
    if not 1 <= k <= min(graph.max_k, beam_width - 1):
        raise ValueError(
            f"k must be at least 1, at most the graph's {graph.max_k}, and below the beam width."
        )
    with prompt_shuffle_cleanup(queries.sparkSession):
        code = encode_unit_vector(F.col("embedding"), graph.dimension)
        queries = materialize(
            select_valid_vectors(queries)
            .coalesce(graph.n_tasks)
            .withColumn("code", code)
        )
        query_codes = queries.select(F.col("vec_id").alias("query_id"), "code")
        n_blocks = 1 + query_codes.count() // QUERIES_PER_BLOCK
        ground_truth = materialize(
            _brute_force_search(
                graph,
                query_codes.orderBy(F.xxhash64("query_id")).limit(audit_queries),
                k,
            )
        )
        candidates = query_codes.join(
            graph.nodes.groupBy("code").agg(F.min("node").alias("node")), "code"
        ).select("query_id", "node", F.lit(1.0).alias("score"))
        while True:
            beams = _beam_search(graph, query_codes, candidates, beam_width, n_blocks)
            candidates = beams.select("query_id", "node", "score")
            recall = _compute_recall(candidates, ground_truth, k)
            logging.getLogger(__name__).info(
                "Recall %.3f with a beam of %d.", recall, beam_width
            )
            if recall >= target_recall or beam_width >= graph.n_nodes:
                break
            beam_width *= 2
    return _rescore(
        graph, queries, beams.filter(F.col("rank") <= RESCORED_PER_RESULT * k), k
    )


def exact_cosine(a: Column, b: Column) -> Column:
    """Compute the cosine similarity of two non-zero vectors of any magnitude, zero-padding the shorter one."""

    def rescale(vector: Column) -> Column:
        exponent = F.floor(F.log2(F.array_max(F.transform(vector, lambda x: F.abs(x)))))
        return let_bind(
            F.pow(2.0, F.least(exponent, F.lit(1023))),
            lambda scale: F.transform(vector, lambda x: x / scale),
        )

    def dot(u: Column, v: Column) -> Column:
        return F.aggregate(
            F.zip_with(u, v, lambda x, y: F.coalesce(x * y, F.lit(0.0))),
            F.lit(0.0),
            lambda acc, x: acc + x,
        )

    return let_bind(
        rescale(a),
        lambda u: let_bind(
            rescale(b), lambda v: dot(u, v) / (F.sqrt(dot(u, u)) * F.sqrt(dot(v, v)))
        ),
    )


def _beam_search(
    graph: NeighbourGraph,
    query_codes: DataFrame,
    seeds: DataFrame,
    width: int,
    n_blocks: int,
) -> DataFrame:
    """Run beam search from ``seeds`` and one random entry group per query until all beams converge."""
    entry_group = F.pmod(F.xxhash64("query_id", F.lit(width)), F.lit(graph.n_entries))
    entry_points = query_codes.withColumns(
        {"node": entry_group, "floor": F.lit(COSINE_SENTINEL)}
    )
    candidates = seeds.union(
        _expand_frontier(entry_points, graph.entries, n_blocks, graph.n_tasks)
    ).withColumn("visited", F.lit(False))
    while True:
        beams = materialize(
            _select_beams(candidates, query_codes, width).coalesce(graph.n_tasks)
        )
        frontier = beams.filter("not visited")
        if frontier.count() == 0:
            return beams
        neighbours = _expand_frontier(
            frontier, graph.adjacency, n_blocks, graph.n_tasks
        ).withColumn("visited", F.lit(False))
        candidates = neighbours.union(
            beams.select("query_id", "node", "score", F.lit(True))
        )


def _select_beams(
    candidates: DataFrame, query_codes: DataFrame, width: int
) -> DataFrame:
    """Select each query's top nodes. Unvisited ones include the query code and ``floor``, the pruning threshold."""
    query_window = Window.partitionBy("query_id")
    min_score = F.when(
        F.count("*").over(query_window) >= width, F.min("score").over(query_window)
    ).otherwise(COSINE_SENTINEL)
    return (
        candidates.withColumn(
            "rank", F.dense_rank().over(query_window.orderBy(F.desc("score"), "node"))
        )
        .filter(F.col("rank") <= width)
        .groupBy("query_id", "rank", "node", "score")
        .agg(F.bool_or("visited").alias("visited"))
        .withColumn("floor", min_score)
        .join(query_codes.hint("shuffle_hash"), "query_id")
        .withColumn("code", F.when(~F.col("visited"), F.col("code")))
    )


def _expand_frontier(
    frontier: DataFrame, neighbourhoods: DataFrame, n_blocks: int, n_tasks: int
) -> DataFrame:
    return (
        frontier.groupBy("node", F.pmod(F.xxhash64("query_id"), F.lit(n_blocks)))
        .agg(F.collect_list(F.struct("query_id", "floor", "code")).alias("visitors"))
        .coalesce(n_tasks)
        .hint("shuffle_hash")
        .join(neighbourhoods, "node")
        .select("visitors", "members", "codes")
        .coalesce(n_tasks)
        .mapInArrow(_score_members, SCORED_SCHEMA)
    )


def _score_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        queries = batch["visitors"].flatten()
        nodes = batch["members"].flatten().to_numpy()
        query_ids = queries.field("query_id").to_numpy()
        min_scores = queries.field("floor").to_numpy()
        query_vectors = code_matrix(queries.field("code"))
        node_vectors = code_matrix(batch["codes"].flatten())
        matches = []
        for query_slice, node_slice in zip(
            list_slices(batch["visitors"]), list_slices(batch["members"])
        ):
            scores = pairwise_cosine(
                query_vectors[query_slice], node_vectors[node_slice]
            )
            rows, columns = np.nonzero(scores >= min_scores[query_slice, None])
            matches.append(
                (
                    query_ids[query_slice][rows],
                    nodes[node_slice][columns],
                    scores[rows, columns],
                )
            )
        yield pa.record_batch(
            [np.concatenate(column) for column in zip(*matches)],
            ["query_id", "node", "score"],
        )


def _brute_force_search(graph: NeighbourGraph, sample: DataFrame, k: int) -> DataFrame:
    score_batches = partial(_top_k_per_batch, sample.toArrow().to_pydict(), k + 1)
    return _top_k_excluding_self(
        graph.nodes.select("node", "code").mapInArrow(score_batches, SCORED_SCHEMA), k
    ).coalesce(graph.n_tasks)


def _top_k_per_batch(
    sample: dict[str, list], n: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if sample["code"]:
            scores = pairwise_cosine(
                code_matrix(pa.array(sample["code"])), code_matrix(batch["code"])
            )
            top_idx = np.argpartition(-scores, min(n, len(batch)) - 1, axis=1)[:, :n]
            query_ids = np.repeat(sample["query_id"], top_idx.shape[1])
            columns = [
                query_ids,
                batch["node"].take(top_idx.ravel()),
                np.take_along_axis(scores, top_idx, axis=1).ravel(),
            ]
            yield pa.record_batch(columns, ["query_id", "node", "score"])


def _top_k_excluding_self(candidates: DataFrame, k: int) -> DataFrame:
    return top_n_per_group(
        candidates.filter("node != query_id"),
        ["query_id"],
        [F.desc("score"), "node"],
        k,
    )


def _compute_recall(candidates: DataFrame, ground_truth: DataFrame, k: int) -> float:
    """Compute recall@k on the sampled queries. A hit must score at least as high as the farthest true neighbour."""
    thresholds = ground_truth.groupBy("query_id").agg(F.min("score").alias("bar"))
    hits = _top_k_excluding_self(
        candidates.join(F.broadcast(thresholds), "query_id").filter("score >= bar"), k
    )
    n_true = ground_truth.count()
    return hits.count() / n_true if n_true else 1.0


def _rescore(
    graph: NeighbourGraph, queries: DataFrame, beams: DataFrame, k: int
) -> DataFrame:
    rescored = (
        beams.select("query_id", "node")
        .join(graph.nodes.select("node", "ids", "embedding"), "node")
        .join(
            queries.select(
                F.col("vec_id").alias("query_id"), F.col("embedding").alias("query")
            ),
            "query_id",
        )
        .withColumn("score", exact_cosine(F.col("query"), F.col("embedding")))
        .select("query_id", "score", F.explode("ids").alias("node"))
    )
    return _top_k_excluding_self(rescored, k).selectExpr(
        "query_id", "place as rank", "node as vec_id", "score"
    )
