"""Jaccard similarity self-join on word n-grams, using MinHash LSH.

1. Compute a MinHash signature for every text in one pass. Texts with identical n-gram sets are
   deduplicated, so exact duplicates are counted rather than compared.
2. Shuffle the band hashes without the texts. Each text skips its few largest buckets, which the banding
   accounts for, so common boilerplate does not generate candidate pairs.
3. In a large cluster of near-duplicates, the texts close to the consensus n-gram set form a clique by the
   triangle inequality. These are also counted rather than compared.
4. Verify all other pairs that share a bucket against their full n-gram sets, tile by tile. Exact link
   counts make this quadratic in a cluster of loosely similar texts, but the work is spread across tasks.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swellmark.llm.batches import map_texts
from swellmark.llm.bucket_links import verify_buckets
from swellmark.llm.minhash import GRAM_SET, SIGNATURE, Banding, gram_sets, signatures
from swellmark.operators.components import component_roots
from swellmark.operators.ordered import top_n_per_group
from swellmark.operators.partitioning import broadcast_if_small, skew_aware_join
from swellmark.workspace import materialize, prompt_shuffle_cleanup

# Number of texts sampled to build a cluster's consensus. A poor consensus affects run time, not results.
CONSENSUS_SAMPLE_SIZE = 31


def similarity_classes(
    docs: DataFrame,
    n: int = 5,
    threshold: float = 0.8,
    recall: float = 0.999999,
    max_hashes: int = 360,
    spare_bands: int = 6,
    tile_size: int = 1024,
) -> DataFrame:
    """Cluster near-duplicates and return one ``doc_id, class_id, n_links`` row per document.

    Two documents are linked if their sets of lower-cased word ``n``-grams have a Jaccard similarity of
    at least ``threshold``. A pair exactly at the threshold is found with probability ``recall``, and
    more similar pairs with higher probability. ``n_links`` is the number of linked documents, including
    exact duplicates, and ``class_id`` is the smallest id in the connected component.

    A text with fewer than ``n`` words is a single n-gram. Texts that are null or have no words are never
    linked. Rows with a null id are dropped. Rows with the same id are treated as one document; if their
    texts differ, the one with the smallest digest is used.
    """
    banding = Banding.for_recall(threshold, recall, max_hashes, spare_bands)
    docs = docs.select(F.col("doc_id").cast("long"), "text").filter(
        F.col("doc_id").isNotNull()
    )
    with prompt_shuffle_cleanup(docs.sparkSession):
        rows = map_texts(docs, "signature", partial(signatures, n, banding), SIGNATURE)
        doc_signatures = materialize(
            rows.groupBy("doc_id")
            .agg(F.min("signature").alias("s"))
            .select("doc_id", "s.*")
        )
        unique_texts = materialize(
            doc_signatures.filter(F.col("size") > 0)
            .groupBy("digest", "size", "bands")
            .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
        )
        candidates = _with_gram_sets(_select_candidates(unique_texts, banding), docs, n)
        cliques = _find_cliques(candidates, threshold, tile_size)
        with_cliques = candidates.join(
            broadcast_if_small(cliques.select("doc_id", "clique")), "doc_id", "left"
        )
        verified = materialize(
            verify_buckets(with_cliques, threshold, tile_size).union(
                cliques.drop("clique")
            )
        )
        roots = component_roots(
            verified.select(F.col("doc_id").alias("a"), F.col("root").alias("b"))
        )
        linked = materialize(
            unique_texts.join(
                verified.groupBy("doc_id").agg(F.sum("n_links").alias("n_near")),
                "doc_id",
                "left",
            )
            .join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select(
                "digest",
                F.coalesce("root", "doc_id").alias("class_id"),
                (F.col("copies") - 1 + F.zeroifnull("n_near")).alias("n_links"),
            )
            .filter(F.col("n_links") > 0)
        )
    members = skew_aware_join(
        doc_signatures.select("doc_id", "digest"), linked, ["digest"], "doc_id"
    )
    return doc_signatures.join(members, "doc_id", "left").select(
        "doc_id",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        F.zeroifnull("n_links").alias("n_links"),
    )


def deduplicate_by_class(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """Keep one unmodified row for the smallest id in each class, plus all rows with a null id."""
    row_counts = docs.groupBy("doc_id").count()
    ids_to_deduplicate = materialize(
        classes.join(row_counts, "doc_id")
        .select(
            "doc_id", (F.col("doc_id") == F.col("class_id")).alias("stays"), "count"
        )
        .filter("not stays or count > 1")
        .drop("count")
    )
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    unaffected_rows = rows.join(
        broadcast_if_small(ids_to_deduplicate.select("doc_id")), "doc_id", "left_anti"
    )
    duplicate_ids = ids_to_deduplicate.filter("stays").select("doc_id")
    duplicate_rows = rows.join(broadcast_if_small(duplicate_ids), "doc_id", "left_semi")
    deduplicated_rows = duplicate_rows.groupBy("doc_id").agg(
        F.min_by("row", F.to_json("row")).alias("row")
    )
    return unaffected_rows.union(deduplicated_rows).select("row.*")


def _select_candidates(texts: DataFrame, banding: Banding) -> DataFrame:
    """Select texts in more than ``banding.spare`` shared buckets, nulling out skipped and unshared ``bands``."""
    doc_buckets = texts.select("doc_id", F.explode("bands").alias("bucket"))
    shared_buckets = materialize(
        doc_buckets.groupBy("bucket").count().filter(F.col("count") > 1)
    )
    buckets_by_size_desc = F.sort_array(
        F.collect_list(F.struct("count", "bucket")), asc=False
    ).bucket
    return materialize(
        skew_aware_join(doc_buckets, shared_buckets, ["bucket"], "doc_id")
        .groupBy("doc_id")
        .agg(
            F.slice(buckets_by_size_desc, banding.spare + 1, banding.bands).alias(
                "kept"
            )
        )
        .filter(F.size("kept") > 0)
        .join(texts, "doc_id")
        .withColumn(
            "bands",
            F.transform(
                "bands", lambda bucket: F.when(F.array_contains("kept", bucket), bucket)
            ),
        )
        .drop("kept")
    )


def _with_gram_sets(candidates: DataFrame, docs: DataFrame, n: int) -> DataFrame:
    candidate_docs = docs.join(
        broadcast_if_small(candidates.select("doc_id")), "doc_id", "left_semi"
    )
    texts = candidate_docs.repartition("doc_id").distinct().join(candidates, "doc_id")
    with_sets = map_texts(texts, "set", partial(gram_sets, n), GRAM_SET).filter(
        "set.digest = digest"
    )
    return materialize(
        with_sets.select(*candidates.columns, "set.grams").dropDuplicates(["doc_id"])
    )


def _find_cliques(candidates: DataFrame, threshold: float, tile_size: int) -> DataFrame:
    """Return ``doc_id, root, n_links, clique`` for texts within half the distance limit of their cluster consensus."""
    doc_buckets = candidates.select(
        "doc_id", F.explode(F.array_compact("bands")).alias("bucket")
    )
    hot_buckets = materialize(
        doc_buckets.groupBy("bucket").count().filter(F.col("count") > tile_size)
    )
    if hot_buckets.isEmpty():
        return candidates.selectExpr(
            "doc_id", "doc_id as root", "copies as n_links", "doc_id as clique"
        ).limit(0)
    # A cluster is a connected component of hot buckets, linked by the texts they share.
    memberships = materialize(
        skew_aware_join(doc_buckets, hot_buckets, ["bucket"], "doc_id")
        .groupBy("doc_id")
        .agg(F.min("bucket").alias("node"), F.collect_list("bucket").alias("buckets"))
    )
    clusters = component_roots(
        memberships.select(F.col("node").alias("a"), F.explode("buckets").alias("b"))
    )
    members = (
        memberships.join(broadcast_if_small(clusters), "node", "left")
        .select("doc_id", F.coalesce("root", "node").alias("clique"))
        .join(candidates, "doc_id")
    )
    n_shared = F.size(F.array_intersect("grams", "consensus"))
    clique_members = materialize(
        skew_aware_join(
            members, materialize(_consensus_gram_sets(members)), ["clique"], "doc_id"
        )
        .filter(
            n_shared / (F.col("size") + F.size("consensus") - n_shared)
            > (1 + threshold) / 2 + 1e-12
        )
        .select("doc_id", "clique", "copies")
    )
    totals = clique_members.groupBy("clique").agg(
        F.min("doc_id").alias("root"), F.sum("copies").alias("total")
    )
    with_totals = skew_aware_join(
        clique_members, materialize(totals), ["clique"], "doc_id"
    )
    return with_totals.select(
        "doc_id", "root", (F.col("total") - F.col("copies")).alias("n_links"), "clique"
    )


def _consensus_gram_sets(members: DataFrame) -> DataFrame:
    return (
        top_n_per_group(
            members.select("clique", "doc_id", "grams"),
            ["clique"],
            [F.xxhash64("doc_id")],
            CONSENSUS_SAMPLE_SIZE,
        )
        .select("clique", F.explode("grams").alias("gram"))
        .groupBy("clique", "gram")
        .count()
        .filter(2 * F.col("count") > CONSENSUS_SAMPLE_SIZE)
        .groupBy("clique")
        .agg(F.collect_list("gram").alias("consensus"))
    )
