"""Mix data sources to target weights using Sainte-Laguë apportionment of fixed-size token blocks.

The token budget is split into equal blocks, which are allocated to sources by highest quotient and then
to each source's shards in the same way. Each shard concatenates its documents in a seeded order and reads
its quota of consecutive blocks from a seeded start block, wrapping around if needed. As a result, at most
two documents per shard are split, and a large source is spread over as many shards as it needs.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swellmark.llm.columns import NON_SPACE, SPACE, text_or_empty, split_words
from swellmark.operators.partitioning import skew_aware_join
from swellmark.workspace import materialize


def with_sizes(docs: DataFrame) -> DataFrame:
    """Add each row's ``size`` in words (0 for a null text) and a ``fingerprint`` of its id and text."""
    size = F.size(split_words(text_or_empty())).cast("long")
    return docs.withColumns({"size": size, "fingerprint": F.xxhash64("doc_id", "text")})


def plan_mix(
    sized_docs: DataFrame,
    weights: Sequence[float] | Mapping[str | None, float],
    budget_share: float = 1.0,
    max_epochs: int = 2,
    block_size: int = 16,
    shard_docs: int = 4096,
    seed: int = 0,
) -> DataFrame:
    """Compute how much of each row to sample, given its ``source``, ``size`` and ``fingerprint``.

    ``weights`` is either a mapping from source to weight (0 if missing) or a sequence cycled over the
    sources in code point order; null is a separate source and sorts last. The budget, ``budget_share``
    times the total size, is divided by weight. Each target is capped at ``max_epochs`` times its source's
    size, and the excess is redistributed to the other sources.

    Adds ``source_size``, the source's ``target``, the sampled ``excerpts`` (``first`` token and ``length``)
    and their total length, ``taken``. Each source's total is within about one block of its target. Null and
    negative sizes count as 0, duplicate rows are counted separately, and ties go to the earlier source or
    shard. The result depends on the seed but not on the input partitioning.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        min(weight_values, default=-1) < 0
        or budget_share < 0
        or min(max_epochs, block_size, shard_docs) < 1
    ):
        raise ValueError(
            "Weights and budget must not be negative; epochs, blocks and shards must be at least 1."
        )
    rows = sized_docs.select(
        F.struct("*").alias("row"),
        _source_key(F.col("source")).alias("key"),
        F.greatest(F.col("size").cast("long"), F.lit(0)).alias("size"),
        F.xxhash64(F.lit(seed), "fingerprint").alias("draw"),
    )
    shard_counts = materialize(
        rows.groupBy("key").agg(F.ceil(F.count("*") / shard_docs).alias("n_shards"))
    )
    sharded = skew_aware_join(rows, shard_counts, ["key"], "draw").withColumn(
        "shard", F.pmod("draw", "n_shards")
    )
    shards = materialize(
        sharded.groupBy("key", "shard").agg(F.sum("size").alias("shard_size"))
    )
    sources = _compute_source_targets(shards, weights, budget_share, max_epochs)
    quotas = materialize(_shard_quotas(shards, sources, max_epochs, block_size, seed))

    shard_window = (
        Window.partitionBy("key", "shard")
        .orderBy("draw", "size")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_excerpts = (
        sharded.join(quotas.hint("shuffle_hash"), ["key", "shard"])
        .withColumn("position", F.sum("size").over(shard_window) - F.col("size"))
        .withColumn("excerpts", _excerpt_ranges())
        .withColumn(
            "taken",
            F.aggregate(
                "excerpts", F.lit(0).cast("long"), lambda acc, x: acc + x["length"]
            ),
        )
    )
    row = F.col("row")
    for name in ("source_size", "target", "excerpts", "taken"):
        row = row.withField(name, F.col(name))
    return with_excerpts.select(row.alias("row")).select("row.*")


def mix_documents(
    docs: DataFrame, weights: Sequence[float] | Mapping[str | None, float], **settings
) -> DataFrame:
    """Build the mix, measured in words, returning one row with the schema of ``docs`` per ``plan_mix`` excerpt.

    A document sampled twice produces two rows. For a partial excerpt, ``text`` is sliced at word
    boundaries. Documents with no words are dropped.
    """
    sized_docs = with_sizes(
        docs.select(F.struct("*").alias("doc"), "doc_id", "text", "source")
    ).drop("doc_id", "text")
    excerpts = plan_mix(sized_docs, weights, **settings).select(
        "doc", "size", F.inline("excerpts")
    )
    spaced_words = F.regexp_extract_all("doc.text", F.lit(f"{NON_SPACE}+{SPACE}*"), 0)
    excerpt_text = F.array_join(
        F.slice(
            spaced_words, F.col("first").cast("int") + 1, F.col("length").cast("int")
        ),
        "",
    )
    text = F.when(F.col("length") == F.col("size"), F.col("doc.text")).otherwise(
        excerpt_text
    )
    return excerpts.select(F.col("doc").withField("text", text).alias("doc")).select(
        "doc.*"
    )


def allocate_sainte_lague(
    parties: DataFrame, group_cols: Sequence[str], party_col: str
) -> DataFrame:
    """Add ``seats`` by allocating each group's ``n_seats`` to the highest quotients ``votes / (2 s - 1)``.

    Ties are broken by ``party_col``. With n parties, the final divisor is within n / 2 seats of the
    proportional one. Each party therefore has a guaranteed minimum number of seats, and only about 3 n
    quotients need ranking, regardless of ``n_seats``.
    """
    window = Window.partitionBy(*group_cols)
    share = F.zeroifnull(F.try_divide("votes", F.sum("votes").over(window)))
    slack = F.count("*").over(window) / 2
    with_bounds = parties.withColumns(
        {
            "certain": F.floor(share * F.greatest(F.col("n_seats") - slack, F.lit(0))),
            "possible": F.floor(share * (F.col("n_seats") + slack)) + 1,
        }
    )
    by_quotient = window.orderBy(
        (F.col("votes") / (2 * F.col("seat") - 1)).desc(), party_col, "seat"
    )
    return (
        with_bounds.withColumn(
            "n_open", F.col("n_seats") - F.sum("certain").over(window)
        )
        .withColumn("seat", F.explode(F.sequence(F.col("certain") + 1, "possible")))
        .withColumn(
            "won",
            (F.row_number().over(by_quotient) <= F.col("n_open"))
            & (F.col("votes") > 0),
        )
        .groupBy(*parties.columns)
        .agg((F.max("certain") + F.count_if("won")).alias("seats"))
    )


def _source_key(source: Column) -> Column:
    """Return a non-null key that preserves the source sort order, with nulls last."""
    return F.coalesce(F.concat(F.lit("0"), source.cast("string")), F.lit("1"))


def _compute_source_targets(
    shards: DataFrame,
    weights: Sequence[float] | Mapping[str | None, float],
    budget_share: float,
    max_epochs: int,
) -> DataFrame:
    """Compute one target per source by water-filling: allocate in proportion to weight, up to each source's cap."""
    if isinstance(weights, Mapping):
        pairs = [
            expr
            for name, weight in weights.items()
            for expr in (_source_key(F.lit(name)), F.lit(float(weight)))
        ]
        weight = F.zeroifnull(F.try_element_at(F.create_map(*pairs), F.col("key")))
    else:
        source_index = F.row_number().over(Window.orderBy("key")) - 1
        weight = F.lit([float(weight) for weight in weights])[
            source_index % len(weights)
        ]
    all_sources = Window.partitionBy()
    by_cap_ratio = Window.orderBy(F.try_divide("cap", "weight"), "key")
    allocated = F.zeroifnull(
        F.sum("cap").over(by_cap_ratio.rowsBetween(Window.unboundedPreceding, -1))
    )
    remaining_weight = F.sum("weight").over(
        Window.orderBy(F.try_divide("cap", "weight").desc(), F.desc("key"))
    )
    return (
        shards.groupBy("key")
        .agg(F.sum("shard_size").alias("source_size"))
        .withColumn("weight", weight)
        .withColumn(
            "cap",
            F.when(F.col("weight") > 0, max_epochs * F.col("source_size")).otherwise(0),
        )
        .withColumn(
            "level",
            F.try_divide(
                budget_share * F.sum("source_size").over(all_sources) - allocated,
                remaining_weight,
            ),
        )
        .withColumn(
            "target",
            F.least(
                "cap", F.col("weight") * F.zeroifnull(F.max("level").over(all_sources))
            ),
        )
        .select("key", "source_size", "target")
    )


def _shard_quotas(
    shards: DataFrame, sources: DataFrame, max_epochs: int, block_size: int, seed: int
) -> DataFrame:
    """Compute each shard's quota as full epochs (``laps``) plus a remainder range from ``begin`` to ``end``."""
    total_blocks = F.round(
        F.sum("target").over(Window.partitionBy()) / block_size
    ).cast("long")
    by_source = allocate_sainte_lague(
        sources.withColumns({"votes": F.col("target"), "n_seats": total_blocks}),
        [],
        "key",
    )
    source_blocks = by_source.select(
        "key", "source_size", "target", F.col("seats").alias("n_seats")
    )
    weighted_shards = shards.withColumn("votes", F.col("shard_size")).join(
        source_blocks, "key"
    )
    by_shard = allocate_sainte_lague(weighted_shards, ["key"], "shard")

    n_blocks = F.greatest(F.ceil(F.col("shard_size") / block_size), F.lit(1))
    capacity = max_epochs * F.col("shard_size")
    # A source at its cap is used in full, including the partial last block of each shard.
    is_capped = F.col("target") >= max_epochs * F.col("source_size")
    length = F.when(is_capped, capacity).otherwise(
        F.least(F.col("seats") * block_size, capacity)
    )
    begin = F.pmod(F.xxhash64(F.lit(seed), "key", "shard"), n_blocks) * block_size
    return by_shard.select(
        "key",
        "shard",
        "shard_size",
        "source_size",
        "target",
        F.zeroifnull(F.floor(F.try_divide(length, "shard_size")))
        .cast("int")
        .alias("laps"),
        begin.alias("begin"),
        (begin + F.zeroifnull(F.try_mod(length, "shard_size"))).alias("end"),
    )


def _excerpt_ranges() -> Column:
    """Return the whole document once per full epoch, plus its overlap with the remainder range, which may wrap."""

    def make_excerpt(start: Column, end: Column) -> Column:
        return F.struct(
            start.cast("long").alias("first"), (end - start).alias("length")
        )

    def get_overlap(offset: Column) -> Column:
        return make_excerpt(
            F.greatest(F.col("begin") - offset, F.lit(0)),
            F.least(F.col("end") - offset, "size"),
        )

    remainder = F.array(
        get_overlap(F.col("position")),
        get_overlap(F.col("position") + F.col("shard_size")),
    )
    full_epochs = F.array_repeat(make_excerpt(F.lit(0), F.col("size")), F.col("laps"))
    return F.filter(
        F.concat(full_epochs, remainder), lambda excerpt: excerpt["length"] > 0
    )
