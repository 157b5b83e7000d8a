"""Deduplicate chat logs by prefix and format them as training text.

A service that logs the full conversation on every request stores the early turns many times. A rolling
hash identifies every prefix of every conversation. A conversation whose full hash matches a proper prefix
of another is a snapshot of it and is dropped by an anti-join. This step shuffles only hashes, and prefixes
are deduplicated first so that a common opening greeting does not become a hot key.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swellmark.llm.columns import text_or_empty
from swellmark.operators.ordered import with_row_number
from swellmark.operators.partitioning import skew_aware_join
from swellmark.workspace import materialize


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: ``opening``, role, newline, text, ``closing``, newline. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    trained_role: str = "assistant"
    unknown_role: str = "unknown"


def format_conversations(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), part_turns: int = 512
) -> DataFrame:
    """Render conversations from ``conv_id, turn, role, text`` rows, dropping any that is a prefix of another.

    Returns ``conv_id, part, n_turns, n_copies, text`` and ``trained_spans``, the spans written by the
    trained role, including their closing delimiters. Each part covers ``part_turns`` turn numbers, so a
    typical conversation is one row, while a very long one is split into rows that concatenate in order.

    Conversations are compared by their ordered roles and texts, not by turn numbers. Of ``n_copies``
    duplicates, the one with the smallest id is kept. Duplicate rows count once, and rows with a null
    ``conv_id`` are dropped. Null turn numbers sort first, and ties on turn number are broken by hash. A null
    role becomes ``unknown_role``, null text is treated as empty, and other columns are ignored. Template
    delimiters inside a role or text are escaped with a space to prevent turn injection.
    """
    turns = turns.filter(F.col("conv_id").isNotNull()).select(
        "conv_id",
        "turn",
        F.floor(F.greatest("turn", F.lit(0)) / part_turns).alias("part"),
        F.coalesce("role", F.lit(template.unknown_role)).alias("role"),
        text_or_empty().alias("text"),
    )
    turns = turns.withColumn(
        "digest", _hash(F.concat_ws(":", F.length("role"), "role", "text"))
    )
    maximal_conversations = materialize(
        _select_maximal_conversations(materialize(_prefix_hashes(turns, part_turns)))
    )
    return _render_conversations(
        skew_aware_join(turns, maximal_conversations, ["conv_id"], "part"), template
    )


def _prefix_hashes(turns: DataFrame, run_length: int) -> DataFrame:
    """Return one row per turn with the hash of the ``prefix`` ending there; ``is_whole`` marks the last turn.

    Hashing has two levels: a rolling hash within each run of turns, and another over the runs' final hashes.
    """
    distinct_turns = (
        turns.select("conv_id", "part", "turn", "digest")
        .repartition("conv_id", "part")
        .distinct()
    )
    runs = materialize(
        with_row_number(
            distinct_turns, ["conv_id"], "part", ["turn", "digest"], "place"
        )
        .groupBy("conv_id", F.floor((F.col("place") - 1) / run_length).alias("run"))
        .agg(
            _rolling_hashes(
                F.sort_array(F.collect_list(F.struct("place", "digest"))).digest
            ).alias("hashes")
        )
    )
    last_hashes = F.sort_array(
        F.collect_list(F.struct("run", F.element_at("hashes", -1).alias("last")))
    ).last
    run_prefixes = (
        runs.groupBy("conv_id")
        .agg(
            _rolling_hashes(last_hashes).alias("before_runs"),
            F.max("run").alias("last_run"),
        )
        .select(
            "conv_id", "last_run", F.posexplode("before_runs").alias("run", "before")
        )
    )
    is_last_turn = (F.col("run") == F.col("last_run")) & (
        F.col("pos") == F.col("n_hashes") - 1
    )
    return (
        runs.join(run_prefixes, ["conv_id", "run"])
        .withColumn("n_hashes", F.size("hashes"))
        .select("*", F.posexplode("hashes"))
        .filter(F.col("pos") > 0)
        .select(
            "conv_id",
            _hash(F.concat("before", "col")).alias("prefix"),
            is_last_turn.alias("is_whole"),
        )
    )


def _select_maximal_conversations(prefixes: DataFrame) -> DataFrame:
    return (
        prefixes.filter("is_whole")
        .groupBy("prefix")
        .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies"))
        .join(
            prefixes.filter("not is_whole").select("prefix").distinct(),
            "prefix",
            "left_anti",
        )
        .drop("prefix")
    )


def _render_conversations(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    def escape_delimiters(text: Column) -> Column:
        for delimiter in (template.opening, template.closing):
            text = F.replace(
                text, F.lit(delimiter), F.lit(f"{delimiter[:1]} {delimiter[1:]}")
            )
        return text

    def add_span(acc: Column, turn: Column) -> Column:
        start = acc.position + F.length(turn.header)
        end = start + F.length(turn.body)
        spans = F.when(
            turn.trained,
            F.array_append(acc.spans, F.struct(start.alias("start"), end.alias("end"))),
        )
        return F.struct(
            (end + 1).alias("position"), spans.otherwise(acc.spans).alias("spans")
        )

    rendered_turn = F.struct(
        "turn",
        "digest",
        F.concat(
            F.lit(template.opening), escape_delimiters(F.col("role")), F.lit("\n")
        ).alias("header"),
        F.concat(escape_delimiters(F.col("text")), F.lit(template.closing)).alias(
            "body"
        ),
        (F.col("role") == template.trained_role).alias("trained"),
    )
    initial_acc = F.struct(
        F.lit(0).alias("position"),
        F.array().cast("array<struct<start:int,end:int>>").alias("spans"),
    )
    turn_texts = F.transform(
        "turns", lambda turn: F.concat(turn.header, turn.body, F.lit("\n"))
    )
    return (
        turns.repartition("conv_id", "part")
        .distinct()
        .groupBy("conv_id", "part", "n_copies")
        .agg(F.sort_array(F.collect_list(rendered_turn)).alias("turns"))
        .select(
            "conv_id",
            "part",
            F.size("turns").alias("n_turns"),
            "n_copies",
            F.array_join(turn_texts, "").alias("text"),
            F.aggregate("turns", initial_acc, add_span).spans.alias("trained_spans"),
        )
    )


def _rolling_hashes(digests: Column) -> Column:
    """Return the chained hash of every prefix of an array, from the empty prefix to the full array."""

    def append_hash(hashes: Column, digest: Column) -> Column:
        return F.array_append(hashes, _hash(F.concat(F.element_at(hashes, -1), digest)))

    return F.aggregate(digests, F.array(F.lit(b"")).cast("array<binary>"), append_hash)


def _hash(value: Column) -> Column:
    """Return the SHA-256 digest truncated to its first 128 bits."""
    return F.unhex(F.left(F.sha2(value, 256), F.lit(32)))
