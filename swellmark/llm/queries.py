"""Reports that apply each corpus operator, with its production settings, to a whole table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swellmark.llm import byte_bpe, mixing, pii, secret_scan, toxicity
from swellmark.llm.chat import format_conversations
from swellmark.llm.columns import format_spans
from swellmark.llm.graph_search import search_graph
from swellmark.llm.host_quality import evaluate_document_quality
from swellmark.llm.jaccard_join import similarity_classes
from swellmark.llm.licenses import scan_licenses
from swellmark.llm.neighbour_graph import build_graph
from swellmark.llm.pii_examples import generate_training_examples
from swellmark.llm.tables import read_corpus_table
from swellmark.workspace import materialize

MIX_SETTINGS = {"weights": (3, 1, 2), "budget_share": 1.5, "max_epochs": 2}


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout split reserved for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def train_toxicity_model(spark: SparkSession, sf_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity model on ``documents`` and ``labels``, excluding the holdout split."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    labels = read_corpus_table(spark, sf_dir, "labels").filter(~is_held_out())
    return toxicity.train_toxicity(toxicity.sample_labelled_texts(docs, labels))


def personal_data_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's regex span counts by kind, a hash of those spans, and all PII spans."""
    tagger = pii.train_tagger(generate_training_examples(spark))
    spans_df = pii.find_personal_data(
        read_corpus_table(spark, sf_dir, "documents"), tagger
    )
    return _span_report(spans_df, pii.PATTERN_KINDS)


def toxicity_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    return toxicity.score_toxicity(docs, train_toxicity_model(spark, sf_dir)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose ID is a multiple of 50, excluding self-matches."""
    vectors = read_corpus_table(spark, sf_dir, "embeddings")
    return search_graph(
        build_graph(vectors), vectors.filter(F.col("vec_id") % 50 == 0), k=5
    )


def license_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's license mention positions and detected licenses.

    ``score`` is 1 if the text matches a license template, 0.5 if a license is only mentioned, and 0 otherwise.
    """

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    licenses_df = scan_licenses(read_corpus_table(spark, sf_dir, "documents")).select(
        "doc_id", "licenses.*"
    )
    return licenses_df.select(
        "doc_id",
        "n_words",
        F.size("mentions").cast("long").alias("n_base"),
        F.array_min("mentions.start").alias("first_word"),
        F.array_max("mentions.start").alias("last_word"),
        format_labels(F.col("mentions.label")).alias("base_labels"),
        format_labels(F.concat("mentions.label", "matches.label")).alias("labels"),
        F.when(F.size("matches") > 0, 1.0)
        .when(F.size("mentions") > 0, 0.5)
        .otherwise(0.0)
        .alias("score"),
    )


def secret_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's regex span counts by kind, a hash of those spans, and all secret spans."""
    spans_df = secret_scan.find_secrets(read_corpus_table(spark, sf_dir, "documents"))
    return _span_report(spans_df, secret_scan.PATTERN_KINDS)


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count (five-word shingles, Jaccard threshold 0.8)."""
    return similarity_classes(read_corpus_table(spark, sf_dir, "documents"))


def token_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 hashes of its token IDs and decoded bytes."""
    vocabulary = byte_bpe.Vocabulary.load()
    docs = read_corpus_table(spark, sf_dir, "documents").select("doc_id", "text")
    return byte_bpe.decode_tokens(
        byte_bpe.encode_texts(docs, vocabulary), vocabulary
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def chat_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Render conversations as ChatML, dropping any that are a prefix of another conversation."""
    return format_conversations(read_corpus_table(spark, sf_dir, "conversations"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the data mix, with its source's size and target."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    sizes_df = materialize(
        mixing.with_sizes(docs).select("doc_id", "source", "size", "fingerprint")
    )
    return mixing.plan_mix(sizes_df, **MIX_SETTINGS).select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics and filter result, using its source as the host."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluate_document_quality(
        read_corpus_table(spark, sf_dir, "documents")
    ).select("doc_id", *count_cols, "base_failed", "kept", "host", "host_failure_rate")


def _span_report(spans_df: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    def filter_spans(*selected_kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*selected_kinds))

    return spans_df.select(
        "doc_id",
        *(F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        F.sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
