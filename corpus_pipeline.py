"""Turn raw documents into training tokens: filter toxic content, deduplicate, redact PII, mix and tokenize.

Each stage takes ``(spark, docs, sf_dir)``. Its output is materialized as Parquet in shared storage and read
back by the next stage, so losing an executor never recomputes an earlier stage. Empty input produces empty
output, and columns outside the ``documents`` schema pass through every stage except the last.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swellmark.llm import byte_bpe, jaccard_join, mixing, pii, toxicity
from swellmark.llm.columns import text_or_empty
from swellmark.llm.pii_examples import generate_training_examples
from swellmark.llm.queries import MIX_SETTINGS, train_toxicity_model
from swellmark.llm.tables import read_corpus_table
from swellmark.session import build_session
from swellmark.workspace import materialize, prompt_shuffle_cleanup, scratch_tables


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows classified as toxic. Null texts are kept, and duplicate rows are kept or dropped together.

    The model is trained on the labelled documents in ``sf_dir``, so ``docs`` does not need labels.
    """
    return toxicity.drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate group. Rows with no words or a null id are kept."""
    return jaccard_join.deduplicate_by_class(
        docs, jaccard_join.similarity_classes(docs)
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders. No rows are dropped, and null texts remain null."""
    return _update_char_count(
        pii.redact_personal_data(
            docs, pii.train_tagger(generate_training_examples(spark))
        )
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample, truncate or drop documents so that each source meets its target. Texts with no words are dropped."""
    return _update_char_count(mixing.mix_documents(docs, **MIX_SETTINGS))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as token ids and flag whether it round-trips exactly. Null texts produce no tokens."""
    vocabulary = byte_bpe.Vocabulary.load()
    encoded_df = byte_bpe.encode_texts(
        docs.select("doc_id", "source", "text"), vocabulary
    )
    return byte_bpe.decode_tokens(encoded_df, vocabulary).select(
        "doc_id",
        "source",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        (F.col("decoded") == text_or_empty().cast("binary")).alias("round_trip"),
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with prompt_shuffle_cleanup(spark), scratch_tables():
            docs = materialize(stage(spark, docs, sf_dir), lasting=True)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "tables", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("result", help="a new Parquet folder for the tokens")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.result)


def _update_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


if __name__ == "__main__":
    main()
