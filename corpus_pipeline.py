"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Every stage except
the last preserves its input columns, including any extra ones. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2

from starclean.llm import bpe, presets
from starclean.llm.columns import unique_column_name, sanitize_text
from starclean.llm.secret_scan import redact_secrets
from starclean.llm.simhash import drop_near_duplicates
from starclean.llm.tables import read_documents
from starclean.llm.toxicity import score_toxicity
from starclean.operators.staging import repartition_small_scan, store
from starclean.session import build_session


def filter_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop toxic documents using a model trained on the labels in ``sf_dir``. Null text is scored as empty."""
    score_col = unique_column_name(docs, "_toxicity")
    scored_df = score_toxicity(
        docs, presets.train_toxicity_model(spark, sf_dir), score_col
    )
    return scored_df.filter(col(score_col) < presets.TOXICITY_THRESHOLD).drop(score_col)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each group of near duplicates. Empty and null texts form a single group."""
    return drop_near_duplicates(docs, presets.HAMMING_RADIUS, presets.SHINGLE_WORDS)


def redact_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``. No rows are dropped, and null text stays null."""
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the training mix, preserving ids. Documents with no words are dropped."""
    return (
        presets.plan_training_mix(docs)
        .documents(docs)
        .withColumn("n_chars", length("text").cast("bigint"))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as ``token_ids`` and flag whether it round-trips. Null text yields no tokens."""
    ranks = bpe.load_ranks(presets.RANKS_FILE)
    hashed_df = docs.select(
        "doc_id",
        "lang",
        "source",
        "text",
        sha2(sanitize_text(), 256).alias("text_sha256"),
    )
    return bpe.decode(bpe.encode(hashed_df, ranks), ranks).selectExpr(
        *("doc_id", "lang", "source"),
        "bigint(size(ids)) AS n_tokens",
        "ids AS token_ids",
        "sha2(decoded, 256) = text_sha256 AS round_trip",
    )


STAGES = [
    ("toxicity", filter_toxic_documents),
    ("simhash_near_dedup", deduplicate_documents),
    ("secret_scan", redact_documents),
    ("source_mixing", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result to the shared directory."""
    docs = read_documents(spark, sf_dir)
    for stage_index, (_, apply_stage) in enumerate(STAGES):
        docs = store(
            apply_stage(
                spark, repartition_small_scan(docs) if stage_index else docs, sf_dir
            )
        )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into the token ids of a training mix."
    )
    parser.add_argument(
        "input", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.input).write.parquet(args.output)
