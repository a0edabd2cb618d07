"""Predefined reports that run each corpus operator with its production settings on a directory of tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    col,
    concat_ws,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    to_json,
    transform,
)

from starclean.llm import bpe, presets
from starclean.llm.columns import is_holdout
from starclean.llm.extraction import extract_main_text
from starclean.llm.language import fit_languages, identify_languages
from starclean.llm.quality import fit_log_ratios, evaluate_quality
from starclean.llm.search import search_top_k
from starclean.llm.secret_scan import BASE_RULES, find_secrets
from starclean.llm.simhash import cluster_near_duplicates
from starclean.llm.substrings import remove_repeated_spans
from starclean.llm.tables import read_documents, read_labels, read_pages
from starclean.llm.toxicity import score_toxicity
from starclean.operators.joins import lookup_join


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule counts, likelihood ratio and filter result. Documents labelled good are trusted."""
    docs = read_documents(spark, data_dir)
    trusted_ids_df = read_labels(spark, data_dir).filter("quality = 1").select("doc_id")
    trusted_df = lookup_join(
        docs.select("doc_id", "text"),
        trusted_ids_df,
        "doc_id",
        "left_semi",
        spread_by=["text"],
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return evaluate_quality(docs, fit_log_ratios(trusted_df, docs)).select(
        "doc_id", *count_cols, "base_failed", "kept", "log_ratio"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest for the base kinds."""
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_secrets(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_secrets(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_secrets(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def simhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the smallest ID in its near-duplicate cluster."""
    clusters_df = cluster_near_duplicates(
        read_documents(spark, data_dir), presets.HAMMING_RADIUS, presets.SHINGLE_WORDS
    )
    return clusters_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the one-third holdout set."""
    scored_df = score_toxicity(
        read_documents(spark, data_dir),
        presets.train_toxicity_model(spark, data_dir),
        "score",
    )
    predicted = (col("score") >= presets.TOXICITY_THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id", is_holdout().alias("held_out"), "score", predicted.alias("predicted")
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the one-third holdout set."""
    docs = read_documents(spark, data_dir)
    return identify_languages(docs, fit_languages(docs.filter(~is_holdout()))).select(
        "doc_id",
        is_holdout().alias("held_out"),
        "lang_pred",
        col("lang_score").alias("score"),
    )


def bm25_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 BM25 matches in the corpus for the full text of each document whose ID is divisible by 20."""
    docs = read_documents(spark, data_dir)
    return search_top_k(
        docs,
        docs.filter("doc_id % 20 = 0").selectExpr("doc_id AS query_id", "text"),
        k=10,
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded text."""
    ranks = bpe.load_ranks(presets.RANKS_FILE)
    return bpe.decode(bpe.encode(read_documents(spark, data_dir), ranks), ranks).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(btrim(to_json("ids"), lit("[]")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each web page's main text and its length."""
    texts_df = extract_main_text(read_pages(spark, data_dir))
    return texts_df.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words in previously seen 20-word spans, and a digest of the remaining text."""
    deduped_df = remove_repeated_spans(read_documents(spark, data_dir), window=20)
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


REPEATED_PASSAGES_SQL = r"""
WITH split AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER following AS run
    FROM words
    WINDOW following AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
    QUALIFY count(*) OVER following = 20),
repeats AS (SELECT doc_id, place FROM windows QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, place) > 1),
removed AS (SELECT DISTINCT doc_id, unnest(range(place, place + 20)) AS place FROM repeats),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM words ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, with its source's size and target."""
    report_df = presets.plan_training_mix(read_documents(spark, data_dir)).report()
    return report_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )
