"""Toxicity scoring with sparse logistic regression over hashed word n-grams and skip-grams.

Features encode presence rather than relative frequency, so a single insult is detected even in a long document.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    explode_outer,
    expr,
    greatest,
    lit,
    log,
)

from starclean.llm.columns import sanitize_text
from starclean.llm.linear import Examples, fit_ftrl, sigmoid
from starclean.llm.sampling import bounded_sample, text_metadata
from starclean.llm.tokens import run_start_mask, hash_terms
from starclean.llm.workers import to_list_array, make_block_udf
from starclean.operators.staging import stage_large

# Unigrams, bigrams, and skip-grams with a gap of one or two words.
_NGRAM_OFFSETS = ((0,), (0, 1), (0, 2), (0, 3))

# Use a large hash space so that benign n-grams do not collide with toxic ones, even in very long texts.
_BUCKET_BITS = 40
_BUCKET_MASK = (1 << _BUCKET_BITS) - 1
_PREFILTER_MASK = (1 << 20) - 1

# Minimum univariate log-likelihood gain for a bucket to be selected as a training feature.
_MIN_GAIN = 4.0
_MAX_BUCKETS = 100_000
_TRAINING_STEPS = 20_000

# Toxic texts usually contain several insults. Feature dropout trains the model to detect a single one.
_DROPOUT = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse model holding the sorted buckets with non-zero weights, their weights and the intercept."""

    buckets: np.ndarray
    weights: np.ndarray
    intercept: float

    def scores(self, texts: pa.Array) -> pa.Array:
        text_indices, features = _match_known_ngrams(texts, self.buckets)
        return pa.array(
            sigmoid(
                np.bincount(text_indices, self.weights[features], len(texts))
                + self.intercept
            )
        )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, sample_chars: int = 24_000_000, l1: float = 8.0
) -> ToxicityModel:
    """Train a toxicity model on the documents labeled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    The training sample is capped at roughly ``sample_chars`` characters, split evenly between the labels.
    Texts are deduplicated, and conflicting labels for a document resolve to toxic. Spark first selects
    the buckets associated with a label. Their log-count ratios are used as feature values (Wang and
    Manning 2012), so rare words can be learned from few examples, and the ``l1`` penalty then prunes
    uninformative features. If either class is missing the model is constant; with no examples it scores 0.5.
    """
    spark = docs.sparkSession
    label = col("toxic").cast("int")
    doc_labels = (
        labels.filter(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label).alias("label"))
    )
    labeled_docs = docs.select("doc_id", text_metadata().alias("card")).join(
        doc_labels, "doc_id"
    )
    sample = stage_large(
        bounded_sample(docs, labeled_docs, sample_chars)[0],
        toxic=count_if(col("label") == 1),
    )
    n_toxic = sample.metrics["toxic"]
    n_clean = sample.rows - sample.metrics["toxic"]
    if not n_toxic or not n_clean:
        return ToxicityModel(
            np.zeros(0, np.int64),
            np.zeros(0),
            float(np.log((n_toxic + 1) / (n_clean + 1))),
        )

    texts = sample.spread("text_hash", rows_per_task=300)
    buckets, ratios = _select_informative_buckets(texts, n_toxic / sample.rows)

    def extract_features(batch: pa.Array) -> pa.Array:
        text_indices, features = _match_known_ngrams(batch, buckets)
        return to_list_array(features.astype(np.int32), text_indices, len(batch))

    featurized = texts.select(
        "text_hash",
        "label",
        make_block_udf(spark, extract_features, "array<int>")("text").alias("features"),
    )
    table = featurized.toArrow().sort_by(
        [("text_hash", "ascending"), ("label", "ascending")]
    )
    weights = _fit_weights(
        table["features"].combine_chunks(), table["label"].to_numpy(), ratios, l1
    )
    nonzero = np.flatnonzero(weights[:-1])
    return ToxicityModel(buckets[nonzero], weights[nonzero], float(weights[-1]))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, column: str = "toxicity"
) -> DataFrame:
    """Add a toxicity score in [0, 1] based only on the text. Empty or null text is scored from the intercept alone.

    Texts are never truncated. All rows and other columns are preserved, including duplicates and nulls.
    If ``column`` already exists, it is overwritten. Empty input produces an empty DataFrame.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    score_udf = make_block_udf(
        docs.sparkSession, lambda texts: broadcast_model.value.scores(texts), "double"
    )
    return docs.withColumn(column, score_udf(sanitize_text()))


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return hash_terms(pc.utf8_lower(texts)).buckets(_NGRAM_OFFSETS, _BUCKET_BITS)


def _deduplicate_buckets_per_text(
    buckets: np.ndarray, text_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    keys = np.sort(text_indices << _BUCKET_BITS | buckets)
    keys = keys[run_start_mask(keys)]
    return keys & _BUCKET_MASK, keys >> _BUCKET_BITS


def _match_known_ngrams(
    texts: pa.Array, known_buckets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return text and feature indices of matches in the sorted ``known_buckets``. A low-bit prefilter skips most lookups."""
    buckets, text_indices = _grams(texts)
    prefilter = np.zeros(_PREFILTER_MASK + 1, bool)
    prefilter[known_buckets & _PREFILTER_MASK] = True
    candidates = np.flatnonzero(prefilter.take(buckets & _PREFILTER_MASK))
    buckets, text_indices = _deduplicate_buckets_per_text(
        buckets[candidates], text_indices[candidates]
    )
    feature_indices = np.minimum(
        np.searchsorted(known_buckets, buckets), len(known_buckets) - 1
    )
    is_match = known_buckets[feature_indices] == buckets
    return text_indices[is_match], feature_indices[is_match]


def _select_informative_buckets(
    sample: DataFrame, toxic_prior: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the highest-gain buckets, sorted by id, and their absolute smoothed log-count ratios."""
    buckets_udf = make_block_udf(
        sample.sparkSession,
        lambda texts: to_list_array(
            *_deduplicate_buckets_per_text(*_grams(texts)), len(texts)
        ),
        "array<bigint>",
    )
    counts = (
        sample.select("label", explode_outer(buckets_udf("text")).alias("bucket"))
        .groupBy("bucket")
        .agg(F.sum("label").alias("toxic"), F.sum(1 - col("label")).alias("clean"))
        .filter("bucket IS NOT NULL")
    )
    class_stats = [(col("toxic"), toxic_prior), (col("clean"), 1 - toxic_prior)]
    gain = sum(
        n * log(greatest(n, lit(1)) / (expr("toxic + clean") * prior))
        for n, prior in class_stats
    )
    toxic_rate, clean_rate = (n / prior + 2 for n, prior in class_stats)
    top_buckets = (
        counts.select(
            "bucket",
            gain.alias("gain"),
            F.abs(log(toxic_rate / clean_rate)).alias("ratio"),
        )
        .filter(col("gain") >= _MIN_GAIN)
        .orderBy(desc("gain"), "bucket")
        .limit(_MAX_BUCKETS)
    )
    table = top_buckets.toArrow().sort_by("bucket")
    return table["bucket"].to_numpy(), table["ratio"].to_numpy()


def _fit_weights(
    features: pa.ListArray, labels: np.ndarray, ratios: np.ndarray, l1: float
) -> np.ndarray:
    """Fit with FTRL and return the weight of each bucket's presence feature, followed by the intercept."""
    offsets = features.offsets.to_numpy()
    values = np.append(ratios, 1.0)
    with_intercept = np.insert(features.flatten().to_numpy(), offsets[1:], len(ratios))
    examples = Examples(
        offsets + np.arange(len(offsets)), with_intercept, values[with_intercept]
    )
    epochs = int(np.clip(_TRAINING_STEPS // len(labels), 3, 50))
    return (
        fit_ftrl(examples, labels, len(values), epochs=epochs, l1=l1, dropout=_DROPOUT)
        * values
    )
