"""Quality filtering with heuristic rules and a likelihood ratio between trusted text and the raw corpus.

Both corpora are modelled as multinomials over hashed unigrams and bigrams, as in Xie et al. (2023),
"Data Selection for Language Models via Importance Resampling". Case and punctuation are preserved
because they are often all that distinguishes low-quality text from prose.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from starclean.llm.columns import sanitize_text, with_struct_fields
from starclean.llm.tokens import coverage_mask, hash_terms, factorize, split_words
from starclean.llm.workers import (
    Batches,
    make_block_udf,
    map_partition_blocks,
    to_struct_array,
)
from starclean.session import run_concurrently

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
SYMBOL_PATTERN = "[#*$%&|<>]"

_BUCKET_BITS = 18
_NGRAM_OFFSETS = ((0,), (0, 1))
_METRICS_SCHEMA = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, log_ratio double"


def fit_log_ratios(
    trusted_df: DataFrame, raw_df: DataFrame, pseudo_count: float = 1.0
) -> np.ndarray:
    """Compute each hash bucket's log probability ratio of ``trusted_df`` to ``raw_df``, using all rows.

    Trusted counts are smoothed by ``pseudo_count``, and raw counts by the same amount scaled to corpus size,
    so a bucket unseen in both has a log ratio of zero. If either corpus has no tokens, all log ratios are zero.
    """
    trusted_counts, raw_counts = run_concurrently(
        raw_df.sparkSession,
        lambda: _count_buckets(trusted_df),
        lambda: _count_buckets(raw_df),
    )
    if not trusted_counts.any() or not raw_counts.any():
        return np.zeros(len(raw_counts))
    return np.log(
        (trusted_counts + pseudo_count)
        / (raw_counts * (trusted_counts.sum() / raw_counts.sum()) + pseudo_count)
    )


def evaluate_quality(
    docs: DataFrame, log_ratios: np.ndarray, threshold: float = -0.5
) -> DataFrame:
    """Add quality metrics and a ``kept`` flag to every document. The results depend only on the text.

    - ``n_words``, ``word_chars``: the number of words split on ASCII whitespace, and their total code points.
    - ``n_symbols``: characters matching ``SYMBOL_PATTERN``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words in any five-word window that occurs more than once in the text.
    - ``base_failed``: fewer than ``MIN_WORDS`` words, or over ``MAX_REPEAT_PERCENT`` of them repeated.
    - ``log_ratio``: the mean of ``log_ratios`` over the text's n-grams.
    - ``kept``: the rules pass and ``log_ratio`` is at least ``threshold``.

    Empty and null texts get zero for every metric and fail the rules.

    Texts are never truncated. All rows and other columns are preserved, including duplicates and nulls;
    existing columns with an output column's name are overwritten. Empty input produces empty output.
    """
    broadcast_ratios = docs.sparkSession.sparkContext.broadcast(log_ratios)

    def compute_metrics(texts: pa.Array) -> pa.Array:
        return to_struct_array(
            **_compute_rule_counts(texts),
            log_ratio=_mean_log_ratios(texts, broadcast_ratios.value),
        )

    metrics_df = with_struct_fields(
        docs,
        make_block_udf(docs.sparkSession, compute_metrics, _METRICS_SCHEMA)(
            sanitize_text()
        ),
    )
    fails_rules = expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    return metrics_df.withColumns(
        {
            "base_failed": fails_rules,
            "kept": ~fails_rules & (col("log_ratio") >= threshold),
        }
    )


def _hash_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return hash_terms(texts, with_punctuation=True).buckets(
        _NGRAM_OFFSETS, _BUCKET_BITS
    )


def _count_buckets(docs: DataFrame) -> np.ndarray:
    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros(1 << _BUCKET_BITS, np.int64)
        for batch in batches:
            np.add.at(counts, _hash_ngrams(batch["text"])[0], 1)
        nonzero_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonzero_buckets, "grams": counts[nonzero_buckets]}
        )

    partial_df = map_partition_blocks(
        docs.select(sanitize_text().alias("text")),
        count_partition,
        "bucket bigint, grams bigint",
    )
    totals = partial_df.groupBy("bucket").agg(F.sum("grams").alias("grams")).toArrow()
    return np.bincount(
        totals["bucket"].to_numpy(), totals["grams"].to_numpy(), 1 << _BUCKET_BITS
    )


def _mean_log_ratios(texts: pa.Array, log_ratios: np.ndarray) -> np.ndarray:
    buckets, doc_indices = _hash_ngrams(texts)
    ngram_counts = np.bincount(doc_indices, minlength=len(texts))
    return np.bincount(doc_indices, log_ratios[buckets], len(texts)) / np.maximum(
        ngram_counts, 1
    )


def _compute_rule_counts(texts: pa.Array) -> dict:
    words, doc_indices = split_words(texts)
    return {
        "n_words": np.bincount(doc_indices, minlength=len(texts)),
        "word_chars": np.bincount(
            doc_indices, pc.utf8_length(words).to_numpy(), len(texts)
        ).astype(np.int64),
        "n_symbols": pc.count_substring_regex(texts, SYMBOL_PATTERN).cast(pa.int64()),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": np.bincount(
            doc_indices[_in_repeated_window(words, doc_indices)], minlength=len(texts)
        ),
    }


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.not_equal(pc.ascii_ltrim_whitespace(lines.flatten()), "")
    doc_indices = pc.list_parent_indices(lines).filter(has_word).to_numpy()
    keys = np.sort(doc_indices << 32 | factorize(lines.flatten().filter(has_word)))
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(texts))


def _in_repeated_window(words: pa.Array, doc_indices: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by a five-word window that repeats within its document.

    Collision-free window IDs are built from pairs of shorter windows: 1, 2, 4 and then 5 words.
    Word IDs include the document index, so a window spanning two documents never matches another.
    """
    window_ids = factorize(doc_indices << 32 | factorize(words))
    for step in (1, 2, 1):
        window_ids = factorize(window_ids[:-step] << 32 | window_ids[step:])
    starts = np.flatnonzero(np.bincount(window_ids)[window_ids] > 1)
    return coverage_mask(starts, starts + 5, len(words))
