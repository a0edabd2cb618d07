"""Deterministic, size-bounded stratified sampling of labelled texts for training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, length, struct, xxhash64

from starclean.llm.columns import sanitize_text
from starclean.llm.ranking import with_running_total
from starclean.operators.staging import store

MAX_LABELS = 1_000

# Per-row overhead added to each text's length, so the character budget also bounds the row count.
_ROW_CHARS = 100


def text_metadata() -> Column:
    """Return a struct of sampling metadata: the text's hash and its character count including row overhead."""
    return struct(
        xxhash64(sanitize_text()).alias("text_hash"),
        (length(sanitize_text()) + _ROW_CHARS).alias("chars"),
    )


def bounded_sample(
    docs: DataFrame, labelled_df: DataFrame, max_chars: int
) -> tuple[DataFrame, list]:
    """Return a sample of distinct, untruncated texts with their ``label``, and the sorted list of labels.

    ``labelled_df`` has a ``label`` column and a ``card`` column from ``text_metadata``; null labels are
    dropped. Each label gets an equal share of ``max_chars`` and exceeds it by at most one text. Texts
    are selected in hash order, so the sample does not depend on partitioning.
    """
    candidates_df = store(
        labelled_df.filter("label IS NOT NULL").select("label", "card.*").distinct()
    )
    labels = sorted(
        label
        for (label,) in candidates_df.select("label").distinct().take(MAX_LABELS + 1)
    )
    if len(labels) > MAX_LABELS:
        raise ValueError(f"a classifier can learn at most {MAX_LABELS} labels")
    cumulative_df = with_running_total(
        candidates_df, "before", col("chars"), ["text_hash"], ["label"]
    )
    selected_df = cumulative_df.filter(col("before") * len(labels) < max_chars).select(
        "text_hash", "label"
    )

    texts_df = docs.select(sanitize_text().alias("text")).withColumn(
        "text_hash", xxhash64("text")
    )
    return (
        texts_df.join(broadcast(selected_df), "text_hash")
        .select("text_hash", "label", "text")
        .distinct(),
        labels,
    )
