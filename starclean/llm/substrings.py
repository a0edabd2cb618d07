"""Exact substring deduplication: remove long word sequences that occur earlier in the corpus.

Matching every document against every shard's index would be quadratic, so shards are partitioned by
content. Each word window has an anchor, the minimum hash of its shorter n-grams (a minimizer, Roberts
et al. 2004), and consecutive windows with the same anchor form a passage. Identical windows share an
anchor, so a passage is only searched in the FM-index of its anchor's shard, or skipped if the anchor is unique.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    count_distinct,
    expr,
    sort_array,
    struct,
    xxhash64,
)

from starclean.llm.columns import (
    KEY_TYPE,
    document_key,
    unique_column_name,
    sanitize_text,
    with_struct_fields,
)
from starclean.llm.fm_index import FmIndex, Sequences
from starclean.llm.tokens import (
    Hashes,
    lengths_to_offsets,
    run_start_mask,
    hash_spans,
    join_words,
    factorize,
    expand_ranges,
    raw_bytes,
    split_words,
)
from starclean.llm.workers import (
    Batches,
    make_block_udf,
    map_partition_blocks,
    to_struct_array,
)
from starclean.operators.joins import lookup_join
from starclean.operators.staging import (
    Staged,
    eager_shuffle_cleanup,
    stage,
    stage_large,
    store,
)
from starclean.session import get_parallelism

_KEY_FIELD = f"key {KEY_TYPE}"

# Lower bound on the shard size when shrinking shards to give every task one.
_MIN_SHARD_WORDS = 20_000


def remove_repeated_spans(
    docs: DataFrame, window: int = 20, shard_words: int = 300_000
) -> DataFrame:
    """Remove every sequence of ``window`` words that has an earlier occurrence.

    An occurrence is earlier if, in the original input, it starts in a document with a smaller id or at
    a lower offset in the same document. Adds ``n_words``, ``n_removed``, the ``removed`` spans (``start``
    and exclusive ``end`` word offsets) and ``kept_text``, the remaining words joined with spaces. Null text
    has no words. Null ids sort last, texts with the same id are ordered by hash, and duplicate rows count
    as one document and get the same result. ``shard_words`` is the target shard size and never affects results.

    Texts are never truncated, and empty input produces an empty DataFrame. Other columns are preserved,
    including nulls, unless overwritten by an output column of the same name.
    """
    key_col = unique_column_name(docs, "_key")
    spans_col = unique_column_name(docs, "_spans")
    repeated_spans = find_repeated_spans(docs, window, shard_words).toDF(
        key_col, spans_col
    )
    joined = docs.withColumn(key_col, document_key()).join(
        repeated_spans, key_col, "left"
    )
    removed = coalesce(spans_col, array())
    remove_udf = make_block_udf(
        docs.sparkSession,
        _remove_spans,
        "n_words bigint, n_removed bigint, kept_text string",
    )
    return (
        with_struct_fields(joined, remove_udf(sanitize_text(), removed))
        .withColumn("removed", removed)
        .drop(key_col, spans_col)
    )


def find_repeated_spans(
    docs: DataFrame, window: int = 20, shard_words: int = 300_000
) -> DataFrame:
    """Return the ``key`` and the sorted, disjoint word ``spans`` of each document that contains repeated text."""
    texts = docs.select(document_key().alias("key"), sanitize_text().alias("text"))
    with eager_shuffle_cleanup(docs.sparkSession):
        passages = stage_large(
            _find_candidate_passages(texts, window), words=F.sum("words")
        )
        shards = _assign_salted_shards(passages, window, shard_words).groupBy(
            "shard", "salt"
        )
        spans = shards.applyInArrow(
            lambda shard: _search_shard(shard, window),
            f"{_KEY_FIELD}, start int, end int",
        )
        # Spans from different windows sort the same by start as by end, so merging only compares adjacent spans.
        merge_expr = """zip_with(
            filter(runs, (run, i) -> coalesce(get(runs, i - 1).end < run.start, true)),
            filter(runs, (run, i) -> coalesce(run.end < get(runs, i + 1).start, true)),
            (opening, closing) -> named_struct('start', opening.start, 'end', closing.end))"""
        sorted_spans = spans.groupBy("key").agg(
            sort_array(collect_set(struct("start", "end"))).alias("runs")
        )
        return store(sorted_spans.select("key", expr(merge_expr).alias("spans")))


def _find_candidate_passages(texts: DataFrame, window: int) -> DataFrame:
    """Return ``anchor``, ``key``, ``start``, ``words`` and ``text`` for passages whose anchor occurs more than once."""

    def locate(batches: Batches) -> Batches:
        return (_locate_passages(batch, window) for batch in batches)

    passages = store(
        map_partition_blocks(
            texts,
            locate,
            f"{_KEY_FIELD}, anchor bigint, start int, words int, uses int",
        )
    )
    repeated_anchors = (
        passages.groupBy("anchor")
        .agg(F.sum("uses").alias("uses"))
        .filter("uses > 1")
        .select("anchor")
    )
    candidates = lookup_join(
        passages,
        stage_large(repeated_anchors),
        "anchor",
        "left_semi",
        spread_by=["key", "start"],
    )
    spans = candidates.groupBy("key").agg(
        expr("sort_array(collect_set((start, start + words AS end, anchor))) AS cuts")
    )
    schema = f"anchor bigint, {_KEY_FIELD}, start int, words int, text string"
    return map_partition_blocks(
        texts.join(spans, "key"),
        lambda batches: map(_extract_passages, batches),
        schema,
    )


def _span_word_indices(spans: pa.ListArray, text_indices: np.ndarray) -> np.ndarray:
    """Convert per-text spans to indices into the batch's flattened word array."""
    starts, ends = (spans.flatten().field(name).to_numpy() for name in ("start", "end"))
    return expand_ranges(
        np.searchsorted(text_indices, pc.list_parent_indices(spans).to_numpy())
        + starts,
        ends - starts,
    )


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    words, text_indices = split_words(texts)
    removed_indices = _span_word_indices(spans, text_indices)
    keep_mask = np.ones(len(words), bool)
    keep_mask[removed_indices] = False
    return to_struct_array(
        n_words=np.bincount(text_indices, minlength=len(texts)),
        n_removed=np.bincount(text_indices[removed_indices], minlength=len(texts)),
        kept_text=join_words(
            words.filter(keep_mask),
            np.searchsorted(text_indices[keep_mask], np.arange(len(texts) + 1)),
        ),
    )


def _extract_passages(batch: pa.RecordBatch) -> pa.RecordBatch:
    words, text_indices = split_words(batch["text"])
    starts, ends, anchors = batch["cuts"].flatten().flatten()
    lengths = pc.subtract(ends, starts)
    texts = join_words(
        words.take(_span_word_indices(batch["cuts"], text_indices)),
        lengths_to_offsets(lengths.to_numpy()),
    )
    keys = batch["key"].take(pc.list_parent_indices(batch["cuts"]))
    return pa.record_batch(
        {
            "anchor": anchors,
            "key": keys,
            "start": starts,
            "words": lengths,
            "text": texts,
        }
    )


def _locate_passages(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Split texts into passages. ``uses`` counts the distinct anchor positions across a passage's windows."""
    ngram_size = max(window // 3, 1)
    ngrams_per_window = window - ngram_size + 1
    words, text_indices = split_words(batch["text"])
    ngrams = Hashes(hash_spans(*raw_bytes(words)), text_indices).grams(
        tuple(range(ngram_size))
    )
    ngram_offsets = np.searchsorted(ngrams.owners, np.arange(len(batch) + 1))
    windows = expand_ranges(
        ngram_offsets[:-1],
        np.maximum(np.diff(ngram_offsets) - ngrams_per_window + 1, 0),
    )
    anchor_positions = (
        windows
        + sliding_window_view(
            np.pad(ngrams.values, (0, ngrams_per_window)), ngrams_per_window
        ).argmin(axis=1)[windows]
    )
    anchors = ngrams.values[anchor_positions]
    text_indices = ngrams.owners[windows]

    # The anchor never changes in a text that repeats a single n-gram, so also cap the passage length.
    indices = np.arange(len(windows))
    is_start = (
        indices
        - np.maximum.accumulate(
            indices * (run_start_mask(anchors) | run_start_mask(text_indices))
        )
    ) % ngrams_per_window == 0
    starts = np.flatnonzero(is_start)
    return pa.record_batch(
        {
            "key": batch["key"].take(text_indices[starts]),
            "anchor": anchors[starts].view(np.int64),
            "start": (windows[starts] - ngram_offsets[text_indices[starts]]).astype(
                np.int32
            ),
            "words": (np.diff(starts, append=len(windows)) + window - 1).astype(
                np.int32
            ),
            "uses": np.add.reduceat(
                is_start | run_start_mask(anchor_positions), starts, dtype=np.int32
            ),
        }
    )


def _assign_salted_shards(passages: Staged, window: int, shard_words: int) -> DataFrame:
    """Assign each passage a ``shard`` and ``salt`` so that no group greatly exceeds the target shard size.

    Hot anchors, which have too many distinct passages, are split into windows that are sharded individually.
    Shards skewed by duplicates are salted, and each passage's earliest occurrence is replicated to every salt.
    """
    n_words = passages.metrics["words"] or 0
    n_tasks = get_parallelism(passages.frame.sparkSession)
    shard_words = min(shard_words, max(n_words // n_tasks, _MIN_SHARD_WORDS))
    distinct_counts = passages.frame.groupBy("anchor").agg(
        count_distinct(xxhash64("text")).alias("texts")
    )
    hot_anchors = distinct_counts.filter(
        col("texts") * window * 8 > shard_words
    ).selectExpr("anchor", "true AS is_crowded")
    windows_expr = f"""transform(sequence(0, words - {window}), step -> named_struct('start', start + step,
        'words', {window}, 'text', array_join(slice(split(text, ' '), step + 1, {window}), ' ')))"""
    shard_expr = f"pmod(if(is_crowded, xxhash64(text), xxhash64(anchor)), {n_words // shard_words + 1}) AS shard"
    sharded = (
        lookup_join(passages.frame, hot_anchors, "anchor", spread_by=["key", "start"])
        .selectExpr(
            "anchor",
            "is_crowded",
            "key",
            f"inline(if(is_crowded, {windows_expr}, array((start, words, text))))",
        )
        .selectExpr(shard_expr, "key", "start", "words", "text")
    )
    salt_counts = sharded.groupBy("shard").agg(
        ceil(F.sum("words") / (2 * shard_words)).alias("salts")
    )
    skewed_shards = stage(salt_counts.filter("salts > 1"))

    with_salt_counts = lookup_join(
        sharded, skewed_shards, "shard", spread_by=["key", "start"]
    )
    salt_expr = "pmod(xxhash64(key, start), coalesce(salts, 1)) AS salt"
    salted = with_salt_counts.selectExpr("shard", salt_expr, "key", "start", "text")
    if not skewed_shards.rows:
        return salted
    earliest = (
        with_salt_counts.filter("salts > 1")
        .groupBy("shard", "salts", "text")
        .agg(expr("min((key, start)) AS place"))
    )
    return salted.union(
        earliest.selectExpr(
            "shard", "explode(sequence(0L, salts - 1))", "place.*", "text"
        )
    )


def _search_shard(passages: pa.Table, window: int) -> pa.Table:
    """Return repeated spans of at least ``window`` words, using an FM-index of each passage's earliest occurrence."""
    words, passage_indices = split_words(passages["text"].combine_chunks())
    lengths = np.bincount(passage_indices)
    start_positions = (
        _document_ranks(passages.flatten()) << 32 | passages["start"].to_numpy()
    )
    sequences = Sequences(
        factorize(words) + 1,
        expand_ranges(start_positions, lengths),
        lengths_to_offsets(lengths),
    )

    order = np.argsort(start_positions)
    earliest = order[
        np.unique(
            factorize(passages["text"].combine_chunks())[order], return_index=True
        )[1]
    ]
    index = FmIndex(sequences.take(earliest), alphabet=sequences.symbols.max() + 1)

    hits = np.flatnonzero(index.matching_statistics(sequences) >= window)
    is_start = run_start_mask(hits - np.arange(len(hits))) | run_start_mask(
        passage_indices[hits]
    )
    first_hits = hits[is_start]
    last_hits = hits[np.roll(is_start, -1)]
    positions = sequences.places.astype(np.int32)
    keys = passages["key"].take(passage_indices[first_hits])
    return pa.table(
        {
            "key": keys,
            "start": positions[first_hits],
            "end": positions[last_hits] + window,
        }
    )


def _document_ranks(passages: pa.Table) -> np.ndarray:
    ids = passages["key.id"].to_numpy()
    hashes = passages["key.text_hash"].to_numpy()
    order = np.lexsort((hashes, ids))
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(run_start_mask(ids[order]) | run_start_mask(hashes[order]))
    return ranks
