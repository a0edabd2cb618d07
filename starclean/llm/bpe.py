"""Byte-level BPE that encodes each distinct pre-token in the corpus only once.

Pre-tokens (called words here) are deduplicated with a shuffle and then encoded. The token ids are joined
back to the documents in two parts to handle skew: frequent words, which make up most of any text, are
broadcast, while all other occurrences are exploded with their positions and go through a shuffle join.
"""

import base64
import heapq
import os
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    expr,
    floor,
    log2,
    sort_array,
    struct,
)

from starclean.llm.columns import (
    KEY_TYPE,
    document_key,
    unique_column_name,
    sanitize_text,
)
from starclean.llm.tokens import (
    MARK,
    OTHER,
    SPACE,
    Characters,
    lengths_to_offsets,
    hash_spans,
    offsets_to_parent_indices,
    expand_ranges,
    raw_bytes,
)
from starclean.llm.workers import (
    Batches,
    blocks,
    make_block_udf,
    map_partition_blocks,
    sum_counts_by_key,
)
from starclean.operators.staging import eager_shuffle_cleanup, store

# The pre-tokenization regex that ``pre_tokenize`` implements.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# A word with fewer occurrences than this costs more to broadcast than to shuffle.
_MIN_FREQUENT_WORD_COUNT = 4

# A word's token ids are packed into one binary value, which is much cheaper for Spark to transfer than an array.
_TOKEN_ID_DTYPE = np.dtype("<i4")
_REPLACEMENT_BYTES = "\ufffd".encode()

Ranks = Mapping[bytes, int]


def load_ranks(filename: str, directory: str | None = None) -> dict[bytes, int]:
    """Load merge ranks from a ``.tiktoken`` file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    with open(
        os.path.join(directory or os.environ["TOKENIZER_DIR"], filename), "rb"
    ) as lines:
        return {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, lines)
        }


def pre_tokenize(texts: pa.Array) -> pa.LargeListArray:
    """Return the matches of ``PATTERN`` in each text as bytes, computed from character classes."""
    characters = Characters.of(texts)
    code_points = np.pad(characters.codes, (0, 3))
    char_classes = np.where(characters.classes == MARK, OTHER, characters.classes)
    is_word_start = np.pad(
        characters.run_starts(char_classes), (0, 3), constant_values=True
    )
    continues_text = np.ones(len(code_points), bool)
    continues_text[characters.bounds] = False

    # The last whitespace character before a word is its own pre-token, except that a plain space prefixes the word.
    last_spaces = np.flatnonzero(
        (char_classes[:-1] == SPACE)
        & (char_classes[1:] != SPACE)
        & continues_text[1 : len(char_classes)]
    )
    is_word_start[last_spaces + 1] = code_points[last_spaces] != ord(" ")
    is_word_start[last_spaces] = True

    apostrophes = np.flatnonzero(is_word_start & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, start=1):
            matches = matches[
                (code_points[matches + offset] == ord(letter))
                & continues_text[matches + offset]
            ]
        is_word_start[matches + 1], is_word_start[matches + len(suffix) + 1] = (
            False,
            True,
        )

    data, _ = raw_bytes(texts)
    word_starts = np.flatnonzero(is_word_start[: len(char_classes) + 1])
    byte_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))[
        word_starts
    ]
    return pa.LargeListArray.from_arrays(
        np.searchsorted(word_starts, characters.bounds),
        _binary_array(data, byte_offsets),
    )


def merge_pairs(word: bytes, ranks: Ranks) -> list[int]:
    """Return a word's token ids by repeatedly merging the lowest-ranked adjacent pair, leftmost first on ties."""
    if word in ranks:
        return [ranks[word]]
    size = len(word)
    ends = list(range(1, size + 1))
    prev_starts = list(range(-1, size))
    merge_heap = [
        (ranks[pair], i, i + 1, i + 2)
        for i in range(size - 1)
        if (pair := word[i : i + 2]) in ranks
    ]
    heapq.heapify(merge_heap)
    while merge_heap:
        _, start, middle, end = heapq.heappop(merge_heap)
        if ends[start] != middle or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if start and (pair := word[prev_starts[start] : end]) in ranks:
            heapq.heappush(merge_heap, (ranks[pair], prev_starts[start], start, end))
        if end < size and (pair := word[start : ends[end]]) in ranks:
            heapq.heappush(merge_heap, (ranks[pair], start, end, ends[end]))
    return [ranks[word[start:end]] for start, end in enumerate(ends) if end]


@dataclass(frozen=True)
class FrequentWords:
    """Broadcast lookup table of frequent words. Slots are 1-based, most frequent first; 0 marks a rare word."""

    words: pa.Array
    ids: pa.Array

    @cached_property
    def _by_hash(self) -> tuple[np.ndarray, np.ndarray]:
        hashes = np.concatenate(
            [hash_spans(*raw_bytes(self.words[rows])) for rows in blocks(self.words)]
        )
        return np.unique(hashes, return_index=True)

    def slots(self, words: pa.Array) -> np.ndarray:
        """Look up each word's slot by hash, comparing bytes to rule out hash collisions."""
        if not len(self.words):
            return np.zeros(len(words), np.int64)
        encoded, (hashes, word_indices) = pc.dictionary_encode(words), self._by_hash
        candidates = word_indices.take(
            np.searchsorted(hashes, hash_spans(*raw_bytes(encoded.dictionary))),
            mode="clip",
        )
        is_frequent = pc.equal(
            self.words.take(candidates), encoded.dictionary
        ).to_numpy(zero_copy_only=False)
        return ((candidates + 1) * is_frequent).take(encoded.indices.to_numpy())

    def layouts(self, texts: pa.Array) -> pa.Array:
        """Return each text's layout: its word slots encoded as varints, about a third of the size of the text."""
        words = pre_tokenize(texts)
        slots = self.slots(words.flatten())
        lengths = 1 + sum(
            (slots >> shift > 0).astype(np.int64) for shift in (7, 14, 21)
        )
        offsets = lengths_to_offsets(lengths)
        varint_bytes = (
            np.repeat(slots, lengths)
            >> 7 * expand_ranges(np.zeros_like(lengths), lengths)
            & 0x7F
        ).astype(np.uint8)
        varint_bytes[offsets[:-1]] |= 0x80
        return _binary_array(varint_bytes, offsets[words.offsets.to_numpy()])

    def assemble(self, layouts: pa.Array, rare_ids: pa.ListArray) -> pa.ListArray:
        """Build each text's token ids from its layout and the packed ids of its rare words, ordered by position."""
        varint_bytes, text_offsets = raw_bytes(layouts)
        varint_starts = np.flatnonzero(varint_bytes & 0x80)
        shifts = 7 * expand_ranges(
            np.zeros_like(varint_starts),
            np.diff(varint_starts, append=len(varint_bytes)),
        )
        slots = np.add.reduceat(
            (varint_bytes & 0x7F).astype(np.int64) << shifts, varint_starts
        )
        is_rare = slots == 0
        combined_ids = pa.concat_arrays(
            [rare_ids.flatten().cast(self.ids.type), self.ids.take(slots[~is_rare] - 1)]
        )
        ordered_ids = combined_ids.take(
            np.where(is_rare, np.cumsum(is_rare), is_rare.sum() + np.cumsum(~is_rare))
            - 1
        )
        data, byte_offsets = raw_bytes(ordered_ids)
        token_offsets = (
            byte_offsets[np.searchsorted(varint_starts, text_offsets)]
            // _TOKEN_ID_DTYPE.itemsize
        )
        return pa.ListArray.from_arrays(
            token_offsets.astype(np.int32), data.view(_TOKEN_ID_DTYPE)
        )


def encode(
    docs_df: DataFrame, ranks: Ranks, broadcast_bytes: int = 32 * 1024 * 1024
) -> DataFrame:
    """Add an ``ids`` column with the text's token ids, without special tokens. Null or empty text gives an empty array.

    ``ranks`` must contain all 256 single bytes. ``broadcast_bytes`` limits the size of the frequent-word
    table and does not affect the output. Duplicate rows are each encoded.

    Texts are never truncated, and empty input gives empty output. Other columns are preserved, including
    nulls, unless they share a name with an output column.
    """
    spark = docs_df.sparkSession
    texts_df = docs_df.select(
        document_key().alias("key"), sanitize_text().alias("text")
    )
    with eager_shuffle_cleanup(spark):
        dictionary_df = store(_build_word_dictionary(texts_df.select("text"), ranks))
        frequent_words_bc = spark.sparkContext.broadcast(
            _select_frequent_words(dictionary_df, broadcast_bytes)
        )
        rare_ids_df = store(_rare_ids(texts_df, dictionary_df, frequent_words_bc))

    key_col, layout_col, rare_ids_col = (
        unique_column_name(docs_df, name) for name in ("_key", "_layout", "_rare_ids")
    )
    layout_udf = make_block_udf(
        spark, lambda block: frequent_words_bc.value.layouts(block), "binary"
    )
    assemble_udf = make_block_udf(
        spark, lambda *arrays: frequent_words_bc.value.assemble(*arrays), "array<int>"
    )
    with_layout_df = docs_df.withColumns(
        {key_col: document_key(), layout_col: layout_udf(sanitize_text())}
    )
    joined_df = with_layout_df.join(
        rare_ids_df.toDF(key_col, rare_ids_col).hint("merge"), key_col, "left"
    )
    return joined_df.withColumn(
        "ids", assemble_udf(layout_col, coalesce(rare_ids_col, array()))
    ).drop(key_col, layout_col, rare_ids_col)


def _build_word_dictionary(texts_df: DataFrame, ranks: Ranks) -> DataFrame:
    """Return each distinct ``word`` with its occurrence count (``uses``) and packed token ``ids``."""
    ranks_bc = texts_df.sparkSession.sparkContext.broadcast(dict(ranks))

    def count_words(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch(
            pc.value_counts(pre_tokenize(batch["text"]).flatten()).flatten(),
            ["word", "uses"],
        )

    def encode_words(words: pa.Array) -> pa.Array:
        merge_ranks = ranks_bc.value
        id_lists = pa.array(
            [merge_pairs(word, merge_ranks) for word in words.to_numpy(False)],
            pa.list_(pa.int32()),
        )
        return _binary_array(
            id_lists.values.to_numpy().astype(_TOKEN_ID_DTYPE),
            id_lists.offsets.to_numpy() * _TOKEN_ID_DTYPE.itemsize,
        )

    counts_df = sum_counts_by_key(texts_df, count_words, "word binary, uses bigint")
    return counts_df.withColumn(
        "ids", make_block_udf(texts_df.sparkSession, encode_words, "binary")("word")
    )


def _select_frequent_words(dictionary_df: DataFrame, max_bytes: int) -> FrequentWords:
    """Select the most frequent words that fit in ``max_bytes``, using at most 256 frequency buckets."""
    bucketed_df = dictionary_df.filter(
        col("uses") >= _MIN_FREQUENT_WORD_COUNT
    ).withColumn("band", floor(4 * log2("uses")))
    sizes = (
        bucketed_df.groupBy("band")
        .agg(expr("sum(length(word) + length(ids) + 32L)"))
        .collect()
    )
    sizes.sort(reverse=True)
    selected_buckets = [
        bucket
        for (bucket, _), total in zip(sizes, np.cumsum([size for _, size in sizes]))
        if total <= max_bytes
    ]
    table = (
        bucketed_df.filter(col("band").isin(selected_buckets))
        .toArrow()
        .sort_by([("uses", "descending"), ("word", "ascending")])
    )
    return FrequentWords(table["word"].combine_chunks(), table["ids"].combine_chunks())


def _rare_ids(
    texts_df: DataFrame, dictionary_df: DataFrame, frequent_words_bc: Broadcast
) -> DataFrame:
    """Return the packed token ids of each document's rare (non-broadcast) words, ordered by position."""

    def explode_rare_words(batches: Batches) -> Batches:
        for batch in batches:
            words = pre_tokenize(batch["text"])
            offsets = words.offsets.to_numpy()
            rare_indices = np.flatnonzero(
                frequent_words_bc.value.slots(words.flatten()) == 0
            )
            doc_indices = offsets_to_parent_indices(offsets)[rare_indices]
            columns = [
                batch["key"].take(doc_indices),
                rare_indices - offsets[doc_indices],
                words.flatten().take(rare_indices),
            ]
            yield pa.record_batch(columns, ["key", "position", "word"])

    rare_words_df = map_partition_blocks(
        texts_df, explode_rare_words, f"key {KEY_TYPE}, position bigint, word binary"
    )
    ordered_ids = sort_array(collect_set(struct("position", "ids")))["ids"]
    return (
        rare_words_df.join(dictionary_df.hint("merge"), "word")
        .groupBy("key")
        .agg(ordered_ids.alias("ids"))
    )


def decode(encoded_df: DataFrame, ranks: Ranks) -> DataFrame:
    """Decode ``ids`` into a binary ``decoded`` column. Null or empty arrays give empty bytes; unknown ids give U+FFFD.

    This is a map-side join against a broadcast table of token bytes, bounded by the vocabulary size. The id
    arrays are never exploded, so no regrouping is needed.
    """
    spark = encoded_df.sparkSession
    id_to_token = dict(zip(ranks.values(), ranks.keys()))
    vocab_bc = spark.sparkContext.broadcast(
        pa.array(
            [
                id_to_token.get(token_id, _REPLACEMENT_BYTES)
                for token_id in range(max(id_to_token) + 2)
            ]
        )
    )

    def decode_ids(id_lists: pa.ListArray) -> pa.Array:
        unknown_id = len(vocab_bc.value) - 1
        flat_ids = id_lists.flatten().fill_null(-1).to_numpy()
        data, offsets = raw_bytes(
            vocab_bc.value.take(
                np.where(flat_ids < 0, unknown_id, np.minimum(flat_ids, unknown_id))
            )
        )
        return _binary_array(
            data, offsets[lengths_to_offsets(id_lists.value_lengths().to_numpy())]
        )

    token_ids = coalesce(col("ids").cast("array<int>"), array())
    return encoded_df.withColumn(
        "decoded", make_block_udf(spark, decode_ids, "binary")(token_ids)
    )


def _binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
