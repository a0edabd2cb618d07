"""Exact top-k BM25 search. Queries are broadcast in blocks to avoid shuffling the corpus."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    floor,
    lit,
    nullif,
    posexplode,
    size,
    sort_array,
    spark_partition_id,
    xxhash64,
)

from starclean.llm.columns import MAX_ID, document_key, sanitize_text
from starclean.llm.ranking import with_running_total
from starclean.llm.tokens import (
    lengths_to_offsets,
    run_start_mask,
    hash_terms,
    offsets_to_parent_indices,
)
from starclean.llm.wand import MAX_DOCS, ShardIndex
from starclean.llm.workers import (
    Batches,
    to_list_array,
    make_block_udf,
    map_partition_blocks,
    to_struct_array,
    sum_counts_by_key,
)
from starclean.operators.staging import stage_large, store, union_all
from starclean.session import run_concurrently

# Term scores are rounded up to a multiple of this so that identical documents tie exactly across shards.
SCORE_UNIT = 2.0**-30

# Each task searches several shards sequentially so that score thresholds from the first prune the rest.
_SHARDS_PER_TASK = 4

# Merge fan-in: the number of tasks whose hits are combined in each first-level group.
_MERGED_TASKS = 1_000

# A hit's cost is its negated score, so an ascending sort puts the best hits first.
_HITS_SCHEMA = "query bigint, hits array<struct<cost: bigint, id: bigint>>"


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters and the corpus-wide statistics shared by all shards."""

    k1: float
    b: float
    n_docs: int
    mean_length: float

    def idf(self, doc_freqs: np.ndarray) -> np.ndarray:
        return np.log1p((self.n_docs - doc_freqs + 0.5) / (doc_freqs + 0.5))

    def units(
        self, idf: np.ndarray, term_freq: np.ndarray, doc_length: np.ndarray
    ) -> np.ndarray:
        length_norm = self.k1 * (1 - self.b + self.b * doc_length / self.mean_length)
        return np.ceil(
            idf * term_freq * (self.k1 + 1) / (term_freq + length_norm) / SCORE_UNIT
        ).astype(np.int64)


@dataclass(frozen=True)
class QueryBlock:
    """Queries in CSR layout: ``terms[bounds[i]:bounds[i + 1]]`` holds the ``vocabulary`` indices of query ``numbers[i]``."""

    numbers: np.ndarray
    bounds: np.ndarray
    terms: np.ndarray
    vocabulary: np.ndarray
    idf: np.ndarray


def search_top_k(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 10,
    k1: float = 1.2,
    b: float = 0.75,
    block_terms: int = 5_000_000,
    shard_postings: int = 3_000_000,
) -> DataFrame:
    """Return the top ``k`` documents for each row of ``queries`` (``query_id``, ``text``).

    The output columns are ``query_id``, ``rank`` (1-based), ``doc_id`` and ``score``. Terms are lowercased
    alphanumeric runs identified by 64-bit hashes, and each distinct query term counts once. A hit must
    share at least one term with the query, so empty and null texts never match, although they are
    included in the document count. Ties are broken by ascending id, nulls last. Duplicate documents
    are returned as separate hits; duplicate queries are deduplicated.

    ``block_terms`` limits the query terms per broadcast, and ``shard_postings`` limits the size of a task's
    in-memory index. Each limit can be exceeded by at most one text or batch, and neither affects results.

    Texts are never truncated and other columns are ignored. The result is empty if either input
    is empty.
    """
    corpus = docs.select(
        document_key()["id"].alias("id"), sanitize_text().alias("text")
    )
    n_docs, term_counts, indexed_queries = run_concurrently(
        docs.sparkSession,
        docs.count,
        lambda: stage_large(
            _term_counts(corpus), length=F.sum("uses"), postings=F.sum("docs")
        ),
        lambda: stage_large(_index_queries(queries), last=F.max("query")),
    )
    bm25 = Bm25(k1, b, n_docs, (term_counts.metrics["length"] or 1) / max(n_docs, 1))
    n_tasks = (term_counts.metrics["postings"] or 0) // (
        _SHARDS_PER_TASK * shard_postings
    )
    corpus = corpus.coalesce(
        max(n_tasks, docs.sparkSession.sparkContext.defaultParallelism)
    )

    def search_block(start: int) -> DataFrame:
        block_queries = indexed_queries.frame.where(
            col("query").between(start, start + block_terms - 1)
        )
        block = docs.sparkSession.sparkContext.broadcast(
            _build_query_block(block_queries, term_counts.frame, bm25)
        )
        partition_hits = map_partition_blocks(
            corpus,
            lambda batches: _search_partition(
                batches, block.value, bm25, k, shard_postings
            ),
            _HITS_SCHEMA,
        )
        merged = store(_merge_hits(partition_hits, k))
        block.destroy()
        return merged

    hits = union_all(
        search_block(start)
        for start in range(0, (indexed_queries.metrics["last"] or 0) + 1, block_terms)
    )
    ranked = hits.join(indexed_queries.frame, "query").select(
        "query_id", posexplode("hits").alias("place", "hit")
    )
    return ranked.select(
        "query_id",
        (col("place") + 1).alias("rank"),
        nullif("hit.id", lit(MAX_ID)).alias("doc_id"),
        (col("hit.cost") * -SCORE_UNIT).alias("score"),
    )


def _term_frequencies(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct term hashes, plus the text index, term index and frequency of each (text, term) pair."""
    tokens = hash_terms(pc.utf8_lower(texts))
    terms, hashes = pd.factorize(tokens.values.view(np.int64))
    keys = np.sort(tokens.owners << 32 | terms)
    run_starts = np.flatnonzero(run_start_mask(keys))
    return (
        hashes,
        keys[run_starts] >> 32,
        keys[run_starts] & 0xFFFFFFFF,
        np.diff(run_starts, append=len(keys)),
    )


def _term_counts(corpus: DataFrame) -> DataFrame:
    """Compute each term's document frequency (``docs``) and total occurrence count (``uses``)."""

    def count_batch_terms(batch: pa.RecordBatch) -> pa.RecordBatch:
        hashes, _, terms, frequencies = _term_frequencies(batch["text"])
        occurrences = np.bincount(terms, frequencies).astype(np.int64)
        return pa.record_batch(
            {"term": hashes, "docs": np.bincount(terms), "uses": occurrences}
        )

    return sum_counts_by_key(
        corpus.select("text"),
        count_batch_terms,
        "term bigint, docs bigint, uses bigint",
    )


def _index_queries(queries: DataFrame) -> DataFrame:
    """Tokenize the distinct queries and number them by a running total of term counts, plus one per query."""

    def extract_distinct_terms(texts: pa.Array) -> pa.Array:
        hashes, text_indices, terms, _ = _term_frequencies(texts)
        return to_list_array(hashes[terms], text_indices, len(texts))

    terms = make_block_udf(
        queries.sparkSession, extract_distinct_terms, "array<bigint>"
    )("text")
    distinct = queries.select("query_id", sanitize_text().alias("text")).distinct()
    tokenized = store(
        distinct.select(
            "query_id", xxhash64("query_id", "text").alias("draw"), terms.alias("terms")
        )
    )
    return with_running_total(tokenized, "query", size("terms") + 1, ["draw"]).drop(
        "draw"
    )


def _build_query_block(
    queries: DataFrame, term_counts: DataFrame, bm25: Bm25
) -> QueryBlock:
    query_terms = queries.select(explode("terms").alias("term")).distinct()
    vocabulary = (
        query_terms.join(term_counts, "term", "left")
        .select("term", coalesce("docs", lit(0)).alias("docs"))
        .toArrow()
    )
    query_table = queries.select("query", "terms").toArrow()
    return QueryBlock(
        query_table["query"].to_numpy(),
        lengths_to_offsets(pc.list_value_length(query_table["terms"]).to_numpy()),
        pc.index_in(
            pc.list_flatten(query_table["terms"]), vocabulary["term"]
        ).to_numpy(),
        vocabulary["term"].to_numpy(),
        bm25.idf(vocabulary["docs"].to_numpy()),
    )


def _iter_shards(
    batches: Batches, block: QueryBlock, bm25: Bm25, max_postings: int
) -> Iterator[tuple]:
    """Yield the document ids and inverted index of each shard. Only terms that appear in a query are indexed."""
    vocabulary = pd.Index(block.vocabulary)
    chunks = []
    n_docs = 0
    n_postings = 0
    for batch in batches:
        if chunks and (n_postings >= max_postings or n_docs + len(batch) > MAX_DOCS):
            yield _build_shard(chunks, len(vocabulary))
            n_docs = n_postings = 0
        hashes, text_indices, terms, frequencies = _term_frequencies(batch["text"])
        lengths = np.bincount(text_indices, frequencies, len(batch))
        terms = vocabulary.get_indexer(hashes).astype(np.int32)[terms]
        text_indices = text_indices[terms >= 0]
        frequencies = frequencies[terms >= 0]
        terms = terms[terms >= 0]
        scores = bm25.units(block.idf[terms], frequencies, lengths[text_indices])
        chunks.append(
            (
                np.array(batch["id"]),
                lengths,
                terms,
                (text_indices + n_docs).astype(np.int32),
                scores,
            )
        )
        n_docs = n_docs + len(batch)
        n_postings = n_postings + len(terms)
    if chunks:
        yield _build_shard(chunks, len(vocabulary))


def _build_shard(chunks: list[tuple], n_terms: int) -> tuple[np.ndarray, ShardIndex]:
    """Build a shard and clear ``chunks``. Documents are ordered by length to tighten the block-max score bounds."""
    ids, lengths, terms, docs, scores = (
        np.concatenate(column) for column in zip(*chunks)
    )
    chunks.clear()
    by_length = np.argsort(lengths)
    return ids[by_length], ShardIndex(
        terms, np.argsort(by_length).astype(np.int32)[docs], scores, n_terms, len(ids)
    )


def _search_partition(
    batches: Batches, block: QueryBlock, bm25: Bm25, k: int, max_postings: int
) -> Batches:
    """Yield the top ``k`` hits per query within one partition. Score thresholds carry over between shards."""
    top_hits = [np.zeros((2, 0), np.int64)] * len(block.numbers)
    for ids, index in _iter_shards(batches, block, bm25, max_postings):
        for query, (start, end) in enumerate(pairwise(block.bounds.tolist())):
            costs = top_hits[query][0]
            docs, scores = index.search(
                block.terms[start:end], k, -costs[-1] if len(costs) == k else None
            )
            if len(docs):
                hits = np.concatenate([top_hits[query], [-scores, ids[docs]]], axis=1)
                top_hits[query] = hits[:, np.lexsort(hits[::-1])[:k]]
        del index
    if top_hits:
        costs, ids = np.concatenate(top_hits, axis=1)
        query_indices = offsets_to_parent_indices(
            lengths_to_offsets([hits.shape[1] for hits in top_hits])
        )
        hits = to_list_array(
            to_struct_array(cost=costs, id=ids), query_indices, len(top_hits)
        )
        yield pa.record_batch({"query": block.numbers, "hits": hits})


def _merge_hits(partition_hits: DataFrame, k: int) -> DataFrame:
    """Merge hits into the top ``k`` per query, aggregating in two levels so that no group collects from every task."""
    top_hits = F.slice(sort_array(flatten(collect_list("hits"))), 1, k).alias("hits")
    grouped = partition_hits.withColumn(
        "part", floor(spark_partition_id() / _MERGED_TASKS)
    )
    return grouped.groupBy("query", "part").agg(top_hits).groupBy("query").agg(top_hits)
