"""Near-duplicate detection using SimHash (Charikar 2002) and meet-in-the-middle Hamming ball hashing.

Two fingerprints within a given Hamming radius are both within half that radius, rounded up, of a third
value. Each distinct fingerprint is therefore exploded into all variants within half the radius, and
only fingerprints that share a variant are compared.
"""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    explode,
    expr,
    first,
    from_json,
    lit,
)

from starclean.llm.columns import document_key, unique_column_name, sanitize_text
from starclean.llm.tokens import expand_ranges, raw_bytes, split_words
from starclean.llm.workers import make_block_udf
from starclean.operators.graphs import connected_components
from starclean.operators.joins import lookup_join
from starclean.operators.remap import remap
from starclean.operators.staging import store

SEED = 42

_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def fingerprint(spark: SparkSession, shingle_words: int = 3) -> Column:
    """Return the 64-bit SimHash of ``text`` as a signed integer column.

    ASCII letters are lowercased. Each shingle of ``shingle_words`` words, or the whole text if shorter,
    is joined with spaces and hashed with XXH64. A bit is set if it is set in more than half of the
    hashes, so ties resolve to 0 and a text with no words has fingerprint 0.
    """
    return make_block_udf(
        spark,
        lambda texts: _majority_bits(*_shingle_hashes(texts, shingle_words)),
        "bigint",
    )(sanitize_text())


def _shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes in text order, and the shingle count per text."""
    words, text_indices = split_words(pc.ascii_lower(texts))
    word_bytes, offsets = raw_bytes(pc.binary_replace_slice(words, 0, 0, " "))
    n_words = np.bincount(text_indices, minlength=len(texts))
    widths = np.minimum(n_words, shingle_words)
    n_shingles = np.where(n_words > 0, n_words - widths + 1, 0)
    starts = expand_ranges(np.cumsum(n_words) - n_words, n_shingles)
    spans = zip(
        (offsets[starts] + 1).tolist(),
        offsets[starts + np.repeat(widths, n_shingles)].tolist(),
    )
    data = word_bytes.tobytes()
    digest = xxhash.xxh64_intdigest
    return (
        np.array([digest(data[start:end], SEED) for start, end in spans], "<u8"),
        n_shingles,
    )


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> pa.Array:
    row_offsets = np.repeat(np.arange(len(counts)) * 256, counts)
    bit_counts = [
        np.bincount(row_offsets + byte_column, minlength=256 * len(counts)).reshape(
            -1, 256
        )
        @ _BITS_OF_BYTE
        for byte_column in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return pa.array(
        np.packbits(
            2 * np.hstack(bit_counts) > counts[:, None], bitorder="little"
        ).view("<i8")
    )


def find_near_duplicate_edges(fingerprints: DataFrame, radius: int = 2) -> DataFrame:
    """Return edges (``a``, ``b``) sufficient to connect all distinct ``fingerprint`` values within ``radius`` bits.

    The number of fingerprints sharing a variant is bounded by the Hamming ball size: 65 for a radius
    of 2. Each is paired only with the fingerprint nearest to the variant, and pairs beyond ``radius``
    are dropped. This preserves connected components, because any two fingerprints within the radius
    share a variant whose nearest fingerprint is within the radius of both.
    """
    bit_flips = [
        bits
        for count in range((radius + 1) // 2 + 1)
        for bits in combinations(range(64), count)
    ]
    masks = np.array(
        [sum(1 << bit for bit in bits) for bits in bit_flips], np.uint64
    ).view(np.int64)
    hamming_ball = from_json(lit(str(masks.tolist())), "array<bigint>")
    variants = fingerprints.select(
        "fingerprint", explode(hamming_ball).alias("mask")
    ).selectExpr("fingerprint ^ mask AS variant", "mask")
    nearest = first("mask").over(
        Window.partitionBy("variant").orderBy(bit_count("mask"), "mask")
    )
    candidates = variants.withColumn("nearest", nearest).filter("mask != nearest")
    endpoints = "variant ^ mask, variant ^ nearest"
    pairs = candidates.selectExpr(
        f"least({endpoints}) AS a", f"greatest({endpoints}) AS b"
    ).distinct()
    return pairs.filter(expr("bit_count(a ^ b)") <= radius)


def cluster_near_duplicates(
    docs: DataFrame, radius: int = 2, shingle_words: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row, dropping other columns.

    ``component_id`` is the smallest id in the row's connected component, including its own, and is null
    only if every id in the component is null. Empty and null texts are treated as duplicates of each other.

    Texts are never truncated and duplicate rows are preserved. Empty input produces an empty
    DataFrame.
    """
    fingerprinted, clusters = _fingerprint_and_cluster(docs, radius, shingle_words)
    duplicate_clusters = clusters.filter("is_shared").select(
        "fingerprint", "component_id"
    )
    joined = lookup_join(
        fingerprinted, duplicate_clusters, "fingerprint", spread_by=["key"]
    )
    return joined.select(
        "doc_id",
        "fingerprint",
        coalesce("component_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, radius: int = 2, shingle_words: int = 3
) -> DataFrame:
    """Keep the row with the smallest id in each cluster, nulls last. Ties between duplicate rows are arbitrary.

    Clusters are the same as in ``cluster_near_duplicates``. All input columns are preserved, regardless
    of their names.
    """
    key_col = unique_column_name(docs, "_key")
    _, clusters = _fingerprint_and_cluster(docs, radius, shingle_words)
    canonical_keys = clusters.filter("key = leader").select(col("key").alias(key_col))
    return (
        docs.withColumn(key_col, document_key())
        .dropDuplicates([key_col])
        .join(canonical_keys, key_col, "left_semi")
        .drop(key_col)
    )


def _fingerprint_and_cluster(
    docs: DataFrame, radius: int, shingle_words: int
) -> tuple[DataFrame, DataFrame]:
    """Return the fingerprint of each row and the cluster assignment of each distinct fingerprint."""
    simhash = fingerprint(docs.sparkSession, shingle_words)
    fingerprinted = store(
        docs.select("doc_id", document_key().alias("key"), simhash.alias("fingerprint"))
    )
    fingerprint_aggs = [
        F.min("key").alias("key"),
        F.min("doc_id").alias("first_id"),
        F.count("*").alias("rows"),
    ]
    distinct = store(fingerprinted.groupBy("fingerprint").agg(*fingerprint_aggs))
    roots = connected_components(find_near_duplicate_edges(distinct, radius))
    with_roots = remap(
        distinct.withColumn("root", col("fingerprint")),
        {"root": roots},
        spread_by=["fingerprint"],
    )
    cluster_aggs = [
        F.min("key").alias("leader"),
        F.min("first_id").alias("component_id"),
        F.sum("rows").alias("size"),
    ]
    duplicate_clusters = (
        with_roots.groupBy("root").agg(*cluster_aggs).filter("size > 1")
    )
    return fingerprinted, lookup_join(
        with_roots, duplicate_clusters, "root", spread_by=["fingerprint"]
    ).selectExpr(
        "fingerprint",
        "component_id",
        "size IS NOT NULL AS is_shared",
        "key",
        "coalesce(leader, key) AS leader",
    )
