"""Approximate cosine similarity join using weighted MinHash locality-sensitive hashing (LSH).

Each hash function consistently samples one of a name's n-grams with probability proportional to its
squared weight, so names with similar vectors are likely to sample the same n-gram (Moulton and Jiang
2018). Candidates that agree on every hash in a band are scored exactly, so there are no false positives.
Whether a pair is found depends only on its two vectors, not on the number of names.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, expr, sort_array

from starclean.operators.similarity.cosine import CosineIndex
from starclean.operators.similarity.tfidf import fit_vocabulary, gram_scores
from starclean.operators.staging import Staged, materialize
from starclean.session import run_concurrently


def approximate_pairs(
    names: Staged, threshold: float, num_bands: int = 64, band_size: int = 5
) -> DataFrame:
    """Return a high-recall subset of ``CosineIndex.pairs``, with exact ``cosine`` scores.

    At a cosine of 0.75, just over half of the hashes agree and the defaults give over 95% recall. Recall
    increases with similarity. A lower threshold needs a larger ``num_bands`` or a smaller ``band_size``.
    """
    vocabulary = fit_vocabulary(names)
    index, signatures = run_concurrently(
        names.frame.sparkSession,
        lambda: CosineIndex.build(names, threshold, vocabulary),
        lambda: materialize(
            _band_signatures(gram_scores(names, vocabulary), num_bands, band_size)
        ),
    )
    return index.pairs_sharing(signatures)


def _band_signatures(scores: DataFrame, num_bands: int, band_size: int) -> DataFrame:
    """Compute the LSH band signatures of each name.

    Each hash selects the n-gram with the smallest exponential draw, using its squared weight as the rate.
    """
    uniform_sql = (
        "(shiftrightunsigned(xxhash64(gram_hash, band, {}), 12) + 0.5D) / pow(2, 52)"
    )
    minhashes = (
        f"min_by(gram_hash, -ln({uniform_sql.format(seed)}) / (tfidf * tfidf))"
        for seed in range(band_size)
    )
    banded = scores.selectExpr(
        "name",
        "xxhash64(gram) AS gram_hash",
        "tfidf",
        f"explode(sequence(1, {num_bands})) AS band",
    )
    signatures = banded.groupBy("name", "band").agg(
        expr(f"xxhash64(band, {', '.join(minhashes)}) AS signature")
    )
    return signatures.groupBy("name").agg(
        sort_array(collect_set("signature")).alias("signatures")
    )
