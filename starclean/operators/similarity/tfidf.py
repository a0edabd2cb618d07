"""TF-IDF weights for the character unigrams and bigrams of names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, split

from starclean.functions.text import char_bigrams, pad_words
from starclean.operators.joins import lookup_join
from starclean.operators.similarity.names import NAME_COLUMNS, PIECES_FACTOR, spread
from starclean.operators.staging import Staged

# Windows over a name's n-grams, by descending document frequency. All names share this order, so
# equal vectors are summed in the same order and get bit-identical weights.
_NAME_WINDOW_PREFIX = "PARTITION BY first_id, name ORDER BY df DESC, gram ROWS BETWEEN UNBOUNDED PRECEDING AND"
FULL_NAME_WINDOW = f"OVER ({_NAME_WINDOW_PREFIX} UNBOUNDED FOLLOWING)"
CUMULATIVE_GRAM_WINDOW = f"OVER ({_NAME_WINDOW_PREFIX} CURRENT ROW)"


def _grams(names: Staged) -> DataFrame:
    padded = spread(names).withColumn("padded", pad_words("name"))
    return padded.withColumn(
        "grams", concat(split("padded", ""), char_bigrams("padded"))
    )


def fit_vocabulary(names: Staged) -> Staged:
    """Return each ``gram`` with its document frequency ``df`` (source rows containing it) and smoothed ``idf``."""
    occurrences = _grams(names).selectExpr(
        "explode(array_distinct(grams)) AS gram", "row_count"
    )
    doc_frequencies = occurrences.groupBy("gram").agg(F.sum("row_count").alias("df"))
    idf_sql = f"ln({1 + names.metrics['total_rows']}D / (1 + df)) + 1 AS idf"
    return names.bounding(doc_frequencies.selectExpr("*", idf_sql), PIECES_FACTOR)


def gram_scores(names: Staged, vocabulary: Staged) -> DataFrame:
    """Return one row per name and ``gram`` with ``tf``, ``df``, ``idf`` and the unnormalised ``tfidf``.

    Out-of-vocabulary n-grams are ignored.
    """
    counts = (
        _grams(names)
        .selectExpr(*NAME_COLUMNS, "explode(grams) AS gram")
        .groupBy(*NAME_COLUMNS, "gram")
        .count()
    )
    in_vocabulary = lookup_join(
        counts, vocabulary, "gram", "inner", spread_by=NAME_COLUMNS
    )
    return in_vocabulary.selectExpr(
        *NAME_COLUMNS, "gram", "count AS tf", "df", "idf", "count * idf AS tfidf"
    )


def gram_weights(names: Staged, vocabulary: Staged) -> DataFrame:
    """Return one row per name and ``gram`` with ``tf``, ``df`` and the L2-normalised TF-IDF ``weight``."""
    weight_sql = f"tfidf / sqrt(sum(tfidf * tfidf) {FULL_NAME_WINDOW}) AS weight"
    return gram_scores(names, vocabulary).selectExpr(
        *NAME_COLUMNS, "gram", "tf", "df", weight_sql
    )
