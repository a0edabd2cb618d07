"""Classifier that predicts a product's category from its name.

Features are the name's unigrams and bigrams with accents removed. Each feature votes for the most
common label among its training names, weighted by the feature's purity and frequency. Unlike a
model with a weight per feature and label, this needs only one row per feature regardless of how
many misspelt labels there are, and those rare labels cannot outweigh the real ones.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    regexp_extract_all,
    xxhash64,
)

from starclean.domain import CATEGORY_PLACEHOLDERS
from starclean.functions.text import null_if_placeholder, rule_key, token_sort_key
from starclean.operators.joins import lookup_join
from starclean.operators.staging import Staged, stage

_HOLDOUT_MODULUS = 5

# A feature's purity is smoothed by adding the pseudo-count to its denominator, then raised to _SHARPNESS.
_PRIOR_PSEUDO_COUNT = 2
_SHARPNESS = 4


def category_label(category: Column | str) -> Column:
    """Normalise a category's case, punctuation and word order. Placeholders become null."""
    return null_if_placeholder(token_sort_key(category), CATEGORY_PLACEHOLDERS)


def is_holdout(name: Column | str) -> Column:
    """Check whether a name is in the 20% holdout set. Identical names always fall in the same split."""
    return pmod(xxhash64(name), lit(_HOLDOUT_MODULUS)) == 0


def _extract_features(names_df: DataFrame) -> DataFrame:
    tokens_df = names_df.withColumn(
        "words", regexp_extract_all(rule_key("name"), lit(r"[\p{L}\p{N}]+"), 0)
    )
    # Pair the first word with the start marker '^', because the product type usually comes first.
    bigrams_expr = "transform(words, (word, at) -> coalesce(get(words, at - 1), '^') || ' ' || word)"
    return tokens_df.selectExpr(
        *names_df.columns, f"explode(array_union(words, {bigrams_expr})) AS feature"
    )


@dataclass(frozen=True)
class CategoryModel:
    """Weighted votes per feature, plus the most frequent label as a fallback for names with no known features."""

    votes: Staged
    commonest: str | None

    @classmethod
    def fit(cls, train_df: DataFrame) -> "CategoryModel":
        """Train on ``name`` and ``label`` columns. Each distinct name counts once, however often it was loaded."""
        counts_df = stage(
            train_df.filter("label IS NOT NULL").groupBy("name", "label").count()
        ).frame
        label_counts_df = counts_df.groupBy("label").agg(F.sum("count").alias("rows"))
        majority_label = label_counts_df.selectExpr(
            "min_by(label, struct(-rows, label))"
        ).first()[0]

        name_counts_df = counts_df.groupBy("name").agg(F.sum("count").alias("rows"))
        shares_df = lookup_join(
            counts_df, name_counts_df, "name", spread_by=["label"]
        ).withColumn("share", expr("count / rows"))
        support_df = (
            _extract_features(shares_df)
            .groupBy("feature", "label")
            .agg(expr("round(sum(share), 6) AS names"))
        )
        votes_df = support_df.groupBy("feature").agg(
            expr("min_by(label, struct(-names, label)) AS vote"),
            expr(
                f"pow(max(names) / (sum(names) + {_PRIOR_PSEUDO_COUNT}), {_SHARPNESS}) AS worth"
            ),
        )
        return cls(stage(votes_df), majority_label)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``predicted`` column to a DataFrame with ``id`` and ``name`` columns."""
        votes_df = lookup_join(
            _extract_features(df.select("name").distinct()),
            self.votes,
            "feature",
            "inner",
            spread_by=["name"],
        )
        scores_df = votes_df.groupBy("name", "vote").agg(
            expr("round(sum(worth), 9) AS score")
        )
        predictions_df = scores_df.groupBy("name").agg(
            expr("min_by(vote, struct(-score, vote)) AS predicted")
        )
        predicted = coalesce("predicted", lit(self.commonest)).alias("predicted")
        return lookup_join(df, predictions_df, "name").select(*df.columns, predicted)

    def accuracies(
        self, predictions_df: DataFrame
    ) -> tuple[float | None, float | None]:
        """Return the accuracy of the model and of the majority-class baseline (``commonest``) on labelled rows."""
        accuracy_exprs = (
            avg((col("label") == prediction).cast("int"))
            for prediction in (col("predicted"), lit(self.commonest))
        )
        return tuple(predictions_df.agg(*accuracy_exprs).first())
