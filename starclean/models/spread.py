"""Model that estimates a quote's sell price from its buy price and historical spreads.

The spread, ln(sell / buy), is modelled as the overall median times a product factor and a source
factor. The factors are fitted in turn, each as the median residual ratio left by the others
(Tukey's median polish). Medians are robust to the swapped and mis-scaled prices in raw facts, and
two small factor tables also generalise to unseen product and source combinations.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit, percentile_approx

from starclean.operators.joins import lookup_join
from starclean.operators.staging import Staged, stage

_FITTING_ORDER = ("type_id", "source_id", "type_id")
_PERCENTILE_ACCURACY = 1_000

# With fewer rows, a single bad price could determine the median, so smaller groups keep a factor of 1.
_MIN_ROWS = 3


@dataclass(frozen=True)
class SpreadModel:
    overall: float
    factors: tuple[tuple[str, Staged], ...] = ()

    @classmethod
    def fit(cls, history_df: DataFrame) -> "SpreadModel":
        """Train on facts with positive buy and sell prices. If there are none, the spread defaults to 0."""
        valid_df = history_df.filter("buy_price > 0 AND sell_price > 0")
        spreads_df = valid_df.selectExpr(
            "id",
            *dict.fromkeys(_FITTING_ORDER),
            "ln(sell_price) - ln(buy_price) AS spread",
        )
        model = cls(
            spreads_df.selectExpr(
                f"coalesce(percentile_approx(spread, 0.5, {_PERCENTILE_ACCURACY}), 0D)"
            ).first()[0]
        )
        for key in _FITTING_ORDER:
            ratios_df = model._with_estimate(spreads_df).selectExpr(
                key, "try_divide(spread, _estimate) AS ratio"
            )
            medians_df = ratios_df.groupBy(key).agg(
                percentile_approx("ratio", 0.5, _PERCENTILE_ACCURACY).alias("_factor"),
                count("ratio").alias("rows"),
            )
            factors = stage(medians_df.filter(f"rows >= {_MIN_ROWS}").drop("rows"))
            model = cls(model.overall, (*model.factors, (key, factors)))
        return model

    def _with_estimate(self, facts_df: DataFrame) -> DataFrame:
        estimates_df = facts_df.withColumn("_estimate", lit(self.overall))
        for key, factors in self.factors:
            estimates_df = lookup_join(estimates_df, factors, key, census=facts_df)
            estimates_df = estimates_df.selectExpr(
                *facts_df.columns, "_estimate * coalesce(_factor, 1) AS _estimate"
            )
        return estimates_df

    def predict(self, facts_df: DataFrame) -> DataFrame:
        """Add ``predicted_sell`` and ``baseline_sell`` columns. The baseline uses only the overall spread."""
        estimates_df = self._with_estimate(facts_df).withColumn(
            "_sell", expr("buy_price * exp(_estimate)")
        )
        return estimates_df.selectExpr(
            *facts_df.columns,
            "if(_sell > 0 AND _sell < double('inf'), _sell, buy_price) AS predicted_sell",
            f"buy_price * exp(double('{self.overall!r}')) AS baseline_sell",
        )


def median_errors(predictions_df: DataFrame) -> tuple[float | None, float | None]:
    """Return the median relative error of the model and of the baseline on rows with a positive sell price."""
    prediction_cols = ("predicted_sell", "baseline_sell")
    error_exprs = (
        f"percentile_approx(abs({column} / sell_price - 1), 0.5, {_PERCENTILE_ACCURACY})"
        for column in prediction_cols
    )
    return tuple(
        predictions_df.filter("sell_price > 0").selectExpr(*error_exprs).first()
    )
