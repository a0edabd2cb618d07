"""Running totals that scale to arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from starclean.session import get_parallelism


def with_running_total(
    df: DataFrame,
    output_col: str,
    amount: Column,
    order_cols: Sequence[str],
    group_cols: Sequence[str] = (),
    order_span: int = 2**64,
) -> DataFrame:
    """Add the running total of ``amount`` within each group, excluding the current row. ``df`` is read twice.

    The first of ``order_cols`` should hold integers distributed uniformly over ``order_span`` values, such
    as hashes. That range is split into chunks. One window sums within each chunk and another sums the
    chunk totals, so no window partition has to hold an entire group.
    """
    chunk_width = -(-order_span // (8 * get_parallelism(df.sparkSession)))
    chunked_df = df.withColumns(
        {
            "_chunk": expr(f"{order_cols[0]} div {chunk_width}"),
            "_amount": amount.cast("bigint"),
        }
    )
    chunk_keys = [*group_cols, "_chunk"]

    def sum_preceding(window) -> Column:
        return F.sum("_amount").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col("_amount")

    totals_df = chunked_df.groupBy(*chunk_keys).agg(F.sum("_amount").alias("_amount"))
    offsets_df = totals_df.select(
        *chunk_keys,
        sum_preceding(Window.partitionBy(*group_cols).orderBy("_chunk")).alias(
            "_carried"
        ),
    )
    running_total = col("_carried") + sum_preceding(
        Window.partitionBy(*chunk_keys).orderBy(*order_cols)
    )
    return chunked_df.join(offsets_df, chunk_keys).select(
        *df.columns, running_total.alias(output_col)
    )
