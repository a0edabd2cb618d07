"""Global running aggregates and row numbers, computed without an unpartitioned window."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, row_number

from starclean.operators.staging import create_literal_df, stage

# Ids in the same block differ only in these low bits, so a block has at most 2**16 rows.
_BLOCK_BITS = 16
_MAX_BUCKETS = 10_000


def with_preceding_max(df: DataFrame, order: str, value: str, name: str) -> DataFrame:
    """Add the maximum ``value`` over all strictly preceding rows, sorted by the unique integer column ``order``.

    The window is partitioned into blocks of adjacent ids. The maximum over preceding blocks is
    computed recursively from the per-block maxima, which takes at most four levels for 64-bit ids.
    """
    # Flip the sign bit so that negative and positive ids keep their order and eventually reduce to one block.
    blocked = df.selectExpr(
        "*",
        f"shiftrightunsigned(bigint({order}) ^ shiftleft(1L, 63), {_BLOCK_BITS}) AS _block",
    )
    preceding_max_sql = f"""max({value})
        OVER (PARTITION BY _block ORDER BY {order} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    block_maxima = stage(
        blocked.groupBy("_block").agg(F.max(value)).toDF("position", "maximum")
    )
    if block_maxima.rows > 1:
        prefix_maxima = with_preceding_max(
            block_maxima.frame, "position", "maximum", "carried"
        )
        blocked = blocked.join(
            prefix_maxima.selectExpr("position AS _block", "carried AS _carried"),
            "_block",
        )
        preceding_max_sql = f"greatest({preceding_max_sql}, _carried)"
    return blocked.selectExpr(*df.columns, f"{preceding_max_sql} AS {name}")


def with_consecutive_ids(
    df: DataFrame, bucket: Column, order: list[str], name: str, after: int = 0
) -> DataFrame:
    """Assign consecutive ids starting at ``after + 1``, sorted by ascending ``bucket`` and then ``order``.

    ``bucket`` must be a non-null integer with at most 10,000 distinct values. Each bucket is processed
    by a single task, so rows should be evenly distributed to avoid skew. ``df`` is scanned twice.
    """
    bucketed = df.withColumn("_bucket", bucket.cast("bigint"))
    bucket_sizes = sorted(bucketed.groupBy("_bucket").count().take(_MAX_BUCKETS + 1))
    if len(bucket_sizes) > _MAX_BUCKETS:
        raise ValueError(f"rows can be numbered in at most {_MAX_BUCKETS} buckets")
    offsets = zip(
        (key for key, _ in bucket_sizes),
        accumulate((size for _, size in bucket_sizes), initial=after),
    )
    offsets_df = create_literal_df(
        df.sparkSession, offsets, {"_bucket": "bigint", "_offset": "bigint"}
    )
    row_id = col("_offset") + row_number().over(
        Window.partitionBy("_bucket").orderBy(*order)
    )
    return bucketed.join(broadcast(offsets_df), "_bucket").select(
        *df.columns, row_id.alias(name)
    )
