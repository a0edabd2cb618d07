"""Equi-joins that keep partitions balanced when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    expr,
    pmod,
    struct,
    xxhash64,
)

from starclean.operators.staging import Staged, stage
from starclean.session import get_parallelism
from starclean.tuning import BROADCAST_BYTES, HOT_KEY_ROWS, TILE_ROWS

# Cap the rows per tile, because a task holds one side of a tile in memory.
_MAX_TILE_ROWS = 100_000


def lookup_join(
    rows: DataFrame,
    table: DataFrame | Staged,
    on: str | Sequence[str],
    how: str = "left",
    *,
    spread_by: Sequence[str] = ("id",),
    census: DataFrame | None = None,
) -> DataFrame:
    """Join a large DataFrame to a lookup table with one or a few rows per join key.

    Measures the table and broadcasts it if it is small enough; otherwise falls back to ``salted_join``.
    """
    keys = [on] if isinstance(on, str) else list(on)
    staged = table if isinstance(table, Staged) else stage(table)
    broadcast_threshold = get_broadcast_threshold(rows.sparkSession)
    if staged.is_estimate and staged.bytes > broadcast_threshold > 0:
        staged = stage(staged.frame)
    if staged.bytes <= broadcast_threshold:
        return rows.join(broadcast(staged.frame), keys, how)
    return salted_join(
        rows, staged.frame, keys, how, spread_by=spread_by, census=census
    )


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: list[str],
    how: str = "left",
    *,
    spread_by: Sequence[str] = ("id",),
    census: DataFrame | None = None,
) -> DataFrame:
    """Shuffle-join to a lookup table of any size with one or a few rows per join key.

    Hot keys are salted with a hash of ``spread_by`` to distribute their rows across tasks, and only their
    lookup rows are replicated. ``census`` is an optional, cheaper DataFrame with the same keys as ``rows``,
    used to count key frequencies. ``how`` must be ``left``, ``inner``, ``left_semi`` or ``left_anti``.
    """
    hot_keys = stage(_find_hot_keys(rows if census is None else census, keys))
    if hot_keys.rows == 0:
        return rows.join(table.hint("merge"), keys, how)

    def with_salt_count(df: DataFrame) -> DataFrame:
        hashed = df.withColumn(
            "_key_hash", xxhash64(*(col(k).cast(rows.schema[k].dataType) for k in keys))
        )
        return (
            hashed.join(broadcast(hot_keys.frame), "_key_hash", "left")
            .fillna({"_salts": 1})
            .drop("_key_hash")
        )

    salted_rows = (
        with_salt_count(rows)
        .withColumn("_salt", pmod(xxhash64(*spread_by), "_salts"))
        .drop("_salts")
    )
    replicated_table = (
        with_salt_count(table)
        .withColumn("_salt", expr("explode(sequence(0L, _salts - 1))"))
        .drop("_salts")
    )
    return salted_rows.join(replicated_table.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the broadcast size limit in bytes, or 0 if automatic broadcast joins are disabled."""
    broadcast_disabled = spark.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    return 0 if broadcast_disabled else BROADCAST_BYTES.of(spark)


def _find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the hash and salt count of each key with over a quarter of the average rows per task.

    There are at most four such keys per task, so the result is safe to broadcast. Hash partitioning
    balances only with many salt buckets, so each bucket is sized at a quarter of the hot-key threshold.
    """
    key_counts = rows.groupBy(xxhash64(*keys).alias("_key_hash")).count()
    threshold_sql = f"sum(count) / {4 * get_parallelism(rows.sparkSession)}"
    threshold = key_counts.selectExpr(
        f"greatest({threshold_sql}, {HOT_KEY_ROWS.of(rows.sparkSession)})"
    ).scalar()
    load_factors = key_counts.select(
        "_key_hash", (col("count") / threshold).alias("load")
    )
    return load_factors.filter("load > 1").selectExpr(
        "_key_hash", "ceil(4 * load) AS _salts"
    )


def signature_join(
    left: DataFrame,
    right: DataFrame,
    condition: Column,
    names: int,
    prefilter: Column | None = None,
) -> DataFrame:
    """Join rows that share a ``signature`` and satisfy ``condition``.

    Both sides must have ``signature`` and ``name`` columns; ``names`` is an upper bound on the number
    of distinct names on either side. In ``condition`` and the result, non-key columns are prefixed
    with ``a_`` (left) and ``b_`` (right). A signature with over a quarter of the average comparisons
    per task is split into a grid of tiles, so tile size grows with the input while the replication
    factor does not.

    ``prefilter`` is an additional, cheap predicate evaluated first. In large joins, right-side rows are
    grouped by ``block`` so that the prefilter can prune whole blocks. If the right side has a ``sketch``,
    the prefilter may reference only its ``block`` and ``sketch`` columns, and only matching rows are unpacked.
    """
    min_tile_size = TILE_ROWS.of(left.sparkSession)
    keys = ["signature"]
    tile_grids = (
        stage(_build_tile_grids(left, right, min_tile_size))
        if names > min_tile_size
        else None
    )
    if tile_grids is not None and tile_grids.rows:
        left = _replicate_to_tiles(
            left, tile_grids, own="tile_row", across="tile_column"
        )
        right = _replicate_to_tiles(
            right, tile_grids, own="tile_column", across="tile_row"
        )
        keys += ["tile_row", "tile_column"]

    def prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
        return df.toDF(
            *(column if column in keys else prefix + column for column in df.columns)
        )

    left = prefix_columns(left, "a_")
    right = prefix_columns(right, "b_")
    if prefilter is not None and names > min_tile_size:
        return _prefiltered_join(left, right, keys, prefilter).filter(condition)
    return left.join(right.hint("merge"), keys).filter(
        condition if prefilter is None else prefilter & condition
    )


def _prefiltered_join(
    left: DataFrame, right: DataFrame, keys: list[str], prefilter: Column
) -> DataFrame:
    partitioned = right.withColumnRenamed("b_sketch", "_sketch").repartition(
        get_parallelism(right.sparkSession), *keys
    )
    row_struct = struct(*partitioned.drop(*keys, "b_block").columns)
    blocks = partitioned.groupBy(*keys, "b_block").agg(
        collect_list(row_struct).alias("_rows")
    )
    if "b_sketch" not in right.columns:
        return (
            left.join(blocks.hint("merge"), keys)
            .selectExpr(*left.columns, "b_block", "inline(_rows)")
            .filter(prefilter)
        )
    blocks = blocks.selectExpr("*", "_rows._sketch AS _sketches")
    pairs = left.join(blocks.hint("merge"), keys).selectExpr(
        "*", "posexplode(_sketches) AS (_place, b_sketch)"
    )
    return pairs.filter(prefilter).selectExpr(
        *left.columns, "b_block", "b_sketch", "inline(array(_rows[_place]))"
    )


def _build_tile_grids(
    left: DataFrame, right: DataFrame, min_tile_size: int
) -> DataFrame:
    signatures = left.selectExpr("signature", "true AS is_left").union(
        right.selectExpr("signature", "false")
    )
    counts = signatures.groupBy("signature").agg(
        expr("count_if(is_left) AS a"), expr("count_if(NOT is_left) AS b")
    )
    pairs_per_tile_sql = (
        f"sum(double(a) * b) / {4 * get_parallelism(left.sparkSession)}"
    )
    tile_size = counts.selectExpr(
        f"greatest(least(sqrt({pairs_per_tile_sql}), {_MAX_TILE_ROWS}), {min_tile_size})"
    ).scalar()
    grid_shape = ceil(col("a") / tile_size).alias("tile_rows"), ceil(
        col("b") / tile_size
    ).alias("tile_columns")
    return counts.select("signature", *grid_shape).filter(
        "tile_rows * tile_columns > 1"
    )


def _replicate_to_tiles(
    df: DataFrame, tile_grids: Staged, own: str, across: str
) -> DataFrame:
    """Hash each row to an index on the ``own`` axis of its signature's grid and replicate it along ``across``."""
    return lookup_join(df, tile_grids, "signature", spread_by=["name"]).selectExpr(
        *df.columns,
        f"pmod(xxhash64(name), coalesce({own}s, 1)) AS {own}",
        f"explode(sequence(0L, coalesce({across}s, 1) - 1)) AS {across}",
    )
