"""Per-group quartiles and IQR fences. Inputs must have the ``group_keys`` columns and a non-null ``value``.

Groups are first split by row count. Each small group is summarised or sorted in a single task. Large
groups are reduced to their distinct values, which are ranked across multiple tasks.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    expr,
    lit,
    percentile_approx,
    spark_partition_id,
)

from starclean.domain import IQR_MULTIPLIER
from starclean.operators.joins import lookup_join
from starclean.operators.quartiles import RANK_ERROR, fences_sql
from starclean.operators.staging import Staged, materialize, stage, union_all
from starclean.session import get_parallelism
from starclean.tuning import GROUP_VALUES

# Prices in small groups often fall exactly on a fence, so allow for floating-point error before flagging them.
TOLERANCE = 1e-6


def outside_fences_sql(
    value: str, q1: str, q3: str, iqr_multiplier: float = IQR_MULTIPLIER
) -> tuple[str, str]:
    """Return SQL predicates for a value below the lower fence and for a value above the upper fence."""
    lower, upper = fences_sql(q1, q3, iqr_multiplier)
    return f"{lower} - {value} > {TOLERANCE}D", f"{value} - {upper} > {TOLERANCE}D"


def unpivot_values(
    df: DataFrame,
    id_columns: Sequence[str],
    value_columns: Sequence[str],
    variable_column: str,
) -> DataFrame:
    """Unpivot to one row per non-null ``value``, with the source column's name in ``variable_column``."""
    return df.unpivot(
        list(id_columns), list(value_columns), variable_column, "value"
    ).filter("value IS NOT NULL")


def approximate_group_fences(
    df: DataFrame, group_keys: Sequence[str], iqr_multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Return each group's count ``n``, approximate quartiles and fences. ``q1`` and ``q3`` are observed values."""
    small_groups, large_groups = _split_by_size(df, group_keys)
    approx_quartiles = percentile_approx("value", [0.25, 0.75], round(1 / RANK_ERROR))
    stats = small_groups.groupBy(*group_keys).agg(
        count("*").alias("n"), approx_quartiles.alias("q")
    )
    if large_groups is not None:
        nearest_rank_quartiles = array(
            *(
                expr(_ranked_value_at_sql(f"ceil(total * {quantile}D) - 1"))
                for quantile in (0.25, 0.75)
            )
        )
        stats = stats.union(
            large_groups.groupBy(*group_keys, "total").agg(nearest_rank_quartiles)
        )
    lower, upper = fences_sql("q[0]", "q[1]", iqr_multiplier)
    columns = (
        "n",
        "q[0] AS q1",
        "q[1] AS q3",
        f"{lower} AS lower_fence",
        f"{upper} AS upper_fence",
    )
    return stats.selectExpr(*group_keys, *columns)


def exact_group_quartiles(df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Compute each group's exact ``q1`` and ``q3`` using linear interpolation."""
    small_groups, large_groups = _split_by_size(df, group_keys)
    result = _collect_sorted_values(small_groups, group_keys).selectExpr(
        *group_keys, *_quartiles_sql(_array_value_at_sql, "0", "size(sorted) - 1")
    )
    if large_groups is None:
        return result
    return result.union(
        large_groups.groupBy(*group_keys).agg(
            *map(expr, _quartiles_sql(_ranked_value_at_sql, "0", "total - 1", "max"))
        )
    )


def trim_outliers_iteratively(
    df: DataFrame, group_keys: Sequence[str], iqr_multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Repeatedly remove each group's outliers and recompute its quartiles until no outliers remain.

    Returns the number of iterations that removed values (``removals``), the ``total`` and ``kept`` value
    counts, and the ``least`` and ``greatest`` remaining values. The remaining values always form a
    contiguous rank range, ``low`` to ``high``, so each group is sorted only once.
    """
    small_groups, large_groups = _split_by_size(df, group_keys)
    results = [
        _trim_small_groups(
            _collect_sorted_values(small_groups, group_keys), group_keys, iqr_multiplier
        )
    ]
    if large_groups is not None:
        results += _trim_large_groups(large_groups, group_keys, iqr_multiplier)
    return union_all(
        result.selectExpr(
            *group_keys,
            "removals",
            "total",
            "bigint(high - low + 1) AS kept",
            "least",
            "greatest",
        )
        for result in results
    )


def _trim_small_groups(
    small_groups: DataFrame, group_keys: Sequence[str], iqr_multiplier: float
) -> DataFrame:
    below_fence, above_fence = outside_fences_sql("v", "q.q1", "q.q3", iqr_multiplier)
    trim_step_sql = f"""transform(array(struct({", ".join(_quartiles_sql(_array_value_at_sql, "s.low", "s.high"))})), q -> struct(
        greatest(s.low, size(filter(sorted, v -> {below_fence}))) AS low,
        least(s.high, size(sorted) - size(filter(sorted, v -> {above_fence})) - 1) AS high,
        s.high - s.low AS span_before,
        s.removals + 1 AS removals))[0]"""
    # Each step removes at least one value until convergence, so one step per array element is enough.
    final_state_sql = f"""aggregate(
        sorted,
        struct(0 AS low, size(sorted) - 1 AS high, -1 AS span_before, -1 AS removals),
        (s, step) -> if(s.high - s.low = s.span_before, s, {trim_step_sql}))"""
    return small_groups.selectExpr("*", f"inline(array({final_state_sql}))").selectExpr(
        "*",
        "bigint(size(sorted)) AS total",
        "sorted[low] AS least",
        "sorted[high] AS greatest",
    )


def _trim_large_groups(
    large_groups: DataFrame, group_keys: Sequence[str], iqr_multiplier: float
) -> list[DataFrame]:
    def filter_to_rank_range(state: Staged) -> DataFrame:
        return lookup_join(
            large_groups, state, group_keys, "inner", spread_by=["value"]
        ).filter("first_rank BETWEEN low AND high")

    initial_ranges = large_groups.filter("first_rank = 0").selectExpr(
        *group_keys, "0L AS low", "total - 1 AS high"
    )
    active_ranges = stage(initial_ranges)
    converged = []
    below_fence, above_fence = outside_fences_sql("value", "q1", "q3", iqr_multiplier)
    while True:
        quartile_exprs = map(
            expr, _quartiles_sql(_ranked_value_at_sql, "low", "high", "max")
        )
        with_quartiles = filter_to_rank_range(
            stage(
                filter_to_rank_range(active_ranges)
                .groupBy(*group_keys, "low", "high")
                .agg(*quartile_exprs)
            )
        )
        bound_exprs = (
            "min(first_rank) AS low",
            "max(last_rank) AS high",
            "min(value) AS least",
            "max(value) AS greatest",
            "max(last_rank) - min(first_rank) = max(high - low) AS stable",
        )
        inlier_ranges = (
            with_quartiles.filter(f"NOT ({below_fence} OR {above_fence})")
            .groupBy(*group_keys, "total")
            .agg(*map(expr, bound_exprs))
        )
        trimmed = stage(inlier_ranges, unstable=expr("count_if(NOT stable)"))
        converged.append(
            trimmed.frame.filter("stable").withColumn("removals", lit(len(converged)))
        )
        if trimmed.metrics["unstable"] == 0:
            return converged
        active_ranges = trimmed.narrowed(
            lambda df: df.filter("NOT stable").select(*group_keys, "low", "high")
        )


def _split_by_size(
    df: DataFrame, group_keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows of small groups and the ranked values of large groups (None if no group is large)."""
    max_group_size = GROUP_VALUES.of(df.sparkSession)
    oversized = stage(
        df.groupBy(*group_keys)
        .count()
        .filter(f"count > {max_group_size}")
        .drop("count")
    )
    if oversized.rows == 0:
        return df, None
    small_groups, large_groups = (
        lookup_join(df, oversized, group_keys, how, spread_by=["value"])
        for how in ("left_anti", "left_semi")
    )
    return small_groups, _rank_values(large_groups, group_keys)


def _collect_sorted_values(
    small_groups: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    return small_groups.groupBy(*group_keys).agg(
        expr("sort_array(collect_list(value)) AS sorted")
    )


def _rank_values(df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Return each group's distinct values with zero-based ``first_rank`` and ``last_rank``, and its ``total`` count."""
    value_counts = df.groupBy(*group_keys, "value").count()
    partitioned = value_counts.repartitionByRange(
        get_parallelism(df.sparkSession), *group_keys, "value"
    )
    with_partition_id = materialize(
        partitioned.withColumn("slice", spark_partition_id())
    )
    keys_sql = ", ".join(group_keys)
    offsets = (
        with_partition_id.groupBy(*group_keys, "slice")
        .agg(F.sum("count").alias("size"))
        .selectExpr(
            "* EXCEPT (size)",
            f"sum(size) OVER (PARTITION BY {keys_sql} ORDER BY slice) - size AS offset",
            f"sum(size) OVER (PARTITION BY {keys_sql}) AS total",
        )
    )
    cumulative_count_sql = f"offset + sum(count) OVER (PARTITION BY {keys_sql}, slice ORDER BY value ROWS UNBOUNDED PRECEDING)"
    ranked = with_partition_id.join(offsets, [*group_keys, "slice"]).selectExpr(
        "*", f"{cumulative_count_sql} AS through"
    )
    columns = (
        "value",
        "through - count AS first_rank",
        "through - 1 AS last_rank",
        "total",
    )
    return materialize(ranked.selectExpr(*group_keys, *columns))


def _array_value_at_sql(rank: str) -> str:
    return f"sorted[int({rank})]"


def _ranked_value_at_sql(rank: str) -> str:
    return f"max(if({rank} BETWEEN first_rank AND last_rank, value, NULL))"


def _quartiles_sql(
    value_at: Callable[[str], str], low: str, high: str, agg_func: str = ""
) -> list[str]:
    """Return SQL for ``q1`` and ``q3`` over ranks ``low`` to ``high``. ``agg_func`` wraps unaggregated uses of the bounds."""
    columns = []
    for name, quantile in (("q1", 0.25), ("q3", 0.75)):
        position = f"({low} + ({high} - {low}) * {quantile}D)"
        lower = value_at(f"floor({position})")
        upper = value_at(f"ceil({position})")
        columns.append(
            f"{lower} + ({upper} - {lower}) * {agg_func}({position} % 1) AS {name}"
        )
    return columns
