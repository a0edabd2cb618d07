"""Materialize intermediate results so that they are computed once and survive executor loss."""

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, replace
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, expr, from_json, inline, lit, struct
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from starclean.schemas import TableSchema, to_ddl
from starclean.session import (
    new_scratch_path,
    override_conf,
    get_shared_dir,
    get_parallelism,
)

# Default Parquet row group size in bytes. A row group cannot be split across tasks.
_ROW_GROUP = 128 * 1024 * 1024


@dataclass(frozen=True)
class Staged:
    """A DataFrame materialized in the shared directory, with metrics collected during the write."""

    frame: DataFrame
    rows: int
    bytes: int
    metrics: Mapping[str, Any]
    is_estimate: bool = False

    def bounding(self, derived: DataFrame, factor: int = 1) -> "Staged":
        """Wrap ``derived`` with an estimated size. It must be at most ``factor`` times as large as this DataFrame."""
        return replace(self, frame=derived, bytes=factor * self.bytes, is_estimate=True)

    def narrowed(self, transform: Callable[[DataFrame], DataFrame]) -> "Staged":
        """Apply a filter or aggregation, keeping the measured size as an upper bound."""
        return self.bounding(transform(self.frame))

    def select(self, *columns: str) -> "Staged":
        """Select or rename columns with SQL expressions, keeping the existing metrics."""
        return replace(self, frame=self.frame.selectExpr(*columns))

    def spread(self, column: str, rows_per_task: int) -> DataFrame:
        """Repartition by ``column`` for a step that is compute-heavy relative to its input size."""
        num_partitions = min(
            self.rows // rows_per_task + 2, get_parallelism(self.frame.sparkSession)
        )
        return self.frame.repartition(num_partitions, column)


def repartition_small_scan(scan: DataFrame) -> DataFrame:
    """Repartition a scan before expensive parsing if its files are too few and too small to use all cores."""
    cores = scan.sparkSession.sparkContext.defaultParallelism
    file_bytes = int(
        str(scan._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return (
        scan.repartition(cores)
        if 0 < len(scan.inputFiles()) < cores and file_bytes < cores * _ROW_GROUP
        else scan
    )


def materialize(frame: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame to the shared directory, truncating its lineage."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


def stage(frame: DataFrame, **metrics: Column) -> Staged:
    """Checkpoint the DataFrame and measure its size in the same pass. ``metrics`` are additional aggregates."""
    return _write_with_metrics(frame, materialize, metrics)


def store(frame: DataFrame) -> DataFrame:
    """Write the DataFrame to the shared directory as Parquet and read it back.

    Prefer this to a checkpoint for large DataFrames: it takes far less space and supports column
    pruning and predicate pushdown.
    """
    spark = frame.sparkSession
    path = new_scratch_path(spark, "staged")
    frame.write.parquet(path, compression="zstd")
    return spark.read.schema(frame.schema).parquet(path)


def stage_large(frame: DataFrame, **metrics: Column) -> Staged:
    """Write the DataFrame with ``store`` and collect its metrics in the same pass."""
    return _write_with_metrics(frame, store, metrics)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager in which Spark deletes each action's shuffle files as soon as it finishes."""
    return override_conf(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def _write_with_metrics(
    frame: DataFrame,
    write: Callable[[DataFrame], DataFrame],
    metrics: Mapping[str, Column],
) -> Staged:
    observation = Observation()
    observed = frame.observe(
        observation,
        expr("count(*) AS _rows"),
        expr(f"coalesce(sum({_row_size_sql(frame.schema)}), 0) AS _bytes"),
        *(metric.alias(name) for name, metric in metrics.items()),
    )
    written = write(observed)
    metric_values = dict(observation.get)
    return Staged(
        written, metric_values.pop("_rows"), metric_values.pop("_bytes"), metric_values
    )


def _row_size_sql(schema: StructType, prefix: str = "") -> str:
    """Build SQL that estimates the in-memory size of one row in bytes."""
    terms = [f"{16 * len(schema)}L"]
    for field in schema:
        name = f"{prefix}`{field.name}`"
        if isinstance(field.dataType, StructType):
            terms.append(_row_size_sql(field.dataType, f"{name}."))
        elif isinstance(field.dataType, (StringType, BinaryType)):
            terms.append(f"coalesce(octet_length({name}), 0)")
        elif isinstance(field.dataType, (ArrayType, MapType)):
            terms.append(f"4L * coalesce(octet_length(to_json({name})), 0)")
    return " + ".join(terms)


def evaluate_once(frame: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns in a way that stops downstream filters from recomputing them.

    Spark pushes a filter below a projection by inlining the projected expressions into it. It does
    not do that with the output of a generator.
    """
    return frame.select(
        "*",
        inline(array(struct(*(value.alias(name) for name, value in columns.items())))),
    )


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return reduce(DataFrame.unionByName, frames)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], layout: TableSchema
) -> DataFrame:
    """Create a small DataFrame from literal rows without starting Python workers."""
    rows_json = json.dumps(
        [dict(zip(layout, row, strict=True)) for row in rows],
        default=lambda value: value.isoformat(),
    )
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(rows_json), f"array<struct<{to_ddl(layout)}>>"))
    )
