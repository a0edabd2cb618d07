"""Helpers for running vectorised Python on executors over size-limited blocks of text."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

import starclean
from starclean.session import new_scratch_path
from starclean.sources.files import Folder

# Intermediate arrays are tens of times larger than the input text, so this limits them to a few megabytes.
# A text longer than this is processed whole and is never split across blocks.
BLOCK_BYTES = 256 * 1024

# Per-row overhead added to each value's size, which caps a block at 8,192 rows.
_ROW_BYTES = 32

# Each task flushes its buffered counts when they reach this size.
_COUNT_BUFFER_BYTES = 16 * 1024 * 1024

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

_PREPARED_CONTEXTS: WeakSet[SparkContext] = WeakSet()
_PREPARE_LOCK = threading.Lock()

Batches = Iterator[pa.RecordBatch]


def blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Slice a text or list array into blocks. A block may exceed ``block_bytes`` by less than its last value's size."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(texts.type) else pc.binary_length
    )
    sizes = length_fn(texts).to_numpy().astype(np.int64) + _ROW_BYTES
    block_starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // block_bytes, prepend=-1)
    )
    return (
        slice(start, end)
        for start, end in pairwise([*block_starts.tolist(), len(texts)])
    )


def make_block_udf(
    spark: SparkSession, function: Callable[..., pa.Array], result_type: str
) -> Callable[..., Column]:
    """Wrap a function as a per-block Arrow UDF. Its first argument sets the block boundaries and must be non-null."""

    def process_batch(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                function(*(column[block] for column in columns))
                for block in blocks(columns[0])
            ]
        )

    prepare_workers(spark)
    return arrow_udf(process_batch, result_type)


def map_partition_blocks(
    df: DataFrame, function: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with batches split into blocks by the size of the ``text`` column, which must be non-null."""

    def process_partition(batches: Batches) -> Batches:
        return function(
            batch[block] for batch in batches for block in blocks(batch["text"])
        )

    prepare_workers(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def sum_counts_by_key(
    texts_df: DataFrame,
    count_fn: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``count_fn`` to each block and sum the results by key. The key is the first column of ``schema``.

    Counts are pre-aggregated within each task, which greatly reduces the rows transferred back to Spark.
    """

    def aggregate_batches(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        key, *count_cols = table.column_names
        sums = table.group_by(key, use_threads=False).aggregate(
            [(name, "sum") for name in count_cols]
        )
        return (
            sums.select([key, *(f"{name}_sum" for name in count_cols)])
            .rename_columns([key, *count_cols])
            .to_batches()
        )

    def process_partition(batches: Batches) -> Batches:
        buffer, buffer_bytes = [], 0
        for counts in map(count_fn, batches):
            if buffer_bytes >= _COUNT_BUFFER_BYTES:
                yield from aggregate_batches(buffer)
                buffer, buffer_bytes = [], 0
            buffer.append(counts)
            buffer_bytes += counts.nbytes
        yield from aggregate_batches(buffer) if buffer else ()
        buffer.clear()
        pa.default_memory_pool().release_unused()

    partial_df = map_partition_blocks(texts_df, process_partition, schema)
    return partial_df.groupBy(partial_df.columns[0]).agg(
        *(F.sum(name).alias(name) for name in partial_df.columns[1:])
    )


def to_struct_array(**fields) -> pa.StructArray:
    """Build an Arrow struct array from equal-length arrays."""
    return pa.record_batch(fields).to_struct_array()


def to_list_array(values, parent_indices: np.ndarray, n_lists: int) -> pa.ListArray:
    """Group values into ``n_lists`` lists. ``parent_indices`` gives each value's list index and must be ascending."""
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(n_lists + 1)).astype(np.int32), values
    )


def prepare_workers(spark: SparkSession) -> None:
    """Ship starclean to the executors so it need not be installed there, and limit the Arrow batch size.

    By default Spark lets a batch of texts grow to 64 MiB, and each task holds several copies of it
    off-heap. A batch size already configured on the session is not overridden.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, "4m")
    package_dir = Path(starclean.__file__).parent
    with _PREPARE_LOCK:
        # If the package is not a directory, it was loaded from an archive that Spark has already distributed.
        if package_dir.is_dir() and spark.sparkContext not in _PREPARED_CONTEXTS:
            folder = Folder(spark, new_scratch_path(spark, "code"))
            folder.create("starclean-code.zip", _zip_package(package_dir))
            spark.sparkContext.addPyFile(folder.uri("starclean-code.zip"))
            _PREPARED_CONTEXTS.add(spark.sparkContext)


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                zipfile.ZipInfo(source.relative_to(package_dir.parent).as_posix()),
                source.read_bytes(),
            )
    return buffer.getvalue()
