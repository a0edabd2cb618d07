"""Versioned tables with atomic commits: readers see the old version or the new one, never a partial write.

Spark's ``overwrite`` deletes a folder before it writes, which loses the table if the write fails
or if the result is computed from the table itself. Instead, every write goes to a new folder and
is committed by a numbered JSON manifest listing the table's folders. Nothing is ever deleted; see
``StoredTable.retired_folders``. Concurrent writers to the same table are not supported.
"""

import json
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import lru_cache
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from starclean.errors import RowCountMismatchError
from starclean.operators.staging import create_literal_df, union_all
from starclean.schemas import TableSchema
from starclean.sources.files import Folder
from starclean.sources.formats import PARQUET, TABLE_FORMATS, FileFormat
from starclean.tuning import DAYS_PER_PARTITION, TIMES_PER_FOLDER

# Partition ids are taken modulo this value, which bounds the number of partitions in a manifest.
MAX_PARTITIONS = 4_096
_UNPARTITIONED = "all"


class Partitioning(NamedTuple):
    """A SQL partition expression and the number of adjacent partitions that share files when written together."""

    sql: str
    per_folder: int = 1


def partition_by_quote_time(spark: SparkSession) -> Partitioning:
    """Return the fact table partitioning. All versions of a quote share a partition, even after remapping."""
    return Partitioning("time_id", TIMES_PER_FOLDER.of(spark))


def partition_by_feed_day(spark: SparkSession) -> str:
    """Return the partition expression for tables with a crawled ``date`` column."""
    return f"unix_date(to_date(date, 'yyyyMMdd')) div {DAYS_PER_PARTITION.of(spark)}"


@dataclass
class TableVersion:
    """The manifest of one table version.

    ``folders`` maps each partition to its folders, ``computed`` holds SQL expressions for columns
    derived at read time, and ``notes`` is custom metadata committed atomically with the data.
    """

    number: int
    schema: dict
    file_format: str
    partition_by: str | None
    folders: dict[str, list[str]]
    rows_written: int
    computed: dict[str, str] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)
    per_folder: int = 1

    @property
    def partitioning(self) -> Partitioning | None:
        return self.partition_by and Partitioning(self.partition_by, self.per_folder)


class StoredTable:
    """A versioned table. ``partition_by`` is an integer SQL expression that takes effect on full writes.

    Columns prefixed with an underscore are internal to the writer and hidden from readers.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Partitioning | str | None = None,
        file_format: FileFormat = PARQUET,
    ):
        self.spark = spark
        self._home = Folder(spark, path)
        self._partitioning = (
            Partitioning(partition_by)
            if isinstance(partition_by, str)
            else partition_by
        )
        self._format = file_format
        self._newest_seen: int | None = None
        self._read_unchanging = lru_cache(maxsize=1)(self._home.read_text)

    def version(self) -> TableVersion | None:
        """Return the current version, or None if the table has never been published."""
        if self._newest_seen is None:
            files = self._home.names("versions")
            self._newest_seen = max(
                (int(name[:-5]) for name in files if name.endswith(".json")), default=0
            )
        while self._home.has(_version_file(self._newest_seen + 1)):
            self._newest_seen += 1
        if self._newest_seen == 0:
            return None
        return TableVersion(
            **json.loads(self._read_unchanging(_version_file(self._newest_seen)))
        )

    def exists(self) -> bool:
        return self.version() is not None

    def note(self, name: str) -> Any:
        """Return the named metadata value from the current version, or None if it is not set."""
        version = self.version()
        return version.notes.get(name) if version else None

    def _required_version(self) -> TableVersion:
        version = self.version()
        if version is None:
            raise FileNotFoundError(f"no table has been published at {self._home.path}")
        return version

    def folders(
        self,
        partitions: Collection[str] | None = None,
        version: TableVersion | None = None,
    ) -> list[str]:
        """Return the data folders for the whole table or for the given partitions.

        Files shared by several partitions may contain superseded rows, which only ``read`` filters out.
        """
        partition_folders = _iter_partition_folders(
            version or self._required_version(), partitions
        )
        return list(
            dict.fromkeys(
                f"{self._home.path}/{folder}" for _, folder in partition_folders
            )
        )

    def retired_folders(self) -> list[str]:
        """Return the folders not referenced by the current version, for cleanup by a retention policy.

        The result includes folders of in-progress writes, so only delete old ones.
        """
        write_dirs = (f"data/{name}" for name in self._home.names("data"))
        leaf_dirs = [
            leaf
            for write_dir in write_dirs
            for leaf in self._partition_folders(write_dir).values() or [write_dir]
        ]
        return sorted(
            {f"{self._home.path}/{folder}" for folder in leaf_dirs}
            - set(self.folders())
        )

    def _partition_folders(self, write_dir: str) -> dict[str, str]:
        names = [
            name for name in self._home.names(write_dir) if name.startswith("part=")
        ]
        return {name.removeprefix("part="): f"{write_dir}/{name}" for name in names}

    def read(
        self,
        partitions: Collection[str] | None = None,
        version: TableVersion | None = None,
        include_internal: bool = False,
    ) -> DataFrame:
        """Read a snapshot of the table. The DataFrame stays valid and unchanged after later commits."""
        version = version or self._required_version()
        schema = StructType.fromJson(version.schema)
        file_schema = StructType(
            [column for column in schema if column.name not in version.computed]
        )
        file_format = TABLE_FORMATS[version.file_format]
        folders = self.folders(partitions, version)
        if version.per_folder > 1 and folders:
            stamps = (
                _stamp(_parse_write_number(folder), int(name))
                for name, folder in _iter_partition_folders(version, partitions)
            )
            stamp_filter = f"_stamp IN ({', '.join(f'{stamp}L' for stamp in stamps)})"
            df = file_format.read(
                self.spark, folders, file_schema.add("_stamp", "long")
            ).filter(stamp_filter)
        else:
            df = file_format.read(self.spark, folders, file_schema)
        output_columns = (
            name
            for name in schema.names
            if include_internal or not name.startswith("_")
        )
        return df.selectExpr(
            *(
                f"{version.computed.get(name, f'`{name}`')} AS `{name}`"
                for name in output_columns
            )
        )

    def read_or_empty(self, schema: TableSchema) -> DataFrame:
        """Read the columns in ``schema``, or return an empty DataFrame if the table does not exist yet."""
        return (
            self.read().select(*schema)
            if self.exists()
            else create_literal_df(self.spark, [], schema)
        )

    def partition_sizes(self, df: DataFrame) -> dict[str, int]:
        """Count the rows of ``df`` per target table partition."""
        return dict(df.groupBy(expr(self._partition_name_sql())).count().collect())

    def belongs_in(self, partitions: Collection[str]) -> Column:
        """Return a predicate matching rows in the given partitions."""
        return expr(
            f"{self._partition_name_sql()} IN ({', '.join(map(repr, partitions)) or 'NULL'})"
        )

    def _partition_name_sql(self) -> str:
        partition_by = self._required_version().partition_by
        return (
            f"string({_partition_sql(partition_by)})"
            if partition_by
            else f"'{_UNPARTITIONED}'"
        )

    @contextmanager
    def draft(
        self,
        df: DataFrame,
        replacing: Collection[str] | None = None,
        computed: Mapping[str, str] | None = None,
        retained_df: DataFrame | None = None,
        rebalance: bool = True,
    ) -> Iterator[TableVersion]:
        """Write ``df``, yield the draft version for validation, and commit if the ``with`` block exits normally.

        Overwrites the whole table, or only the partitions in ``replacing`` if given. ``retained_df`` holds
        existing rows to keep from those partitions. They are already co-located, so they are not reshuffled.
        Without ``rebalance``, ``df`` is not shuffled either: each task writes a file to every folder it has rows for.
        """
        base = self.version()
        is_partial = base is not None and replacing is not None
        if is_partial:
            stored_schema = StructType.fromJson(base.schema)
            if set(df.columns) != set(stored_schema.names):
                raise ValueError(
                    f"{self._home.path} has the columns {stored_schema.names}, not {df.columns}"
                )
            df = df.select(
                *(col(column.name).cast(column.dataType) for column in stored_schema)
            )
        version_number = base.number + 1 if base else 1
        partitioning = (
            base.partitioning
            if is_partial
            else self._partitioning or (base and base.partitioning)
        )
        file_format = TABLE_FORMATS[base.file_format] if is_partial else self._format
        output_dfs = [
            input_df.drop(*computed or ())
            for input_df in (df, retained_df)
            if input_df is not None
        ]
        new_folders, row_count = self._write(
            version_number, partitioning, file_format, rebalance, *output_dfs
        )
        folders = (
            {
                name: paths
                for name, paths in base.folders.items()
                if name not in replacing
            }
            if is_partial
            else {}
        )
        for partition, folder in new_folders.items():
            folders[partition] = [*folders.get(partition, []), folder]

        schema, (partition_by, per_folder) = (
            df.schema.toNullable().jsonValue(),
            partitioning or (None, 1),
        )
        draft = TableVersion(
            version_number,
            schema,
            file_format.name,
            partition_by,
            folders,
            row_count,
            per_folder=per_folder,
        )
        draft.computed.update(computed or {})
        yield draft
        self._home.create_text(_version_file(version_number), json.dumps(vars(draft)))

    def _write(
        self,
        version_number: int,
        partitioning: Partitioning | None,
        file_format: FileFormat,
        rebalance: bool,
        df: DataFrame,
        *retained_dfs: DataFrame,
    ) -> tuple[dict[str, str], int]:
        """Write to a new folder and return the folder of each non-empty partition and the total row count."""
        folder = f"data/{version_number}-{uuid.uuid4().hex}"
        observation = Observation()
        count_expr = expr("count(*) AS rows")
        if partitioning is None:
            observed_df = union_all([df, *retained_dfs]).observe(
                observation, count_expr
            )
            file_format.writer(observed_df).save(f"{self._home.path}/{folder}")
            return {_UNPARTITIONED: folder}, observation.get["rows"]

        partition_sql = _partition_sql(partitioning.sql)
        per_folder = partitioning.per_folder
        partition_columns = {"part": expr(f"{partition_sql} div {per_folder}")}
        if per_folder > 1:
            partition_columns["_stamp"] = _stamp(
                version_number, expr(f"bigint({partition_sql})")
            )
        # Rebalancing keeps the file count per folder low while still splitting large folders across tasks.
        balanced_df = (
            df.withColumns(partition_columns).hint("rebalance", "part")
            if rebalance
            else df.withColumns(partition_columns)
        )
        output_df = union_all(
            [
                balanced_df,
                *(
                    retained_df.withColumns(partition_columns)
                    for retained_df in retained_dfs
                ),
            ]
        )
        observed_df = output_df.observe(
            observation, count_expr, expr(f"collect_set({partition_sql}) AS partitions")
        )
        writer = file_format.writer(
            observed_df.sortWithinPartitions(*partition_columns)
        )
        writer.save(f"{self._home.path}/{folder}", partitionBy="part")
        folders = {
            str(partition): f"{folder}/part={partition // per_folder}"
            for partition in sorted(observation.get["partitions"])
        }
        return folders, observation.get["rows"]

    def replace(
        self, df: DataFrame, expected_rows: int | None = None, **notes: Any
    ) -> int:
        """Overwrite the table and return the row count. If given, ``expected_rows`` is checked before committing."""
        with self.draft(df) as draft:
            if expected_rows not in (None, draft.rows_written):
                raise RowCountMismatchError(
                    f"{self._home.path} would have {draft.rows_written} rows, not {expected_rows}"
                )
            draft.notes.update(notes)
        return draft.rows_written

    def replace_partitions(self, df: DataFrame, partitions: Collection[str]) -> int:
        """Publish the rows in place of those in the given partitions, and count them."""
        with self.draft(df, replacing=partitions) as draft:
            return draft.rows_written

    def append(self, df: DataFrame) -> int:
        """Append ``df``, preserving existing files and metadata, and return the number of rows written."""
        base = self.version()
        with self.draft(df, replacing=()) as draft:
            draft.notes.update(base.notes if base else {})
        return draft.rows_written

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Overwrite the partitions affected by the updates with ``merge_fn(existing_df, updates_df)``."""
        version = self.version()
        if version is None or version.partition_by is None:
            self.replace(
                merge_fn(self.read() if version else updates_df.limit(0), updates_df)
            )
        elif affected_partitions := self.partition_sizes(updates_df):
            self.replace_partitions(
                merge_fn(self.read(affected_partitions), updates_df),
                affected_partitions,
            )


def _iter_partition_folders(
    version: TableVersion, partitions: Collection[str] | None
) -> Iterator[tuple[str, str]]:
    for partition in version.folders if partitions is None else partitions:
        yield from (
            (partition, folder) for folder in version.folders.get(partition, [])
        )


def _parse_write_number(folder: str) -> int:
    return int(folder.removeprefix("data/").partition("-")[0])


def _stamp(write_number: int, partition):
    """Encode a write number and a partition as one id, used to tag rows in files shared by several partitions."""
    return write_number * MAX_PARTITIONS + partition


def _version_file(version_number: int) -> str:
    return f"versions/{version_number:012d}.json"


def _partition_sql(partition_by: str) -> str:
    return f"coalesce(pmod({partition_by}, {MAX_PARTITIONS}), 0)"
