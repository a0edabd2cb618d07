"""CSV table snapshots, stored under ``<table>/tag=<tag>/at=<time>``."""

from datetime import UTC, datetime
from urllib.parse import quote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from starclean.schemas import TableSchema, to_ddl
from starclean.sources.files import Folder
from starclean.sources.formats import CSV

_COMPLETE = "_COMPLETE"
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


class SnapshotStore:
    """Saves and restores table snapshots under a root directory."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    def _folder(self, table: str, tag: str) -> Folder:
        return Folder(
            self._spark,
            f"{self._path}/{quote(table, safe='')}/tag={quote(tag, safe='')}",
        )

    def save(
        self,
        df: DataFrame,
        table: str,
        tag: str,
        taken_at: datetime | None = None,
        compressed: bool = False,
    ) -> int:
        """Write a snapshot and return its row count. Existing snapshots are never overwritten.

        ``taken_at`` defaults to the current UTC time. With ``compressed``, the same content is written
        as ``.csv.gz`` files, which ``restore`` reads transparently.
        """
        folder = self._folder(table, tag)
        name = f"at={taken_at or datetime.now(UTC):%Y%m%d_%H%M%S_%f}"
        observation = Observation()
        writer = CSV.writer(df.observe(observation, expr("count(*) AS rows")))
        writer.options(**_GZIP_OPTIONS if compressed else {}).save(
            f"{folder.path}/{name}"
        )
        folder.create_text(f"{name}/{_COMPLETE}", "")
        return observation.get["rows"]

    def restore(self, table: str, tag: str, schema: TableSchema) -> DataFrame:
        """Read the latest complete snapshot for the table and tag."""
        folder = self._folder(table, tag)
        for name in reversed(folder.names()):
            if folder.has(f"{name}/{_COMPLETE}"):
                return CSV.read(self._spark, [f"{folder.path}/{name}"], to_ddl(schema))
        raise FileNotFoundError(f"there is no complete snapshot in {folder.path}")
