"""File formats and the options needed to round-trip values."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class FileFormat:
    name: str
    options: Mapping[str, str] = field(default_factory=dict)
    write_options: Mapping[str, str] = field(default_factory=dict)

    def read(
        self, spark: SparkSession, paths: list[str], schema: StructType | str
    ) -> DataFrame:
        return (
            spark.read.format(self.name)
            .options(**self.options)
            .schema(schema)
            .load(paths)
        )

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a writer that fails if the output path already exists."""
        return (
            df.write.format(self.name)
            .options(**self.options, **self.write_options)
            .mode("errorifexists")
        )


PARQUET = FileFormat(
    "parquet",
    write_options={
        "compression": "zstd",
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    },
)

# UTF-8 with a header. Nulls and empty strings are both written as empty fields. Values may contain
# line breaks, so files are not splittable and the number of records per file is capped instead.
CSV = FileFormat(
    "csv",
    options={
        "header": "true",
        "encoding": "UTF-8",
        "escape": '"',
        "multiLine": "true",
        "mode": "FAILFAST",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
    write_options={
        "emptyValue": "",
        "lineSep": "\n",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        "maxRecordsPerFile": "2000000",
    },
)

TABLE_FORMATS = {PARQUET.name: PARQUET, CSV.name: CSV}

# JSON_LINES has one document per line; JSON_ARRAYS has one array of documents per file.
JSON_LINES = FileFormat("json", {"mode": "FAILFAST"})
JSON_ARRAYS = FileFormat("json", {"mode": "FAILFAST", "multiLine": "true"})
