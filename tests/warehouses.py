"""Helpers for building small warehouses from test-defined rows."""

import json
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starclean.schemas import TABLE_SCHEMAS, to_ddl
from starclean.sources.warehouse import Warehouse
from starclean.streaming.sources import read_landing_stream


def day(number: float) -> datetime:
    return datetime(2022, 11, 1) + timedelta(days=number)


def make_fact(
    id,
    day_offset=0.0,
    *,
    type=1,
    place=1,
    time=1,
    buy=100.0,
    sell=102.0,
    unit="VND/Lượng",
    flags=(0, 0),
) -> tuple:
    """Build a raw fact row for source 1, recorded ``day_offset`` days after 2022-11-01."""
    return (
        id,
        1,
        type,
        place,
        time,
        buy,
        sell,
        unit,
        None if day_offset is None else day(day_offset),
        flags[0],
        "loader",
        flags[1],
    )


def make_document(*prices: str, place: str = "Town") -> dict:
    """Build a daily feed document for a single product, with one quote per price."""
    quotes = [
        {"gia_mua": price, "gia_ban": price, "updated_at": "01/10/2022 09:00:00"}
        for price in prices
    ]
    return {
        "locations": [{"name": place, "gold_type": [{"name": "Ring", "data": quotes}]}]
    }


def make_response(
    october_day: int, fetch_day_offset: float, *prices: str, status: int = 200
) -> tuple:
    """Build a ``landed_responses`` row for feed 1."""
    return (
        1,
        f"202210{october_day:02}",
        status,
        json.dumps(make_document(*prices)),
        day(fetch_day_offset),
    )


class RawFolder:
    """A directory of initially empty raw tables, with sibling output and landing directories."""

    def __init__(self, spark, base_dir: Path):
        self.spark = spark
        self.path, self.output, self.landing = (
            str(base_dir / name) for name in ("raw", "output", "landing")
        )
        self._deliveries = count()
        for folder in (self.path, self.landing):
            Path(folder).mkdir()
        self.put(**dict.fromkeys(TABLE_SCHEMAS, ()))

    def _write(self, table: str, rows, path: str) -> None:
        schema = to_arrow_schema(StructType.fromDDL(to_ddl(TABLE_SCHEMAS[table])))
        pq.write_table(
            pa.Table.from_pylist(
                [dict(zip(schema.names, row, strict=True)) for row in rows], schema
            ),
            path,
        )

    def put(self, **tables) -> None:
        for table, rows in tables.items():
            self._write(table, rows, f"{self.path}/{table}.parquet")

    def land(self, table: str, rows) -> None:
        self._write(table, rows, f"{self.landing}/{next(self._deliveries)}.parquet")

    def stream(self, table: str):
        """Read the landing directory as a stream, one file per micro-batch."""
        return read_landing_stream(self.spark, self.landing, table, files_per_batch=1)

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.path, self.output)
