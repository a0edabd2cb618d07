"""Append-only streams derived from incoming facts, with exactly-once output."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starclean.domain import STREAM_JOB
from starclean.operators.facts import is_after_watermark
from starclean.operators.joins import lookup_join
from starclean.operators.quartiles import Quartiles, exact_quartiles
from starclean.operators.remap import remap, remap_and_flag, split_saved_mappings
from starclean.schemas import FOREIGN_KEYS, PRICE_COLUMNS
from starclean.sources.marks import WATERMARK_TABLE, get_watermark_or_default
from starclean.sources.warehouse import Warehouse
from starclean.streaming.sources import EVERY_MINUTE, Trigger, get_or_init_state

LANDED_FACTS = "price_fact_landed"
REMAPPED_FACTS = "price_fact_repointed"
PRICE_ALERTS = "price_alerts"
ALERT_SCHEMA = {
    "id": "bigint",
    "price_column": "string",
    "price": "double",
    "side": "string",
    "fence": "double",
}


def _start_file_sink(
    warehouse: Warehouse, df: DataFrame, name: str, trigger: Trigger
) -> StreamingQuery:
    """Start a Parquet file sink. Its metadata log ensures ``spark.read.parquet`` sees each row exactly once."""
    return trigger.start(
        df.writeStream.format("parquet").option("path", warehouse.path(name)),
        warehouse,
        name,
    )


def start_landing(
    warehouse: Warehouse, facts: DataFrame, trigger: Trigger = EVERY_MINUTE
) -> StreamingQuery:
    """Append incoming facts unchanged to the Parquet folder ``price_fact_landed``."""
    return _start_file_sink(warehouse, facts, LANDED_FACTS, trigger)


def price_alerts(facts: DataFrame, quartiles: Mapping[str, Quartiles]) -> DataFrame:
    """Return one row per price strictly outside its column's IQR fences, with the fence it crossed."""
    stack_args = ", ".join(
        "'{0}', {0}, {1}, {2}".format(column, *stats.fences_sql())
        for column, stats in quartiles.items()
    )
    unpivoted_df = facts.selectExpr(
        "id",
        f"stack({len(quartiles)}, {stack_args}) AS (price_column, price, low, high)",
    )
    return unpivoted_df.filter("price < low OR price > high").selectExpr(
        "id",
        "price_column",
        "price",
        "if(price < low, 'low', 'high') AS side",
        "if(price < low, low, high) AS fence",
    )


def start_alerts(
    warehouse: Warehouse, facts: DataFrame, trigger: Trigger = EVERY_MINUTE
) -> StreamingQuery:
    """Write ``price_alerts`` for facts recorded after the streaming job's watermark to a Parquet folder.

    The IQR fences are computed from the raw facts up to that watermark. Both are fixed on the first run.
    """

    def compute_baseline() -> dict:
        watermark = get_watermark_or_default(
            warehouse.current(WATERMARK_TABLE), STREAM_JOB
        )
        history_df = warehouse.settled(
            warehouse.raw("price_fact")
            .filter(~is_after_watermark(watermark))
            .select(*PRICE_COLUMNS)
        )
        return {
            "mark": watermark.isoformat(),
            "quartiles": exact_quartiles(history_df, PRICE_COLUMNS),
        }

    baseline = get_or_init_state(warehouse, PRICE_ALERTS, compute_baseline)
    quartiles = {
        column: Quartiles(*stats) for column, stats in baseline["quartiles"].items()
    }
    alerts_df = price_alerts(
        facts.filter(is_after_watermark(datetime.fromisoformat(baseline["mark"]))),
        quartiles,
    )
    return _start_file_sink(warehouse, alerts_df, PRICE_ALERTS, trigger)


def start_remapping(
    warehouse: Warehouse, facts: DataFrame, trigger: Trigger = EVERY_MINUTE
) -> StreamingQuery:
    """Apply the saved id mappings to the facts and write them to the Parquet folder ``price_fact_repointed``.

    ``moved`` flags rows with a changed id, and ``known`` flags rows where both resulting ids exist in the
    dimensions. The stream-static joins use the tables as of stream startup. A stream cannot be profiled
    in advance, so if a table is too large to broadcast, hot keys are detected from the raw facts.
    """
    history_df = warehouse.raw("price_fact")
    mappings = split_saved_mappings(warehouse.raw("id_mapping"))
    df = remapped_df = remap_and_flag(facts, mappings, census=history_df)
    for key, mapping in mappings.items():
        dimension_df = warehouse.raw(FOREIGN_KEYS["price_fact"][key]).selectExpr(
            f"id AS {key}", f"true AS has_{key}"
        )
        df = lookup_join(
            df, dimension_df, key, census=remap(history_df, {key: mapping})
        )
    keys_exist_sql = " AND ".join(f"has_{key} IS NOT NULL" for key in mappings)
    flagged_df = df.selectExpr(*remapped_df.columns, f"{keys_exist_sql} AS known")
    return _start_file_sink(warehouse, flagged_df, REMAPPED_FACTS, trigger)
