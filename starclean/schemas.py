"""Warehouse table schemas, declared as mappings from column name to Spark SQL type."""

from collections.abc import Mapping

TableSchema = Mapping[str, str]

# A vendor's daily document, nested as locations > products > quotes. gia_mua is the buy price, gia_ban the sell price.
DAY_DOCUMENT_TYPE = (
    "struct<locations: array<struct<name: string, gold_type: array<struct<name: string, "
    "data: array<struct<gia_mua: string, gia_ban: string, updated_at: string>>>>>>>"
)

PRICE_FACT_SCHEMA = {
    "id": "bigint",
    "source_id": "bigint",
    "type_id": "bigint",
    "location_id": "bigint",
    "time_id": "bigint",
    "buy_price": "double",
    "sell_price": "double",
    "unit": "string",
    "recorded_at": "timestamp_ntz",
    "is_deleted": "int",
    "recorded_by": "string",
    "is_delete": "int",
}
TYPE_DIM_SCHEMA = {
    "id": "bigint",
    "type_name": "string",
    "purity": "string",
    "category": "string",
    "brand": "string",
}

TABLE_SCHEMAS: dict[str, TableSchema] = {
    "price_fact": PRICE_FACT_SCHEMA,
    "type_dim": TYPE_DIM_SCHEMA,
    "location_dim": {"id": "bigint", "city": "string", "region": "string"},
    "source_dim": {
        "id": "bigint",
        "source_name": "string",
        "source_url": "string",
        "description": "string",
    },
    "time_dim": {
        "id": "bigint",
        "date_time": "timestamp_ntz",
        "year": "int",
        "month": "int",
        "day": "int",
        "hour": "int",
    },
    "etl_checkpoint": {"job_name": "string", "last_run": "timestamp_ntz"},
    "match_rules": {"a": "string", "b": "string", "kind": "string"},
    "id_mapping": {"dim_name": "string", "old_id": "bigint", "new_id": "bigint"},
    "type_snapshots": {**TYPE_DIM_SCHEMA, "tag": "string", "taken_at": "timestamp_ntz"},
    "crawl_cursor": {"feed_id": "bigint", "last_crawled_date": "string"},
    "landed_responses": {
        "feed_id": "bigint",
        "date": "string",
        "status": "int",
        "body": "string",
        "fetched_at": "timestamp_ntz",
    },
    "quote_archive": {"feed_id": "bigint", "date": "string", "data": DAY_DOCUMENT_TYPE},
}

CLEAN_TYPE_DIM_SCHEMA = {
    "id": "bigint",
    "category": "string",
    "purity": "string",
    "type_name": "string",
    "brand": "string",
    "is_deleted": "int",
}
FLAT_QUOTES_SCHEMA = {
    "feed_id": "bigint",
    "date": "string",
    "location": "string",
    "gold_type": "string",
    "gia_mua": "string",
    "gia_ban": "string",
    "updated_at": "string",
}

# Facts sharing a business key are versions of one quote; the row that sorts last by VERSION_ORDER is current.
BUSINESS_KEY = ("source_id", "type_id", "location_id", "time_id")
VERSION_ORDER = ("recorded_at", "id")
PRICE_COLUMNS = ("buy_price", "sell_price")
TYPE_ATTRIBUTES = ("type_name", "purity", "category", "brand")
FEED_DAY_KEY = ("feed_id", "date")

# Star schema constraints. Every table uses id as its primary key.
NOT_NULL_COLUMNS = {
    "price_fact": ("id", *BUSINESS_KEY, "is_deleted"),
    "type_dim": ("id", "type_name"),
    "location_dim": ("id", "city"),
    "source_dim": ("id", "source_name"),
    "time_dim": ("id", "date_time"),
}
FOREIGN_KEYS = {
    "price_fact": {
        "source_id": "source_dim",
        "type_id": "type_dim",
        "location_id": "location_dim",
        "time_id": "time_dim",
    }
}
STAR_TABLES = tuple(NOT_NULL_COLUMNS)
CLEANED_TABLES = ("location_dim", "type_dim", "price_fact")


def to_ddl(schema: TableSchema) -> str:
    """Convert a schema to a DDL string accepted by Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())
