"""Parse vendor responses into nested day documents and flatten them into typed quotes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, isnull, try_parse_json, when

from starclean.functions.dates import parse_quote_time
from starclean.functions.numbers import parse_price
from starclean.functions.text import match_key
from starclean.operators.staging import evaluate_once
from starclean.operators.versions import get_latest_records
from starclean.schemas import DAY_DOCUMENT_TYPE, FEED_DAY_KEY

# Ordering columns for deduplicating valid responses per feed and day; the greatest is kept.
FETCH_ORDER = ("fetched_at", "body")
CLOSING_KEY = (*FEED_DAY_KEY, "place", "product")

_ENVELOPE_SCHEMA = f"array<{DAY_DOCUMENT_TYPE.removesuffix('>')}, seal: bigint>>"


def parse_responses(responses_df: DataFrame) -> DataFrame:
    """Parse each response body into a day document (``data``), or set ``reason`` if the response is invalid.

    Spark's JSON parser ignores trailing content after the first value. To detect it, the body is wrapped
    in an array whose second element is a sentinel holding the body's hash, which is read only if the body
    is a single well-formed value. Schema mismatches are handled separately: the variant cast nulls a
    mismatched field and keeps its siblings. Duplicate keys resolve to the last value; to allow this, the
    function sets ``spark.sql.variant.allowDuplicateKeys`` on the session.
    """
    responses_df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    envelope = try_parse_json(
        expr("""'[' || body || ',{"seal":' || xxhash64(body) || '}]'""")
    ).try_cast(_ENVELOPE_SCHEMA)
    reject_reason = expr(r"""CASE
        WHEN status IS NULL THEN 'timeout'
        WHEN status != 200 THEN 'http_status'
        WHEN body IS NULL THEN 'no_body'
        WHEN NOT body RLIKE '^[ \\t\\r\\n]*\\{' THEN 'not_an_object' END""")
    parsed_df = evaluate_once(
        responses_df.withColumn("_rejected", reject_reason),
        _parsed=when(isnull("_rejected"), envelope),
    )
    is_well_formed = "size(_parsed) = 2 AND get(_parsed, 1).seal = xxhash64(body)"
    return parsed_df.selectExpr(
        *responses_df.columns,
        f"if({is_well_formed}, named_struct('locations', get(_parsed, 0).locations), NULL) AS data",
        f"if({is_well_formed}, NULL, coalesce(_rejected, 'malformed_json')) AS reason",
    )


def get_latest_valid_responses(responses_df: DataFrame) -> DataFrame:
    """Return the latest valid parsed response for each feed and day."""
    return get_latest_records(
        parse_responses(responses_df).filter("reason IS NULL").drop("reason"),
        FEED_DAY_KEY,
        FETCH_ORDER,
    )


def _explode_products(documents_df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    locations_df = documents_df.selectExpr(
        *keep_cols, "inline(data.locations) AS (location, products)"
    )
    return locations_df.selectExpr(
        *keep_cols, "location", "inline(products) AS (gold_type, quotes)"
    )


def flatten_quotes(
    documents_df: DataFrame, keep_cols: Sequence[str] = FEED_DAY_KEY
) -> DataFrame:
    """Return one row per quote with its location and product names. Null or empty arrays produce no rows."""
    return _explode_products(documents_df, keep_cols).selectExpr(
        *keep_cols, "location", "gold_type", "inline(quotes)"
    )


def extract_product_names(documents_df: DataFrame) -> DataFrame:
    """Return every occurrence of a product ``name`` in the documents, including products without quotes."""
    products_df = documents_df.selectExpr(
        "explode(data.locations.gold_type) AS products"
    )
    return products_df.selectExpr("explode(products.name) AS name").filter(
        "name IS NOT NULL"
    )


def quote_count(document_col: str = "data") -> Column:
    """Count the quotes in a day document."""
    per_location_expr = "aggregate(place.gold_type, 0L, (n, product) -> n + coalesce(array_size(product.data), 0))"
    return expr(
        f"coalesce(aggregate({document_col}.locations, 0L, (sum, place) -> sum + coalesce({per_location_expr}, 0)), 0)"
    )


def parse_quotes(quotes_df: DataFrame) -> DataFrame:
    """Add ``buy_price``, ``sell_price``, ``quoted_at`` and ``problem`` (the first validation error) to flat quotes."""
    typed_df = evaluate_once(
        quotes_df,
        buy_price=parse_price("gia_mua"),
        sell_price=parse_price("gia_ban"),
        quoted_at=parse_quote_time("updated_at"),
    )
    problem_expr = """CASE
        WHEN coalesce(trim(location), '') = '' OR coalesce(trim(gold_type), '') = '' THEN 'name'
        WHEN buy_price IS NULL OR sell_price IS NULL THEN 'price'
        WHEN quoted_at IS NULL THEN 'time' END AS problem"""
    return typed_df.selectExpr("*", problem_expr)


def get_closing_quotes(parsed_df: DataFrame) -> DataFrame:
    """Return the latest valid quote for each feed, day, ``place`` and ``product``."""
    keyed_df = parsed_df.filter("problem IS NULL").select(
        *FEED_DAY_KEY,
        match_key("location").alias("place"),
        match_key("gold_type").alias("product"),
        *("location", "gold_type", "buy_price", "sell_price", "quoted_at"),
    )
    return get_latest_records(
        keyed_df,
        CLOSING_KEY,
        ("quoted_at", "sell_price", "buy_price", "location", "gold_type"),
    )
