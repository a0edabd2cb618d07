"""Queries over the vendor feeds: planning the crawl, ingesting responses and loading quotes."""

from pyspark.sql import DataFrame, SparkSession

from starclean.jobs.crawl import summarize_archive, run_crawl_ingest, store_cursors
from starclean.jobs.load_quotes import run_quote_load
from starclean.operators import crawl, documents
from starclean.operators.staging import materialize, repartition_small_scan, store
from starclean.schemas import FEED_DAY_KEY, PRICE_COLUMNS
from starclean.session import run_concurrently
from starclean.sources.raw import read_table, read_tables
from starclean.sources.warehouse import Warehouse

USABLE_SQL = (
    "status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END"
)
DOCUMENT_SQL = """from_json(body, '{"locations": [{"name": "VARCHAR", "gold_type": [{"name": "VARCHAR",
    "data": [{"gia_mua": "VARCHAR", "gia_ban": "VARCHAR", "updated_at": "VARCHAR"}]}]}]}')"""
LATEST_DOCUMENTS_SQL = f"""
    SELECT feed_id, date, {DOCUMENT_SQL} AS data, fetched_at FROM (
        FROM landed_responses WHERE {USABLE_SQL}
        QUALIFY row_number() OVER (PARTITION BY feed_id, date ORDER BY fetched_at DESC, body DESC) = 1)"""


def quotes_sql(daily_documents: str, extra_columns: str = "") -> str:
    return f"""
        SELECT feed_id, date, location, gold_type, quote.gia_mua, quote.gia_ban, quote.updated_at {extra_columns}
        FROM (SELECT * EXCLUDE (product), product.name AS gold_type, unnest(product.data) AS quote
              FROM (SELECT * EXCLUDE (place), place.name AS location, unnest(place.gold_type) AS product
                    FROM (SELECT * EXCLUDE (data), unnest(data.locations) AS place FROM {daily_documents})))"""


def pending_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates still to be crawled for each feed."""
    return crawl.get_pending_days(read_table(spark, data_dir, "crawl_cursor"))


_CURSOR_DAY_SQL = "strptime(nullif(last_crawled_date, ''), '%Y%m%d')"
PENDING_DAYS_SQL = f"""
    SELECT feed_id, strftime(unnest(generate_series(
        coalesce({_CURSOR_DAY_SQL} + INTERVAL 1 DAY, TIMESTAMP '2022-10-01'),
        TIMESTAMP '2023-01-08', INTERVAL 1 DAY)), '%Y%m%d') AS date
    FROM crawl_cursor"""


def crawl_cursor_advance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Advance each feed's cursor through the fetched dates, stopping at the first gap, and save the cursors."""
    cursors, responses, archive = read_tables(
        spark, data_dir, "crawl_cursor", "landed_responses", "quote_archive"
    )
    valid_responses = documents.parse_responses(
        repartition_small_scan(responses)
    ).filter("reason IS NULL")
    missing_days = crawl.exclude_days(
        crawl.get_pending_days(cursors),
        archive.select(*FEED_DAY_KEY).union(valid_responses.select(*FEED_DAY_KEY)),
    )
    updated_cursors = materialize(crawl.advance_cursors(cursors, missing_days))
    store_cursors(Warehouse(spark, data_dir, output_dir), updated_cursors)
    return updated_cursors


CRAWL_CURSOR_ADVANCE_SQL = f"""
    WITH covered AS (
        SELECT feed_id, date, true AS present FROM quote_archive
        UNION SELECT feed_id, date, true FROM landed_responses WHERE {USABLE_SQL}),
    days AS (
        SELECT *, bool_and(present IS NOT NULL) OVER (PARTITION BY feed_id ORDER BY date) AS unbroken
        FROM ({PENDING_DAYS_SQL}) LEFT JOIN covered USING (feed_id, date))
    SELECT feed_id, last_crawled_date AS old_cursor,
        coalesce(max(date) FILTER (unbroken), last_crawled_date) AS new_cursor,
        count(date) - count(present) AS missing_days
    FROM crawl_cursor LEFT JOIN days USING (feed_id) GROUP BY feed_id, last_crawled_date"""


def crawl_ingest_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive each feed's newly landed documents, advance its cursor and return a summary of the archive."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    run_crawl_ingest(warehouse)
    return summarize_archive(warehouse.current("quote_archive"))


CRAWL_INGEST_JOB_SQL = f"""
    WITH archive AS MATERIALIZED (
        SELECT *, NULL AS fetched_at FROM quote_archive
        UNION ALL
        SELECT * FROM ({LATEST_DOCUMENTS_SQL})
        SEMI JOIN ({PENDING_DAYS_SQL}) USING (feed_id, date) ANTI JOIN quote_archive USING (feed_id, date))
    SELECT feed_id, date, count(*) AS documents, coalesce(max(entries), 0) AS quotes, max(fetched_at) AS fetched_at
    FROM archive LEFT JOIN (SELECT feed_id, date, count(*) AS entries FROM ({quotes_sql("archive")}) GROUP BY ALL)
        USING (feed_id, date)
    GROUP BY ALL"""


def archive_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges up to each feed's cursor that have no archived documents."""
    return crawl.find_archive_gaps(
        *read_tables(spark, data_dir, "crawl_cursor", "quote_archive")
    )


ARCHIVE_GAPS_SQL = f"""
    WITH days AS (
        SELECT feed_id, unnest(generate_series(TIMESTAMP '2022-10-01', {_CURSOR_DAY_SQL}, INTERVAL 1 DAY))::DATE AS day
        FROM crawl_cursor),
    missing AS (
        SELECT *, day - (row_number() OVER (PARTITION BY feed_id ORDER BY day))::INTEGER AS run
        FROM (SELECT *, strftime(day, '%Y%m%d') AS date FROM days) ANTI JOIN quote_archive USING (feed_id, date))
    SELECT feed_id, min(date) AS first_date, max(date) AS last_date, count(*) AS missing_days
    FROM missing GROUP BY feed_id, run"""


def flatten_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the archived daily documents into one row per quote, keeping values as raw strings."""
    return documents.flatten_quotes(read_table(spark, data_dir, "quote_archive"))


FLATTEN_QUOTES_SQL = quotes_sql("quote_archive")


def flatten_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten valid responses into quotes and publish invalid ones to ``responses_quarantined`` with a reason."""
    parsed = store(
        documents.parse_responses(
            read_table(spark, data_dir, "landed_responses").distinct()
        )
    )
    quarantine = Warehouse(spark, data_dir, output_dir).table("responses_quarantined")
    quarantine.replace(parsed.filter("reason IS NOT NULL").drop("data"))
    quotes = documents.flatten_quotes(parsed, (*FEED_DAY_KEY, "fetched_at"))
    return quotes.selectExpr("* EXCEPT (fetched_at)", "fetched_at")


FLATTEN_RESPONSES_SQL = quotes_sql(
    f"""(SELECT feed_id, date, fetched_at, {DOCUMENT_SQL} AS data
         FROM (SELECT DISTINCT * FROM landed_responses WHERE {USABLE_SQL}))""",
    ", fetched_at",
)


def parse_quotes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the prices and timestamps of archived quotes, recording validation failures in ``problem``.

    Valid rows are published to ``quotes_parsed``. Invalid rows go to ``quotes_quarantined`` with their raw text.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    parsed = store(
        documents.parse_quotes(
            documents.flatten_quotes(
                repartition_small_scan(warehouse.raw("quote_archive"))
            )
        )
    )
    columns = (
        *FEED_DAY_KEY,
        "location",
        "gold_type",
        *PRICE_COLUMNS,
        "quoted_at",
        "problem",
    )
    valid_quotes, quarantined_quotes = run_concurrently(
        spark,
        lambda: warehouse.publish(
            "quotes_parsed", parsed.filter("problem IS NULL").select(*columns)
        ),
        lambda: warehouse.publish(
            "quotes_quarantined", parsed.filter("problem IS NOT NULL")
        ),
    )
    return valid_quotes.union(quarantined_quotes.select(*columns))


_PRICE_SQL = r"""if(regexp_full_match(trim({0}, ' '), '[0-9]+|[0-9]{{1,3}}((\.[0-9]{{3}})+|(,[0-9]{{3}})+)'),
    [p FOR p IN [TRY_CAST(translate({0}, '., ', '') AS DOUBLE)] IF p > 0 AND p < 1e15][1], NULL)"""
PARSE_QUOTES_SQL = rf"""
    SELECT feed_id, date, location, gold_type,
        {_PRICE_SQL.format("gia_mua")} AS buy_price, {_PRICE_SQL.format("gia_ban")} AS sell_price,
        if(regexp_full_match(trim(updated_at, ' '), '(\d\d/\d\d/\d\d\d\d |\d\d\d\d-\d\d-\d\dT)\d\d:\d\d:\d\d'),
            try_strptime(trim(updated_at, ' '), ['%d/%m/%Y %H:%M:%S', '%Y-%m-%dT%H:%M:%S']), NULL) AS quoted_at,
        CASE WHEN coalesce(trim(location, ' '), '') = '' OR coalesce(trim(gold_type, ' '), '') = '' THEN 'name'
            WHEN buy_price IS NULL OR sell_price IS NULL THEN 'price' WHEN quoted_at IS NULL THEN 'time' END AS problem
    FROM ({FLATTEN_QUOTES_SQL})"""


def load_quotes_to_star(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each day's closing quotes into the star schema, inserting any missing dimension members."""
    return run_quote_load(Warehouse(spark, data_dir, output_dir))


# Surrogate keys for new dimension members are arbitrary, so this query covers only the other columns.
CLOSING_QUOTES_SQL = f"""
    SELECT feed_id, date, place, product, buy_price, sell_price, quoted_at,
        (SELECT min(id) FROM location_dim WHERE lower(trim(city, ' ')) = place) AS known_location_id,
        (SELECT min(id) FROM type_dim WHERE lower(trim(type_name, ' ')) = product) AS known_type_id,
        (SELECT min(id) FROM time_dim WHERE strftime(date_time, '%Y%m%d') = date) AS known_time_id
    FROM (SELECT *, lower(trim(location, ' ')) AS place, lower(trim(gold_type, ' ')) AS product
          FROM ({PARSE_QUOTES_SQL}) WHERE problem IS NULL)
    QUALIFY row_number() OVER (
        PARTITION BY feed_id, date, place, product ORDER BY quoted_at DESC, sell_price DESC, buy_price DESC) = 1"""
