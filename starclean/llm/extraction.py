"""Extract the main text of web pages using wrapper induction over pages from the same host."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    lit,
    lower,
    octet_length,
    regexp_extract,
    xxhash64,
)
from pyspark.sql.types import StringType, StructType

from starclean.llm.columns import pack_columns, sanitize_text
from starclean.llm.dom import parse
from starclean.llm.workers import prepare_workers
from starclean.llm.wrapper import extract_articles
from starclean.operators.joins import lookup_join

# Fixed overhead added to each page's size, so the byte budget also limits the number of pages per cohort.
_PAGE_BYTES = 4_096


def extract_host(url: Column) -> Column:
    """Return the lowercase host without credentials or port, or an empty string if the URL is null or has no host."""
    pattern = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:(?=//))?(?://)?(?:[^/?#@]*@)?([^/?#:]*)"
    return lower(regexp_extract(coalesce(url.cast("string"), lit("")), pattern, 1))


def extract_main_text(
    pages: DataFrame, cohort_bytes: int = 2 * 1024 * 1024
) -> DataFrame:
    """Replace ``html`` with a ``text`` column holding the article's blocks in document order, one per line.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and reader comments are removed.
    Each host's pages are hash-partitioned into cohorts of about ``cohort_bytes``, and a wrapper is
    induced from all pages in each cohort, so a large host is spread across many tasks. Pages without a
    ``url`` are treated as one host. A single-page cohort has no shared template text to remove, so
    extraction relies on markup and text length. A null or empty page gives empty text, and duplicate
    rows are each processed.

    Pages are never truncated, and empty input gives empty output. If regions tie, the first is
    selected. Other columns are preserved, including nulls, but an existing ``text`` is overwritten.
    """
    html = sanitize_text("html")
    keyed_df = pages.select(
        pack_columns(pages.drop("html", "text").columns).alias("row"),
        extract_host(col("url")).alias("host"),
        xxhash64("page_id", "url", html).alias("draw"),
        html.alias("html"),
    )
    host_bytes = F.sum(octet_length("html").cast("bigint") + _PAGE_BYTES)
    large_hosts_df = (
        keyed_df.groupBy("host")
        .agg(ceil(host_bytes / cohort_bytes).alias("cohorts"))
        .filter("cohorts > 1")
    )
    with_cohort_df = lookup_join(
        keyed_df, large_hosts_df, "host", spread_by=["draw"]
    ).selectExpr(
        "row", "host", "pmod(draw, coalesce(cohorts, 1)) AS cohort", "draw", "html"
    )
    prepare_workers(pages.sparkSession)
    schema = (
        StructType()
        .add("row", keyed_df.schema["row"].dataType)
        .add("text", StringType())
    )
    return (
        with_cohort_df.groupBy("host", "cohort")
        .applyInArrow(_extract_cohort, schema)
        .select("row.*", "text")
    )


def _extract_cohort(pages: pa.Table) -> pa.Table:
    pages = pages.sort_by("draw")
    texts = extract_articles([parse(html) for html in pages["html"].to_pylist()])
    return pa.table({"row": pages["row"], "text": pa.array(texts, pages["html"].type)})
