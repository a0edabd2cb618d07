"""Test each built-in query against its reference SQL, or against its invariants when it has no SQL equivalent."""

import inspect
import re

import pytest

from starclean.catalogue import find_queries
from starclean.plans import (
    checks,
    facts,
    feeds,
    matching,
    outliers,
    resolution,
    streams,
)
from tests.compare import (
    allowed_quartiles,
    assert_flags_fit_approximate_fences,
    assert_matches_sql,
    connect_duckdb,
    collect_sorted_rows,
)

QUERIES = find_queries()
SQL_BY_QUERY = {
    name: getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None)
    for name, query in QUERIES.items()
}


def get_physical_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", [name for name in QUERIES if SQL_BY_QUERY[name]])
def test_query_matches_reference_sql(spark, medium_dir, name, capsys):
    result_df = QUERIES[name](spark, medium_dir)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|EvalPython",
        get_physical_plan(result_df, capsys),
    )
    assert_matches_sql(result_df, medium_dir, SQL_BY_QUERY[name])


@pytest.mark.parametrize("query", [facts.scan_since_mark, facts.filter_lookback])
def test_incremental_filter_is_pushed_down(spark, small_dir, query, capsys):
    assert re.search(
        r"PushedFilters:.*GreaterThan\w*\(recorded_at",
        get_physical_plan(query(spark, small_dir), capsys),
    )


def test_dedup_uses_partial_aggregation_before_shuffle(spark, small_dir, capsys):
    plan = get_physical_plan(facts.dedup_latest(spark, small_dir), capsys)
    assert "partial_max_by" in plan and "Window" not in plan


def test_approx_outlier_flags_match_reported_quartiles(spark, medium_dir):
    rows = outliers.flag_outliers_approx(spark, medium_dir).collect()
    ((buy_q1, buy_q3, sell_q1, sell_q3),) = {row[4:] for row in rows}
    for column, quartiles in (
        ("buy_price", (buy_q1, buy_q3)),
        ("sell_price", (sell_q1, sell_q3)),
    ):
        assert all(
            q in allowed
            for q, allowed in zip(
                quartiles, allowed_quartiles(row[column] for row in rows)
            )
        )

    def is_outlier(price, q1, q3):
        return price is not None and not q1 - 1.5 * (q3 - q1) <= price <= q3 + 1.5 * (
            q3 - q1
        )

    for row in rows:
        assert row.is_deleted == (
            is_outlier(row.buy_price, buy_q1, buy_q3)
            or is_outlier(row.sell_price, sell_q1, sell_q3)
        )


def test_approx_fences_by_type(spark, medium_dir):
    prices_sql = """SELECT type_id, name, list(price)
        FROM (UNPIVOT price_fact ON buy_price, sell_price INTO NAME name VALUE price) GROUP BY ALL"""
    prices = {
        (type_id, name): values
        for type_id, name, values in connect_duckdb(medium_dir)
        .sql(prices_sql)
        .fetchall()
    }
    fences = collect_sorted_rows(outliers.approx_fences_by_type(spark, medium_dir))
    assert [row[:2] for row in fences] == sorted(prices)
    for type_id, name, n, q1, q3, lower, upper in fences:
        allowed_q1, allowed_q3 = allowed_quartiles(prices[type_id, name])
        assert (
            n == len(prices[type_id, name])
            and q1 in allowed_q1
            and q3 in allowed_q3
            and q1 <= q3
        )
        assert (lower, upper) == (q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))


def test_approx_duplicate_rate_is_within_tolerance(spark, large_dir):
    counts_sql = "SELECT source_id, count(*), count(DISTINCT (type_id, location_id, time_id)) FROM price_fact GROUP BY 1"
    exact_counts = sorted(connect_duckdb(large_dir).sql(counts_sql).fetchall())
    estimates = collect_sorted_rows(checks.approx_duplicate_rate(spark, large_dir))
    for estimate, (source_id, row_count, key_count) in zip(
        estimates, exact_counts, strict=True
    ):
        assert estimate[:2] == (source_id, row_count)
        assert (
            abs(estimate[2] - key_count) <= max(0.05 * key_count, 2)
            and 1 <= estimate[2] <= row_count
        )
        assert estimate[3] == 1 - estimate[2] / row_count


def test_approx_similar_names_has_high_recall(spark, medium_dir):
    approx_pairs = collect_sorted_rows(matching.approx_similar_names(spark, medium_dir))
    exact_pairs = (
        connect_duckdb(medium_dir).sql(matching.COSINE_SIMILARITY_JOIN_SQL).fetchall()
    )
    assert set(approx_pairs) <= set(exact_pairs) and len(set(approx_pairs)) == len(
        approx_pairs
    ) >= 0.95 * len(exact_pairs)


def test_closing_quotes_get_one_surrogate_key_per_natural_key(spark, medium_dir):
    loaded_df = feeds.load_quotes_to_star(spark, medium_dir)
    assert_matches_sql(
        loaded_df.drop("location_id", "type_id", "time_id"),
        medium_dir,
        feeds.CLOSING_QUOTES_SQL,
    )
    for key_column, dimension in (
        ("place", "location"),
        ("product", "type"),
        ("date", "time"),
    ):
        members = collect_sorted_rows(
            loaded_df.select(
                key_column, f"known_{dimension}_id", f"{dimension}_id"
            ).distinct()
        )
        existing_ids = {
            id
            for (id,) in connect_duckdb(medium_dir)
            .sql(f"SELECT id FROM {dimension}_dim")
            .fetchall()
        }
        assert (
            len({key for key, _, _ in members})
            == len({id for _, _, id in members})
            == len(members)
        )
        assert all(
            id == known_id if known_id is not None else id not in existing_ids | {None}
            for _, known_id, id in members
        )


@pytest.mark.parametrize(
    ("query", "mappings"),
    [
        (streams.stream_fact_job, facts.SAVED_MAPPINGS_SQL),
        (
            streams.stream_clean_all_job,
            resolution.fresh_mappings_sql(brand="coalesce(brand, '')"),
        ),
    ],
)
def test_fact_streams_keep_latest_complete_records(spark, medium_dir, query, mappings):
    clean_df = query(spark, medium_dir)
    assert_matches_sql(
        clean_df.drop("is_deleted"), medium_dir, streams.streamed_facts_sql(mappings)
    )
    assert_flags_fit_approximate_fences(clean_df)
