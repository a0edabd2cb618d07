"""Test reports and their side outputs against hand-calculated results for a small warehouse."""

import pytest

from starclean.errors import RowCountMismatchError
from starclean.jobs import dimensions as dimension_job
from starclean.operators.dimensions import upsert, classify_upsert_actions
from starclean.plans import checks, dimensions, facts, feeds, reports, resolution
from starclean.schemas import TYPE_ATTRIBUTES, TYPE_DIM_SCHEMA
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.warehouses import day, make_document, make_fact, make_response

UNIT = "VND/Lượng"

# Product 2 is a duplicate of product 1. Product 3 has the same name but a different purity.
PRODUCTS = [
    (1, "Ring", "75", "ring", "z.k.l"),
    (2, "ring ", "75", "Ring", "Z.K.L"),
    (3, "Ring", None, "ring", "ZKL"),
    (4, "Coin", "24K?", "Coin", None),
]
PLACES = [(1, "Huế", "Centre"), (2, "huế", None)]

# Once product 2 is merged into 1, fact 2 supersedes fact 1. Fact 6 has a null price, and fact 7 is a high outlier.
FACTS = [
    make_fact(1, 0),
    make_fact(2, 1, type=2, buy=101.0),
    make_fact(3, 2, time=2, buy=102.0),
    make_fact(4, 3, time=3, buy=103.0),
    make_fact(5, 4, type=3, buy=104.0),
    make_fact(6, 5, type=4, buy=None, unit=None),
    make_fact(7, 6, type=4, time=3, buy=900.0),
]
SNAPSHOTS = [
    (1, "Ring", "50", None, None, "before", day(0)),
    *[(1, "Ring", None, "ring", None, "before", day(1))] * 2,
    (4, "Coin", "1", "coin", None, "before", day(1)),
    (1, "Band", "75", "ring", None, "final", day(0)),
    (4, "Coin", "1", "coin", "new", "final", day(0)),
]

EXPECTED = {
    facts.fact_row_audit: [
        (1, 1, 2, "superseded"),
        *((id, 1, id, "valid") for id in (2, 3, 4)),
        (5, 3, 5, "valid"),
        (6, 4, 6, "incomplete"),
        (7, 4, 7, "outlier"),
    ],
    facts.cleaning_metrics: [(1, 7, 1, 1, 1, 1, 4)],
    reports.current_price_board: [
        (1, 1, 1, "Dealer", "Ring", "Huế", 4, day(1), 103.0, 102.0, UNIT),
        (1, 3, 1, "Dealer", "Ring", "Huế", 5, day(0), 104.0, 102.0, UNIT),
    ],
    reports.daily_price_summary: [
        (1, day(0).date(), 2, 1, 101.0, 102.0, 101.5, 102.0, 102.0, 102.0),
        (1, day(1).date(), 1, 1, 103.0, 103.0, 103.0, 102.0, 102.0, 102.0),
        (3, day(0).date(), 1, 1, 104.0, 104.0, 104.0, 102.0, 102.0, 102.0),
    ],
    checks.increment_bounds: [
        ("daily", day(5), 3, 1, day(4), day(6)),
        ("ahead", day(9), 0, 0, None, None),
    ],
    checks.remap_impact: [
        ("type", 2, 1, 1, 3),
        ("type", 4, 3, 2, 3),
        ("location", 2, 1, 0, 0),
    ],
    checks.null_profile: [
        ("price_fact", "buy_price", 1, 7),
        ("price_fact", "unit", 1, 7),
        ("type_dim", "purity", 1, 4),
        ("type_dim", "brand", 1, 4),
        ("location_dim", "region", 1, 2),
    ],
    dimensions.snapshot_read_latest: SNAPSHOTS[2:],
    resolution.type_cleaning_metrics: [
        ("purity", 1, 0, 3, 0, 2, 2),
        ("category", 0, 0, 2, 2, 3, 2),
        ("brand", 0, 0, 2, 2, 3, 1),
    ],
}


@pytest.fixture
def run(spark, raw):
    """Seed the raw tables and return a helper that runs a query that publishes tables."""
    raw.put(
        price_fact=FACTS,
        type_dim=PRODUCTS,
        location_dim=PLACES,
        source_dim=[(1, "Dealer", "", "")],
        time_dim=[
            (id, day(day_offset), 2022, 11, 1, 0)
            for id, day_offset in ((1, 0), (2, 0.5), (3, 1))
        ],
        etl_checkpoint=[("daily", day(5)), ("ahead", day(9))],
        id_mapping=[("type", 2, 1), ("type", 4, 3), ("location", 2, 1)],
        type_snapshots=SNAPSHOTS,
    )
    return lambda query: query(spark, raw.path, raw.output)


@pytest.fixture
def published(raw):
    return lambda table_name, *columns: collect_sorted_rows(
        raw.warehouse.table(table_name).read(), *columns
    )


@pytest.mark.parametrize("query", EXPECTED)
def test_report_matches_expected_rows(spark, raw, run, query):
    assert_same_rows(collect_sorted_rows(query(spark, raw.path)), EXPECTED[query])


def test_top_values(spark, raw, run):
    purity_df = checks.top_values(spark, raw.path).filter("column_name = 'purity'")
    assert collect_sorted_rows(purity_df, "value_rank", "value", "row_count") == [
        (1, "75", 2),
        (2, None, 1),
        (3, "24K?", 1),
    ]


def test_empty_dimension_returns_one_metrics_row_per_attribute(spark, raw):
    expected = [
        (attribute, 0, 0, 0, 0, 0, 0) for attribute in ("brand", "category", "purity")
    ]
    assert (
        collect_sorted_rows(resolution.type_cleaning_metrics(spark, raw.path))
        == expected
    )


def test_fuzzy_merge_publishes_id_mapping(run, published):
    remapped_df = run(resolution.merge_types_fuzzy).filter("moved")
    assert collect_sorted_rows(remapped_df) == [(2, 2, 1, True), (5, 3, 1, True)]
    assert published("type_id_merges") == [(2, 1), (3, 1)]


def test_resolve_locations_publishes_id_mapping(run, published):
    assert collect_sorted_rows(
        run(resolution.resolve_locations), "id", "canonical_id", "fact_rows"
    ) == [(1, 1, 7), (2, 1, 0)]
    assert published("location_id_merges") == [(2, 1)]


def test_changes_between_snapshots_are_published(run, published):
    changes = collect_sorted_rows(run(dimensions.diff_snapshots))
    assert (
        changes
        == published("type_changes")
        == [(1, "Ring", None, "75", "ring", "ring")]
    )


def test_rekey_locations_adds_only_new_aliases_on_rerun(raw, run):
    run(dimensions.rekey_locations)
    raw.put(location_dim=[PLACES[0], (3, "Vinh", None)])
    assert collect_sorted_rows(run(dimensions.rekey_locations)) == [
        (1, "Huế", "Centre"),
        (1, "huế", None),
        (3, "Vinh", None),
    ]


def test_upsert_products(frame):
    updated_row = (2, "ring ", None, "Ring", "Z.K.L")
    existing_df = frame(PRODUCTS[:3], **TYPE_DIM_SCHEMA)
    incoming_df = frame([updated_row, *PRODUCTS[2:]], **TYPE_DIM_SCHEMA)
    assert collect_sorted_rows(upsert(existing_df, incoming_df)) == [
        PRODUCTS[0],
        updated_row,
        *PRODUCTS[2:],
    ]
    actions = collect_sorted_rows(
        classify_upsert_actions(existing_df, incoming_df, TYPE_ATTRIBUTES)
    )
    assert actions == [(1, "kept"), (2, "updated"), (3, "unchanged"), (4, "inserted")]


def test_invalid_responses_and_quotes_are_quarantined_unmodified(raw, run, published):
    # The price is synthetic and intentionally malformed.
    failed_response = make_response(2, 0, "2", status=503)
    malformed_price = " 6.8e "
    raw.put(
        landed_responses=[make_response(1, 0, "1"), failed_response],
        quote_archive=[(1, "20221001", make_document("1", malformed_price))],
    )
    assert (
        run(feeds.flatten_responses).count() == 1
        and run(feeds.parse_quotes).count() == 2
    )
    assert published("responses_quarantined") == [(*failed_response, "http_status")]
    quarantined = published("quotes_quarantined", "gia_mua", "updated_at", "problem")
    assert quarantined == [(malformed_price, "01/10/2022 09:00:00", "price")]


def test_merge_fails_on_row_count_mismatch(raw, monkeypatch):
    def clean_types_with_duplicates(types, rules, **_):
        return types.union(types).selectExpr("*", "id AS canonical_id")

    raw.put(type_dim=[(id, f"Ring {id}", None, None, None) for id in range(9)])
    monkeypatch.setattr(dimension_job, "clean_types", clean_types_with_duplicates)
    with pytest.raises(RowCountMismatchError):
        dimension_job.refresh_types(raw.warehouse, merge=True, one_row_per_id=True)
    assert not raw.warehouse.table(dimension_job.CLEAN_TYPES).exists()
