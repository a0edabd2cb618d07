from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from starclean.operators import dimensions, history, resolve
from starclean.operators.conform import detect_schema_drift, conform_to_schema
from starclean.operators.constraints import constraint_violations, count_violations
from starclean.operators.impute import impute_from_group, impute_from_table
from starclean.schemas import (
    PRICE_FACT_SCHEMA,
    STAR_TABLES,
    TABLE_SCHEMAS,
    TYPE_DIM_SCHEMA,
)
from tests.compare import collect_sorted_rows
from tests.warehouses import day, make_fact


@pytest.fixture
def types(frame):
    return lambda *rows: frame(rows, **TYPE_DIM_SCHEMA)


def test_group_mode_imputation_breaks_ties_and_falls_back_to_defaults(types):
    types_df = types(
        (1, "x", "b", "other", None),
        (2, "x", "a", None, None),
        (3, "x", " Unknown", "nan", None),
        (4, "x", None, "Coin", "Z"),
    )
    imputed_df = impute_from_group(
        types_df, col("brand"), resolve.TYPE_IMPUTATION_RULES
    )
    assert collect_sorted_rows(
        imputed_df, "id", "purity", "category", "purity_filled"
    ) == [
        (1, "b", "Gold bar", False),
        (2, "a", "Gold bar", False),
        (3, "a", "Gold bar", True),
        (4, "99.99%", "Coin", True),
    ]


def test_table_mode_imputation_excludes_nulls_from_mode(frame):
    units_df = frame([(None,), (None,), ("",)], unit="string")
    assert collect_sorted_rows(impute_from_table(units_df, "unit", "x")) == [
        ("", False),
        ("", True),
        ("", True),
    ]
    assert collect_sorted_rows(
        impute_from_table(units_df.filter("unit IS NULL"), "unit", "x")
    ) == [("x", True), ("x", True)]


def test_placeholder_cities_merge_unless_excluded(frame):
    rows = [
        (1, "Unknown", "North"),
        (2, "unknown ", "South"),
        (3, "Huế", None),
        (4, "HUẾ", None),
    ]
    locations_df = frame(rows, **TABLE_SCHEMAS["location_dim"])
    for excluded_names, expected in (((), [1, 1, 3, 3]), (("unknown",), [1, 2, 3, 3])):
        resolved_df = resolve.resolve_locations(
            locations_df, None, keep_apart=excluded_names
        )
        assert [
            canonical_id
            for _, canonical_id in collect_sorted_rows(
                resolved_df, "id", "canonical_id"
            )
        ] == expected


def test_category_labels(frame):
    spellings = [
        "fine jewelry",
        "gold_bar",
        "Bar-GOLD",
        "jewelry",
        "24k coin",
        "--",
        None,
    ]
    labelled_df = resolve.label_categories(
        frame(list(enumerate(spellings)), id="bigint", category="string")
    )
    labels = [label for _, label in collect_sorted_rows(labelled_df, "id", "label")]
    assert labels == [
        "Jewelry",
        "Bar Gold",
        "Bar Gold",
        "Jewelry",
        "24K Coin",
        None,
        None,
    ]


def test_deduplication_ignores_only_case_and_surrounding_spaces(types):
    types_df = types(
        (5, " RING", "75", None, None),
        (2, "Ring ", "75", None, None),
        (3, "ring", "75", None, ""),
        (4, "ring\t", "75", None, None),
        (6, "ring", None, "75", None),
    )
    assert collect_sorted_rows(
        resolve.with_canonical_id(types_df), "id", "canonical_id"
    ) == [(2, 2), (3, 3), (4, 4), (5, 2), (6, 6)]
    assert collect_sorted_rows(
        resolve.deduplicate_dimension(types_df), "id", "type_name", "members"
    )[0] == (2, "Ring ", 2)


def test_clean_types_accepts_missing_brand_column(types):
    types_df = types(
        (1, "Ring", "99,9", "gold_bar", None),
        (2, "ring", None, "other", None),
        (3, "coin", "999", "", None),
    )
    assert collect_sorted_rows(
        resolve.clean_types(types_df.drop("brand"), None),
        *TYPE_DIM_SCHEMA,
        "canonical_id"
    ) == [
        (1, "Ring", "99.90%", "Bar Gold", None, 1),
        (2, "ring", "99.90%", "Bar Gold", None, 1),
        (3, "coin", None, "Bar Gold", None, 3),
    ]


def test_conform_to_schema_fills_delete_flags_and_casts_types(frame):
    drifted_df = frame([("7", 1, "x")], ID="string", IS_DELETED="bigint", note="string")
    assert detect_schema_drift(drifted_df.columns, ["id", "unit", "is_deleted"]) == (
        ["unit"],
        ["note"],
    )
    assert conform_to_schema(drifted_df, PRICE_FACT_SCHEMA).dtypes == list(
        PRICE_FACT_SCHEMA.items()
    )
    assert collect_sorted_rows(
        conform_to_schema(drifted_df, PRICE_FACT_SCHEMA),
        "id",
        "unit",
        "is_deleted",
        "is_delete",
    ) == [(7, None, 1, 1)]
    assert collect_sorted_rows(
        conform_to_schema(drifted_df.select("ID"), PRICE_FACT_SCHEMA),
        "is_deleted",
        "is_delete",
    ) == [(0, 0)]


def test_apply_patches(types, frame):
    types_df = types((1, "x", None, " ", None), (2, "y", None, None, None))
    patches_df = frame(
        [(1, "75", "Coin"), (9, "1", "z")],
        id="bigint",
        purity="string",
        category="string",
    )
    columns = ("id", "purity", "category", "patched_cells")
    assert collect_sorted_rows(
        dimensions.apply_patches(types_df, patches_df), *columns
    ) == [(1, "75", " ", 1), (2, None, None, 0)]
    assert collect_sorted_rows(
        dimensions.apply_patches(types_df, patches_df, overwrite=True), *columns
    )[0] == (1, "75", "Coin", 2)


def test_new_date_keys_are_assigned_chronologically(frame):
    days_df = frame(
        [(date(2023, 1, 2),), (date(2022, 12, 30),), (date(2022, 12, 31),)], day="date"
    )
    time_rows = [(8, datetime(2022, 12, 31, 9)), (3, datetime(2022, 12, 31, 17))]
    time_dim_df = frame(time_rows, id="bigint", date_time="timestamp_ntz")
    assert [
        row[1]
        for row in collect_sorted_rows(
            dimensions.assign_date_keys(days_df, time_dim_df), "key", "id"
        )
    ] == [9, 3, 10]
    assert [
        row[1]
        for row in collect_sorted_rows(
            dimensions.assign_date_keys(days_df, time_dim_df.limit(0)), "key", "id"
        )
    ] == [1, 2, 3]


def test_history_closes_version_when_id_is_missing_from_snapshot(frame):
    observations = [(1, None, "a", 0), (1, None, "a", 0), (1, None, "b", 0)]
    observations += [(2, "x", "a", 1), (1, None, "a", 2), (1, "y", "a", 3)]
    rows = [(id, purity, tag, day(offset)) for id, purity, tag, offset in observations]
    snapshots_df = frame(
        rows, id="bigint", purity="string", tag="string", taken_at="timestamp_ntz"
    )
    assert collect_sorted_rows(
        history.build_attribute_history(snapshots_df, ["purity"])
    ) == [
        (1, 1, None, day(0), day(1)),
        (1, 2, None, day(2), day(3)),
        (1, 3, "y", day(3), None),
        (2, 1, "x", day(1), day(2)),
    ]


def test_reports_all_constraint_violation_types(frame):
    rows_by_table = {
        "price_fact": [make_fact(1), make_fact(1, type=9), make_fact(None, type=None)],
        "type_dim": [(1, None, None, None, None), (1, "x", None, None, None)],
        "location_dim": [(1, "x", None)],
        "source_dim": [(1, "x", None, None)],
        "time_dim": [(1, day(0), None, None, None, None)],
    }
    violations_df = constraint_violations(
        {
            name: frame(rows_by_table[name], **TABLE_SCHEMAS[name])
            for name in STAR_TABLES
        }
    )
    assert collect_sorted_rows(
        count_violations(violations_df).filter("violations > 0")
    ) == [
        ("price_fact", "id", "not_null", 1),
        ("price_fact", "id", "primary_key", 2),
        ("price_fact", "type_id", "foreign_key", 1),
        ("price_fact", "type_id", "not_null", 1),
        ("type_dim", "id", "primary_key", 2),
        ("type_dim", "type_name", "not_null", 1),
    ]
