"""Tests for batch jobs, including incremental runs and crash recovery."""

import logging
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from starclean import cli
from starclean.jobs import soft_delete
from starclean.jobs.soft_delete import TypeMergeMode, run_soft_delete
from starclean.jobs.table_check import run_table_check
from starclean.schemas import PRICE_FACT_SCHEMA, TABLE_SCHEMAS
from starclean.sources.database import Database
from starclean.sources.warehouse import Warehouse
from tests.compare import collect_sorted_rows
from tests.warehouses import day, make_fact

PLACES = [(1, "Hà Nội", "North"), (2, "HN", None), (3, "Huế", "Centre")]
PRODUCTS = [
    (1, "Ring", "99,9", "gold_bar", "Vàng Zkl"),
    (2, "ring ", None, "Bar-GOLD", "Vàng Zkl"),
    (3, "Coin", "999", "coin", None),
]
INITIAL_FACTS = [
    make_fact(1, 0),
    make_fact(2, 1, place=2),
    make_fact(3, 2, type=2),
    make_fact(4, 5, time=500, unit="VND/chi"),
]
INCREMENTAL_FACTS = [
    make_fact(5, 4.5, time=501),
    make_fact(6, 6, time=500, buy=None),
    make_fact(7, 1, time=502),
    make_fact(8, None, time=503),
]


@pytest.fixture
def warehouse(raw):
    raw.put(
        location_dim=PLACES,
        type_dim=PRODUCTS,
        match_rules=[("ha noi", "hn", "force")],
        price_fact=INITIAL_FACTS,
    )
    return raw.warehouse


def simulate_crash(*_):
    raise InterruptedError


def test_clean_layer_jdbc_round_trip_without_match_rules(spark, warehouse):
    database = Database.embedded(spark)
    for name in ("price_fact", "type_dim", "location_dim"):
        database.write(
            warehouse.raw(name).toDF(*map(str.upper, TABLE_SCHEMAS[name])), name
        )
    common_args = ["--jdbc-url", database.url, "--output", warehouse.output_dir]
    cli.main(["clean-layer", *common_args, "--no-snapshots"])
    cli.main(["to-database", *common_args])
    assert collect_sorted_rows(
        database.read(spark, "price_fact_clean"), "id", "location_id"
    ) == [(2, 1), (3, 1), (4, 1)]


def test_clean_layer_persists_tables_and_watermark_in_database(
    spark, raw, warehouse, frame, tmp_path
):
    def run_job(output_dir):
        options = [
            "--driver-class",
            "org.apache.derby.jdbc.EmbeddedDriver",
            "--readers",
            "2",
            "--writers",
            "2",
        ]
        cli.main(
            [
                "clean-layer",
                "--jdbc-url",
                database.url,
                "--in-database",
                "--output",
                str(output_dir),
                *options,
            ]
        )
        return collect_sorted_rows(
            database.read(spark, "price_fact_clean"), "id", "is_deleted"
        )

    database = Database.embedded(spark)
    raw.put(etl_checkpoint=[("clean-layer", day(1))])
    for name in ("price_fact", "type_dim", "location_dim", "etl_checkpoint"):
        database.write(warehouse.raw(name), name)
    assert run_job(raw.output) == [(2, 0), (3, 0), (4, 0)]
    database.write(
        frame(
            [*INCREMENTAL_FACTS, make_fact(9, 6, time=9, buy=1.0)], **PRICE_FACT_SCHEMA
        ),
        "price_fact",
        "append",
    )
    assert run_job(raw.output) == [(2, 0), (3, 0), (5, 0), (9, 0)]
    assert run_job(tmp_path / "another") == [(2, 0), (3, 0), (5, 0), (7, 0), (9, 1)]
    assert collect_sorted_rows(database.read(spark, "etl_checkpoint")) == [
        ("clean-layer", day(1)),
        ("clean_layer", day(6)),
    ]
    assert [
        database.read(spark, f"{name}_dim_clean").count()
        for name in ("type", "location")
    ] == [3, 3]


@pytest.mark.parametrize("job", [run_soft_delete])
def test_dimensions_are_snapshotted_before_and_after_cleaning(warehouse, job):
    def read_snapshot(name, tag):
        return collect_sorted_rows(
            warehouse.snapshots.restore(name, tag, TABLE_SCHEMAS[name])
        )

    job(warehouse)
    assert read_snapshot("location_dim", "before_loc_norm") == PLACES
    assert read_snapshot("location_dim", "after_loc_norm") == [
        (1, "HN", None),
        PLACES[0],
        PLACES[2],
    ]
    assert read_snapshot("type_dim", "before_type_enrich") == PRODUCTS
    imputed_row = (2, "ring ", "99,9", "Bar-GOLD", "Vàng Zkl")
    assert read_snapshot("type_dim", "after_type_enrich") == [
        PRODUCTS[0],
        imputed_row,
        PRODUCTS[2],
    ]


def test_reloaded_product_is_merged_in_one_run_without_changing_other_brands(raw):
    products = [
        (1, "Ring", "75", "ring", "Z.K.L"),
        (2, "Coin", "99", "coin", "Vàng Zkl"),
    ]
    raw.put(type_dim=products, price_fact=[make_fact(5, 1)])
    run_soft_delete(raw.warehouse, TypeMergeMode.EXACT, snapshots=False)
    raw.put(type_dim=[*products, (3, *products[0][1:])])
    raw.put(
        price_fact=[
            make_fact(1, None, type=3),
            make_fact(5, 1),
            make_fact(6, 1.5, type=3),
        ]
    )
    run_soft_delete(raw.warehouse, TypeMergeMode.EXACT, snapshots=False)
    facts_df, types_df = (
        raw.warehouse.current(name) for name in ("price_fact", "type_dim")
    )
    assert collect_sorted_rows(facts_df, "id", "type_id", "is_deleted") == [
        (1, 1, 0),
        (5, 1, 1),
        (6, 1, 0),
    ]
    assert collect_sorted_rows(types_df, "id", "brand", "is_deleted") == [
        (1, "ZKL", 0),
        (2, "VÀNG ZKL", 0),
        (3, "ZKL", 1),
    ]


def test_soft_delete_recovers_from_crash_and_resumes_from_watermark(
    raw, warehouse, monkeypatch
):
    def collect_facts():
        return collect_sorted_rows(
            warehouse.current("price_fact"),
            "id",
            "type_id",
            "location_id",
            "is_deleted",
            "is_delete",
        )

    path = f"{raw.path}/price_fact.parquet"
    pq.write_table(pq.read_table(path).drop_columns(["is_deleted", "is_delete"]), path)
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(soft_delete, "repair_facts", simulate_crash)
        run_soft_delete(warehouse, TypeMergeMode.EXACT, snapshots=False)

    cli.main(
        ["soft-delete", "--input", raw.path, "--output", raw.output, "--merge-types"]
    )
    assert collect_facts() == [
        (1, 1, 1, 1, 1),
        (2, 1, 1, 1, 1),
        (3, 1, 1, 0, 0),
        (4, 1, 1, 0, 0),
    ]
    assert collect_sorted_rows(
        warehouse.current("price_fact").select("unit").distinct()
    ) == [("VND/Lượng",)]
    assert collect_sorted_rows(
        warehouse.current("type_dim"), "id", "purity", "brand", "is_deleted"
    ) == [
        (1, "99.90%", "VÀNG ZKL", 0),
        (2, "99.90%", "VÀNG ZKL", 1),
        (3, "999", None, 0),
    ]
    assert collect_sorted_rows(
        warehouse.table(soft_delete.FILLED_TYPES).read(), "id", "purity_before"
    ) == [(2, None)]
    assert warehouse.marks.get("daily") == day(5)

    raw.put(
        price_fact=INITIAL_FACTS + INCREMENTAL_FACTS,
        type_dim=[*PRODUCTS, (4, "COIN", "999", "Coin", None)],
    )
    assert run_soft_delete(warehouse, TypeMergeMode.EXACT, snapshots=False) == (
        3,
        day(6),
    )
    assert collect_facts()[2:] == [
        (id, 1, 1, 1, 1) if id in (4, 6) else (id, 1, 1, 0, 0) for id in range(3, 9)
    ]
    assert collect_sorted_rows(warehouse.current("type_dim"), "id", "is_deleted") == [
        (1, 0),
        (2, 1),
        (3, 0),
        (4, 1),
    ]


def test_table_check_continues_after_unreadable_tables(spark, raw, warehouse):
    warehouse.publish("type_dim_clean", warehouse.raw("type_dim").limit(0))
    Path(raw.path, "location_dim.parquet").write_text("made up, and no Parquet file")
    assert collect_sorted_rows(
        run_table_check(Warehouse(spark, raw.path, raw.output))
    ) == [
        ("location_dim", "raw", False, None, None),
        ("location_dim_clean", "clean", False, None, None),
        ("price_fact", "raw", True, 4, "1,2,3"),
        ("price_fact_clean", "clean", False, None, None),
        ("type_dim", "raw", True, 3, "1,2,3"),
        ("type_dim_clean", "clean", True, 0, ""),
    ]


def test_cli_runs_query_by_name(raw, warehouse):
    cli.main(["query", "fold_accents", "--input", raw.path, "--output", raw.output])
    assert collect_sorted_rows(warehouse.table("fold_accents").read(), "folded") == [
        ("ha noi",),
        ("hn",),
        ("hue",),
    ]
