import random

import pytest
from pyspark.sql.functions import expr

from starclean.operators import facts as steps
from starclean.operators.quartiles import Quartiles
from starclean.operators.remap import remap, remap_and_flag
from starclean.operators.sequences import with_consecutive_ids, with_preceding_max
from starclean.operators.versions import upsert_latest, get_latest_records
from starclean.schemas import PRICE_FACT_SCHEMA
from starclean.tuning import BROADCAST_BYTES
from tests.compare import collect_sorted_rows
from tests.warehouses import day, make_fact


@pytest.fixture
def facts(frame):
    return lambda *rows: frame(rows, **PRICE_FACT_SCHEMA)


def test_get_latest_records_breaks_ties_by_id_and_ranks_null_timestamps_last(facts):
    versions_df = facts(
        make_fact(1, 5),
        make_fact(2, 5),
        make_fact(3, None),
        make_fact(4, None, time=2),
        make_fact(5, None, time=2),
    )
    assert collect_sorted_rows(
        get_latest_records(versions_df, count_as="versions"), "id", "versions"
    ) == [(2, 3), (5, 2)]


@pytest.mark.parametrize("broadcast_bytes", [0, 1_000_000])
def test_upsert_keeps_latest_record_per_key(facts, configure, broadcast_bytes):
    configure(BROADCAST_BYTES, broadcast_bytes)
    target_df = facts(
        make_fact(1, 5),
        make_fact(2, 5, time=2),
        make_fact(3, 5, time=3),
        make_fact(4, 5, time=None),
    )
    updates_df = facts(
        make_fact(1, 5),
        make_fact(5),
        make_fact(6, 6, time=2),
        make_fact(7, 7, time=None),
        make_fact(8, time=4),
        make_fact(9, time=4),
    )
    assert collect_sorted_rows(upsert_latest(target_df, updates_df), "id") == [
        (1,),
        (3,),
        (6,),
        (7,),
        (9,),
    ]


def test_deduplication_distinguishes_keys_with_nulls_in_different_columns(facts):
    assert (
        get_latest_records(
            facts(make_fact(1, type=None, place=2), make_fact(2, type=2, place=None))
        ).count()
        == 2
    )


def test_quote_is_dropped_when_latest_version_is_incomplete(facts):
    versions_df = facts(make_fact(1, 1), make_fact(2, 2, sell=None))
    assert collect_sorted_rows(steps.get_current_quotes(versions_df, {}), "id") == []
    assert collect_sorted_rows(
        steps.get_current_quotes(versions_df, {}, drop_incomplete_first=True), "id"
    ) == [(1,)]


def test_lookback_bound_is_inclusive_and_watermark_is_exclusive(facts):
    facts_df = facts(
        make_fact(1, 3.999),
        make_fact(2, 4),
        make_fact(3, 5),
        make_fact(4, 5.001),
        make_fact(5, None),
    )
    assert collect_sorted_rows(
        facts_df.filter(steps.is_in_lookback_window(day(5))), "id"
    ) == [(2,), (3,), (4,)]
    assert collect_sorted_rows(
        facts_df.filter(steps.is_after_watermark(day(5))), "id"
    ) == [(4,)]


def test_soft_delete_flags_are_set_only_in_lookback_window_and_never_cleared(facts):
    facts_df = facts(
        make_fact(1, 0, buy=None, flags=(0, None)),
        make_fact(2, 5, flags=(0, None)),
        make_fact(3, 6, flags=(1, 0)),
        make_fact(4, 6, time=2, buy=None),
        make_fact(5, 6, time=3, buy=900.0),
        make_fact(6, None, buy=900.0),
    )
    in_window = steps.is_in_lookback_window(day(5))
    quartiles = {"buy_price": Quartiles(4, 99.0, 101.0)}
    flagged_df = steps.flag_superseded(
        steps.flag_outliers(
            steps.flag_incomplete(facts_df, in_window), quartiles, in_window
        ),
        in_window,
    )
    assert collect_sorted_rows(flagged_df, "id", *steps.SOFT_DELETE_COLUMNS) == [
        (1, 0, None),
        (2, 1, 1),
        (3, 1, 0),
        (4, 1, 1),
        (5, 1, 0),
        (6, 0, 0),
    ]


def test_remap_is_not_transitive(facts, frame):
    mapping = {
        "type_id": frame([(1, 2), (2, 1), (3, 3)], old_id="bigint", new_id="bigint")
    }
    facts_df = facts(*(make_fact(id, type=id) for id in (1, 2, 3, 4)))
    assert remap(facts_df, mapping).columns == facts_df.columns
    assert collect_sorted_rows(
        remap_and_flag(facts_df, mapping), "id", "type_id", "location_id", "moved"
    ) == [
        (1, 2, 1, True),
        (2, 1, 1, True),
        (3, 3, 1, False),
        (4, 4, 1, False),
    ]


def test_convert_prices_is_idempotent(facts):
    converted_df = steps.convert_prices(
        facts(
            make_fact(1, unit="VND/chỉ", sell=None),
            make_fact(2, unit="USD/oz"),
            make_fact(3, unit=None),
        )
    )
    assert collect_sorted_rows(
        converted_df, "id", "buy_price", "sell_price", "unit", "comparable"
    ) == [
        (1, 1000.0, None, "VND/Lượng", True),
        (2, 100.0, 102.0, "USD/oz", False),
        (3, 100.0, 102.0, None, False),
    ]
    assert collect_sorted_rows(
        steps.convert_prices(converted_df)
    ) == collect_sorted_rows(converted_df)


def test_preceding_max_across_full_id_range(frame):
    rng = random.Random(1)
    ids = sorted(
        {
            rng.randrange(-(2**bits), 2**bits)
            for bits in (4, 20, 38, 63)
            for _ in range(60)
        }
    )
    values = [rng.choice((None, i + rng.randrange(30))) for i in range(len(ids))]
    expected = [
        (id, max((v for v in values[:i] if v is not None), default=None))
        for i, id in enumerate(ids)
    ]
    result_df = with_preceding_max(
        frame(list(zip(ids, values)), id="bigint", value="int"),
        "id",
        "value",
        "earlier",
    )
    assert collect_sorted_rows(result_df, "id", "earlier") == expected


def test_consecutive_ids(spark):
    numbered_df = with_consecutive_ids(
        spark.range(0, 300, 3), expr("id div 40"), ["id"], "number", after=10
    )
    assert collect_sorted_rows(numbered_df) == [(3 * i, 11 + i) for i in range(100)]
