"""Test streaming queries with late-arriving data, restarts and replayed micro-batches."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from starclean import cli
from starclean.sources.files import Folder
from starclean.streaming import appends, upserts
from starclean.streaming.facts import RECENT_FACTS, start_from_watermark
from starclean.streaming.sources import CATCH_UP, Trigger
from starclean.tuning import BROADCAST_BYTES, HOT_KEY_ROWS
from tests.compare import collect_sorted_rows
from tests.warehouses import day, make_fact, make_response


@pytest.fixture
def catch_up(raw):
    """Return a helper that starts a streaming query on the available landing files and awaits termination."""
    return lambda start_query, table="price_fact", **options: start_query(
        raw.warehouse, raw.stream(table), CATCH_UP, **options
    ).awaitTermination()


@pytest.fixture
def crash_after_publishing(monkeypatch):
    """Return a helper that runs a stream and fails it right after it publishes a table, so Spark will replay the batch."""
    original_create_text = Folder.create_text

    def run_with_failure(table, run_stream):
        def create_then_crash(folder, name, text):
            original_create_text(folder, name, text)
            if folder.path.endswith(table):
                raise InterruptedError

        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(Folder, "create_text", create_then_crash)
            run_stream()

    return run_with_failure


def test_restart_processes_late_rows_older_than_saved_watermark(raw, catch_up):
    raw.put(etl_checkpoint=[("stream", day(2)), ("daily", day(1))])
    raw.warehouse.adopt_raw_marks()
    for batch in (
        [make_fact(1, 9)],
        [make_fact(2, 2, time=2), make_fact(3, 3, time=3), make_fact(4, 10, buy=None)],
    ):
        raw.land("price_fact", batch)
        catch_up(start_from_watermark)
    assert collect_sorted_rows(raw.warehouse.table(RECENT_FACTS).read(), "id") == [
        (1,),
        (3,),
    ]
    assert collect_sorted_rows(raw.warehouse.marks.read()) == [
        ("daily", day(1)),
        ("stream", day(9)),
    ]


def test_landing_stream_with_processing_time_trigger_and_restart(spark, raw, catch_up):
    output_path = raw.warehouse.path(appends.LANDED_FACTS)
    raw.land("price_fact", [make_fact(1, None)])
    query = appends.start_landing(
        raw.warehouse, raw.stream("price_fact"), Trigger(interval_seconds=1)
    )
    query.processAllAvailable()
    query.stop()
    files_before_restart = set(Path(output_path).rglob("*"))
    catch_up(appends.start_landing)
    assert set(Path(output_path).rglob("*")) == files_before_restart
    raw.land("price_fact", [make_fact(2)])
    catch_up(appends.start_landing)
    assert collect_sorted_rows(spark.read.parquet(output_path)) == [
        make_fact(1, None),
        make_fact(2),
    ]


@pytest.mark.parametrize("broadcast_bytes", [0, 1_000_000])
def test_facts_are_remapped_exactly_once_across_restarts(
    spark, raw, catch_up, configure, broadcast_bytes
):
    configure(BROADCAST_BYTES, broadcast_bytes)
    configure(HOT_KEY_ROWS, 2)
    raw.put(
        id_mapping=[("location", 2, 1)],
        location_dim=[(1, "Huế", None)],
        type_dim=[(1, "Ring", None, None, None)],
    )
    raw.put(price_fact=[make_fact(id, place=2) for id in range(9)])
    for fact in (make_fact(1, place=2), make_fact(2, type=2)):
        raw.land("price_fact", [fact])
        catch_up(appends.start_remapping)
    remapped_df = spark.read.parquet(raw.warehouse.path(appends.REMAPPED_FACTS))
    assert collect_sorted_rows(remapped_df, "id", "moved", "known") == [
        (1, True, True),
        (2, False, False),
    ]


def test_alert_thresholds_are_unchanged_after_restart(spark, raw, catch_up):
    raw.put(
        etl_checkpoint=[("stream", day(1))],
        price_fact=[make_fact(id, buy=float(id), sell=None) for id in (1, 2, 3, 4)],
    )
    raw.land(
        "price_fact",
        [make_fact(5, 1, buy=9.0), make_fact(6, 2, buy=9.0), make_fact(7, 2, buy=5.5)],
    )
    catch_up(appends.start_alerts)
    raw.put(etl_checkpoint=[("stream", day(9))], price_fact=[])
    raw.land("price_fact", [make_fact(8, 2, buy=-1.0)])
    catch_up(appends.start_alerts)
    alerts_df = spark.read.parquet(raw.warehouse.path(appends.PRICE_ALERTS))
    assert collect_sorted_rows(alerts_df) == [
        (6, "buy_price", 9.0, "high", 5.5),
        (8, "buy_price", -1.0, "low", -0.5),
    ]


def test_late_product_row_does_not_overwrite_newer_version(raw):
    path_args = ["--input", raw.path, "--output", raw.output]
    for id, purity, tag, day_offset in (
        (1, None, "final", 2),
        (1, "75", "before", 2),
        (2, "50", "final", 1),
    ):
        raw.land(
            "type_snapshots",
            [(id, "Ring", purity, None, None, tag, day(day_offset))] * 2,
        )
        cli.main(
            ["watch", "upsert-types", "--once", "--landing", raw.landing, *path_args]
        )
    assert collect_sorted_rows(
        raw.warehouse.table(upserts.CURRENT_TYPES).read(), "id", "purity"
    ) == [(1, None), (2, "50")]


def test_newer_response_replaces_daily_quotes_even_when_empty(
    raw, catch_up, crash_after_publishing
):
    def run_ingest():
        catch_up(upserts.start_quote_ingest, "landed_responses")

    raw.land(
        "landed_responses",
        [make_response(1, 1, "1", "2"), make_response(2, 1, "3", "3")],
    )
    run_ingest()
    raw.land("landed_responses", [make_response(1, 3)])
    crash_after_publishing("responses_current", run_ingest)
    raw.land("landed_responses", [make_response(2, 9, "4", status=500)])
    raw.land("landed_responses", [make_response(1, 2, "5")])
    run_ingest()
    assert (
        collect_sorted_rows(
            raw.warehouse.table(upserts.CURRENT_QUOTES).read(), "date", "gia_mua"
        )
        == [("20221002", "3")] * 2
    )


def test_load_metrics_are_idempotent_on_batch_replay(
    raw, catch_up, crash_after_publishing
):
    raw.land(
        "price_fact",
        [make_fact(1, 30.5), make_fact(2, 0.25, buy=None), make_fact(3, None)],
    )
    crash_after_publishing(
        upserts.LOAD_METRICS, lambda: catch_up(upserts.start_load_metrics)
    )
    raw.land("price_fact", [make_fact(4, 0.5)])
    catch_up(upserts.start_load_metrics)
    assert collect_sorted_rows(raw.warehouse.table(upserts.LOAD_METRICS).read()) == [
        (1, day(0).date(), 2, 1, day(0.25), day(0.5)),
        (1, day(30).date(), 1, 0, day(30.5), day(30.5)),
    ]
