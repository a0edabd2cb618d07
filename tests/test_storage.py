from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import expr, spark_partition_id

from starclean.errors import SPARK_ERRORS, RowCountMismatchError
from starclean.operators.dimensions import upsert
from starclean.schemas import PRICE_FACT_SCHEMA
from starclean.sources.database import Database
from starclean.sources.raw import read_table
from starclean.sources.snapshots import SnapshotStore
from starclean.sources.tables import StoredTable
from tests.compare import in_order, collect_sorted_rows
from tests.warehouses import day, make_fact

EDGE_CASE_TEXTS = [" pad ", 'a,"b"', '"', "\\", '\\"', "two\nlines", "cr\rlf\r\n", "\r"]
EDGE_CASE_TEXTS += ["NaN", "null", "#", "\tLượng 🌟\u00a0", None]
EDGE_CASE_FACTS = [
    (
        2**63 - 1 - i,
        1,
        1,
        1,
        1,
        0.1 + 0.2,
        None,
        text,
        datetime(2022, 3, 13, 2, 30, 0, i),
        0,
        text,
        None,
    )
    for i, text in enumerate(EDGE_CASE_TEXTS)
]


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "table"), partition_by="id div 10")


def inject_failure(df):
    return df.withColumn("id", expr("if(id = 25, raise_error('made to fail'), id)"))


def test_table_can_be_overwritten_with_data_read_from_itself(spark, table):
    table.replace(spark.range(30))
    previous_df = table.read()
    previous_folders = table.folders()
    table.replace(previous_df.filter("id < 5"))
    assert (previous_df.count(), table.read().count()) == (30, 5)
    assert table.retired_folders() == previous_folders


def test_failed_write_or_validation_preserves_existing_rows(spark, table):
    table.replace(spark.range(3))
    with pytest.raises(SPARK_ERRORS):
        table.replace(inject_failure(spark.range(30)))
    with pytest.raises(SPARK_ERRORS):
        table.merge(
            spark.range(30),
            lambda existing_df, incoming_df: inject_failure(incoming_df),
        )
    with pytest.raises(RowCountMismatchError):
        table.replace(spark.range(30), expected_rows=31)
    with pytest.raises(ValueError, match="columns"):
        table.append(spark.range(30).toDF("other"))
    assert collect_sorted_rows(table.read()) == [(0,), (1,), (2,)]


def test_merge_rewrites_only_affected_partitions(spark, table, tmp_path):
    table.replace(spark.range(30).selectExpr("id", "'old' AS state"))
    previous_folders = set(table.folders())
    reopened_table = StoredTable(spark, str(tmp_path / "table"))
    reopened_table.merge(spark.range(28, 32).selectExpr("id", "'new' AS state"), upsert)
    assert collect_sorted_rows(table.read()) == [
        (id, "old" if id < 28 else "new") for id in range(32)
    ]
    assert len(previous_folders & set(table.folders())) == 2
    assert set(table.retired_folders()) == previous_folders - set(table.folders())


def test_concurrent_write_is_detected(spark, table):
    with pytest.raises(FileExistsError), table.draft(spark.range(1)):
        table.replace(spark.range(2))
    assert table.read().count() == 2


def test_read_error_raises_instead_of_returning_empty_table(spark, tmp_path):
    with pytest.raises(AnalysisException):
        read_table(spark, str(tmp_path), "price_fact")


def test_watermarks_are_monotonic_and_isolated_per_job(raw):
    raw.put(etl_checkpoint=[("daily", day(5)), ("DAILY", day(1)), ("idle", None)])
    watermarks = raw.warehouse.marks
    assert watermarks.get("daily") == datetime(2000, 1, 1)
    raw.warehouse.adopt_raw_marks()
    watermarks.advance(["daily", "it's new"], day(3.000001))
    assert collect_sorted_rows(watermarks.read()) == [
        ("DAILY", day(1)),
        ("daily", day(5)),
        ("idle", None),
        ("it's new", day(3.000001)),
    ]


def test_concurrent_watermark_update_is_preserved(raw, monkeypatch):
    original_draft = StoredTable.draft

    def draft_after_concurrent_update(table, df):
        monkeypatch.undo()
        raw.warehouse.marks.advance(["stream"], day(2))
        return original_draft(table, df)

    monkeypatch.setattr(StoredTable, "draft", draft_after_concurrent_update)
    raw.warehouse.marks.advance(["daily"], day(1))
    assert collect_sorted_rows(raw.warehouse.marks.read()) == [
        ("daily", day(1)),
        ("stream", day(2)),
    ]


def test_snapshot_round_trip_preserves_values(spark, frame, tmp_path):
    snapshots = SnapshotStore(spark, str(tmp_path))
    facts_df = frame(EDGE_CASE_FACTS, **PRICE_FACT_SCHEMA)
    assert snapshots.save(facts_df, "price_fact", "final", day(2)) == len(
        EDGE_CASE_FACTS
    )
    snapshots.save(facts_df.limit(1), "price_fact", "final", day(1))
    snapshots.save(facts_df.limit(1), "price_fact", "before", day(3))
    with pytest.raises(AnalysisException):
        snapshots.save(facts_df.limit(1), "price_fact", "final", day(2))
    with pytest.raises(SPARK_ERRORS):
        snapshots.save(inject_failure(spark.range(30)), "price_fact", "final", day(4))
    assert collect_sorted_rows(
        snapshots.restore("price_fact", "final", PRICE_FACT_SCHEMA)
    ) == in_order(EDGE_CASE_FACTS)


def test_snapshot_restore_handles_byte_order_mark(spark, tmp_path):
    snapshot_dir = Path(tmp_path, "places", "tag=final", "at=20221101_070000")
    snapshot_dir.mkdir(parents=True)
    (snapshot_dir / "places.csv").write_bytes(
        "id,city\r\n1,Huế\r\n2,\r\n".encode("utf-8-sig")
    )
    (snapshot_dir / "_COMPLETE").touch()
    restored_df = SnapshotStore(spark, str(tmp_path)).restore(
        "places", "final", {"id": "bigint", "city": "string"}
    )
    assert collect_sorted_rows(restored_df) == [(1, "Huế"), (2, None)]


def test_database_preserves_values_on_overwrite_and_append(spark, frame, capsys):
    database = Database.embedded(spark)
    facts_df = frame(EDGE_CASE_FACTS, **PRICE_FACT_SCHEMA)
    database.write(facts_df, "price_fact")
    database.write(facts_df, "price_fact")
    database.write(
        frame([make_fact(-5, unit="")], **PRICE_FACT_SCHEMA), "price_fact", "append"
    )
    stored_df = database.read(spark, "price_fact", PRICE_FACT_SCHEMA)
    assert stored_df.dtypes == list(PRICE_FACT_SCHEMA.items())
    assert collect_sorted_rows(stored_df) == in_order(
        [*EDGE_CASE_FACTS, make_fact(-5, unit="")]
    )
    stored_df.filter("source_id > 0").explain()
    plan = capsys.readouterr().out
    assert "numPartitions=8" in plan and "GreaterThan(source_id" in plan


def test_database_timestamps_do_not_depend_on_jvm_timezone(spark, frame, capsys):
    timezone_class = spark._jvm.java.util.TimeZone
    ambiguous_timestamp = datetime(2022, 11, 6, 1, 30)
    original_timezone = timezone_class.getDefault()
    timezone_class.setDefault(timezone_class.getTimeZone("America/New_York"))
    try:
        database = Database.embedded(spark)
        database.write(frame([(ambiguous_timestamp,)], moment="timestamp_ntz"), "times")
        assert collect_sorted_rows(database.read(spark, "times")) == [
            (ambiguous_timestamp,)
        ]
        assert collect_sorted_rows(
            database.read(spark, '(SELECT HOUR("moment") AS h FROM times) hours')
        ) == [(1,)]
        database.write(
            frame([make_fact(id, id / 24) for id in range(100)], **PRICE_FACT_SCHEMA),
            "facts",
        )
        recent_df = database.read(
            spark, "facts", PRICE_FACT_SCHEMA, since=("recorded_at", day(3.5))
        )
        recent_df.explain()
        assert "2022-11-04 12:00:00" in capsys.readouterr().out
        assert collect_sorted_rows(recent_df, "id") == [(id,) for id in range(84, 100)]
        assert recent_df.select(spark_partition_id()).distinct().count() == 8
        with pytest.raises(SPARK_ERRORS, match="skips"):
            database.write(
                frame([(datetime(2022, 3, 13, 2, 30),)], moment="timestamp_ntz"),
                "times",
            )
    finally:
        timezone_class.setDefault(original_timezone)


def test_database_write_retries_after_duplicate_inserts(spark, monkeypatch):
    database = Database.embedded(spark)
    original_save = Database._save
    pending_duplicates = [spark.range(3)]

    def save_with_duplicates_once(self, df, table, mode):
        original_save(
            self,
            df.union(pending_duplicates.pop()) if pending_duplicates else df,
            table,
            mode,
        )

    monkeypatch.setattr(Database, "_save", save_with_duplicates_once)
    assert (
        database.write(spark.range(9), "numbers")
        == database.read(spark, "numbers").count()
        == 9
    )


def test_database_publish_is_atomic(spark):
    database = Database(
        Database.embedded(spark).url,
        schema="gold",
        table_names={"numbers": "numbers_clean"},
    )
    assert database.publish(spark.range(30), "numbers") == 30
    assert (
        database.publish(database.read(spark, "numbers").filter("id < 5"), "numbers")
        == 5
    )
    assert database.publish(spark.range(0), "numbers") == 0
    with pytest.raises(ValueError, match="columns"):
        database.publish(spark.range(9).toDF("other"), "numbers")
    with pytest.raises(SPARK_ERRORS):
        database.publish(spark.range(9).selectExpr("1e30 AS id"), "numbers")
    assert Database(database.url).read(spark, "gold.numbers_clean").count() == 5
