import json
from datetime import date
from pathlib import Path

import pytest

from starclean.jobs import crawl as crawl_job
from starclean.jobs.export import run_quote_export
from starclean.jobs.load_quotes import LOADED_FACTS, run_quote_load
from starclean.operators import crawl
from starclean.operators.documents import flatten_quotes, parse_responses, quote_count
from starclean.schemas import TABLE_SCHEMAS
from tests.compare import collect_sorted_rows
from tests.warehouses import day, make_document, make_response

START, END = date(2022, 10, 1), date(2022, 10, 4)


@pytest.fixture
def responses(frame):
    return lambda *bodies: frame(
        [(1, "20221001", 200, body, day(0)) for body in bodies],
        **TABLE_SCHEMAS["landed_responses"],
    )


def test_parse_responses_accepts_only_well_formed_json_objects(responses):
    valid = [
        "{}",
        ' \n{"locations": 5}\r\n',
        '{"a": 1, "a": 2}',
        '{"a": "\\u00e0\\n", "b": 1e999}',
    ]
    valid += ['{"a": 1, "a": 2, "locations": 5}', '{"seal": "x"}']
    # These synthetic response bodies are intentionally malformed.
    malformed = [
        '{"locations": [',
        '{"a": 1} x',
        "{} {}",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": 1,}',
    ]
    malformed += [
        '{}, "b": {}',
        '{}, "document": {}',
        '{}, "seal": 0}',
        '{"a": 1, "a": 2',
    ]
    malformed += [
        '{"a": "\t"}',
        "{a: 1}",
        "{}}",
        "{}]",
        "{}, {}",
        '{}],"x":[1',
        '{},{"seal":0}]',
    ]
    non_objects = ["null", "[{}]", '"{}"', "<html>", "", "\ufeff{}"]
    reasons = dict(
        collect_sorted_rows(
            parse_responses(responses(*valid, *malformed, *non_objects, None)),
            "body",
            "reason",
        )
    )
    expected_rejections = (
        dict.fromkeys(malformed, "malformed_json")
        | dict.fromkeys(non_objects, "not_an_object")
        | {None: "no_body"}
    )
    assert reasons == dict.fromkeys(valid) | expected_rejections


def test_nested_schema_mismatch_preserves_valid_siblings(responses):
    valid_type = {"name": "ring", "data": [{"gia_mua": 68350000, "gia_ban": ""}, None]}
    locations = [
        7,
        {"name": "a", "gold_type": valid_type},
        {"gold_type": [{"data": "[{}]"}, valid_type]},
    ]
    locations.append({"name": "c", "gold_type": []})
    parsed_df = parse_responses(
        responses(f'{{"a": 1, "a": 2, "locations": {json.dumps(locations)}}}')
    )
    quotes = collect_sorted_rows(
        flatten_quotes(parsed_df),
        "location",
        "gold_type",
        "gia_mua",
        "gia_ban",
        "updated_at",
    )
    assert quotes == [
        (None, "ring", None, None, None),
        (None, "ring", "68350000", "", None),
    ]
    assert parsed_df.select(quote_count()).first()[0] == 2


def test_pending_days(frame):
    cursors_df = frame(
        [(1, "20221002"), (2, "20221004"), (3, "20230101"), (4, "")],
        **TABLE_SCHEMAS["crawl_cursor"],
    )
    new_feed_days = [(4, f"2022100{number}") for number in (1, 2, 3, 4)]
    assert collect_sorted_rows(crawl.get_pending_days(cursors_df, START, END)) == [
        (1, "20221003"),
        (1, "20221004"),
        *new_feed_days,
    ]


def test_archive_gaps(frame):
    cursors_df = frame(
        [(1, "20221006"), (2, "20221002"), (3, None), (4, "20220901")],
        **TABLE_SCHEMAS["crawl_cursor"],
    )
    archived_dates = ("20220930", "20221002", "20221002", "20221004", "20221009")
    archive_df = frame(
        [(1, date_str) for date_str in archived_dates], feed_id="bigint", date="string"
    )
    assert collect_sorted_rows(
        crawl.find_archive_gaps(cursors_df, archive_df, START)
    ) == [
        (1, "20221001", "20221001", 1),
        (1, "20221003", "20221003", 1),
        (1, "20221005", "20221006", 2),
        (2, "20221001", "20221002", 2),
    ]


def test_crawl_retry_after_crash_before_cursor_commit_appends_no_duplicates(
    raw, monkeypatch
):
    landed = [
        make_response(1, 0, "1"),
        make_response(1, 1, "2", "3"),
        make_response(2, 0, "4"),
        make_response(4, 0, "5"),
    ]
    landed += [make_response(3, 0, "6", status=503), make_response(5, 0, "7")]
    raw.put(crawl_cursor=[(1, None), (2, "")], landed_responses=landed)
    with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
        patched.setattr(crawl_job, "store_cursors", lambda *_: 1 / 0)
        crawl_job.run_crawl_ingest(raw.warehouse, START, END)

    assert crawl_job.run_crawl_ingest(raw.warehouse, START, END) == (0, 5)
    summary_df = crawl_job.summarize_archive(raw.warehouse.current("quote_archive"))
    counts = collect_sorted_rows(summary_df, "date", "documents", "quotes")
    assert counts == [("20221001", 1, 2), ("20221002", 1, 1), ("20221004", 1, 1)]
    assert collect_sorted_rows(raw.warehouse.current("crawl_cursor")) == [
        (1, "20221002"),
        (2, ""),
    ]

    raw.put(
        landed_responses=[*landed, make_response(3, 1, "6")],
        crawl_cursor=[(1, None), (3, "20221004")],
    )
    assert crawl_job.run_crawl_ingest(raw.warehouse, START, END) == (1, 4)
    assert collect_sorted_rows(raw.warehouse.current("crawl_cursor")) == [
        (1, "20221004"),
        (2, ""),
        (3, "20221004"),
    ]


def test_empty_export_overwrites_previous_output(spark, tmp_path):
    def export_documents(name, documents):
        (tmp_path / name).mkdir()
        (tmp_path / name / "archive.json").write_text(json.dumps(documents, indent=1))
        return run_quote_export(
            spark, str(tmp_path / name), str(tmp_path / "csv"), json_arrays=True
        )

    populated_df = export_documents(
        "full", [{"date": "20221001", "data": make_document(' 1,"2" ', place="Huế")}]
    )
    assert collect_sorted_rows(populated_df, "feed_id", "location", "gia_mua") == [
        (None, "Huế", ' 1,"2" ')
    ]
    empty_df = export_documents("empty", [{"date": "20221001", "data": {}}])
    (csv_file,) = Path(tmp_path, "csv", "quotes").glob("*.csv")
    assert (
        empty_df.isEmpty()
        and csv_file.read_text()
        == "feed_id,date,location,gold_type,gia_mua,gia_ban,updated_at\n"
    )
    assert spark.read.csv(
        str(tmp_path / "csv"), header=True, recursiveFileLookup=True
    ).isEmpty()


def test_quote_load_is_idempotent(raw):
    archive = [
        (1, "20221001", make_document("10", "30", "junk")),
        (1, "20221002", make_document("20", place=" HUẾ")),
    ]
    raw.put(quote_archive=archive, location_dim=[(7, "Huế", None), (9, "huế", None)])
    for _ in range(2):
        run_quote_load(raw.warehouse)
        facts_df = raw.warehouse.table(LOADED_FACTS).read()
        assert collect_sorted_rows(
            facts_df, "buy_price", "location_id", "type_id", "time_id"
        ) == [(20.0, 7, 1, 2), (30.0, 10, 1, 1)]
        assert collect_sorted_rows(
            raw.warehouse.current("location_dim"), "id", "city"
        ) == [(7, "Huế"), (9, "huế"), (10, "Town")]
        assert [
            raw.warehouse.current(name).count() for name in ("type_dim", "time_dim")
        ] == [1, 2]
