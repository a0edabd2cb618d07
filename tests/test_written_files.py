"""Test the file format and compression of the daily jobs' largest outputs."""

import gzip
from pathlib import Path

import pyarrow.parquet as pq
from starclean.jobs.soft_delete import run_soft_delete
from starclean.schemas import PRICE_FACT_SCHEMA
from tests.compare import collect_sorted_rows
from tests.warehouses import make_fact

FACTS = [make_fact(id, id, time=id) for id in range(3)]


def assert_fact_snapshots_are_compressed(raw, job):
    raw.put(
        price_fact=FACTS,
        type_dim=[(1, "Ring", "75", "ring", "A")],
        location_dim=[(1, "Town", None)],
    )
    job(raw.warehouse)
    files = list(Path(raw.output, "snapshots").glob("price_fact*/*/*/part-*"))
    assert {file.parent.parent.name for file in files} == {"tag=before", "tag=final"}
    assert {
        gzip.decompress(file.read_bytes()).decode().splitlines()[0] for file in files
    } == {",".join(PRICE_FACT_SCHEMA)}
    assert (
        collect_sorted_rows(
            raw.warehouse.snapshots.restore("price_fact", "before", PRICE_FACT_SCHEMA)
        )
        == FACTS
    )


def test_soft_delete_job_compresses_fact_snapshots(raw):
    assert_fact_snapshots_are_compressed(raw, run_soft_delete)


def test_published_tables_are_compressed_with_zstd(raw, frame):
    assert (
        collect_sorted_rows(
            raw.warehouse.publish("facts", frame(FACTS, **PRICE_FACT_SCHEMA))
        )
        == FACTS
    )
    (file,) = Path(raw.output, "facts").rglob("part-*.parquet")
    assert pq.read_metadata(file).row_group(0).column(0).compression == "ZSTD"
