"""Compare batch queries with their reference SQL on synthetic data with nulls, duplicates, extreme IDs and ties."""

import inspect
import json
import random
from datetime import datetime

import pytest

from starclean.catalogue import find_queries
from starclean.plans import (
    attributes,
    checks,
    dimensions,
    facts,
    feeds,
    outliers,
    reports,
    resolution,
)
from tests.compare import assert_matches_sql
from tests.warehouses import RawFolder, day

QUERIES = {
    name: (query, getattr(module, f"{name.upper()}_SQL"))
    for name, query in find_queries().items()
    if (module := inspect.getmodule(query))
    in (attributes, checks, dimensions, facts, feeds, outliers, reports)
    and hasattr(module, f"{name.upper()}_SQL")
}
QUERIES["clean_type_dimension"] = (
    resolution.clean_type_dimension,
    resolution.CLEAN_TYPE_DIMENSION_SQL,
)

IDS = [-(2**62), -1, *range(12), 2**62]
NAMES = [
    "Nhẫn trơn",
    " NHẪN TRƠN",
    "nhan tron",
    "Nhẫn",
    "trơn\tnhẫn",
    "Đà 🌟",
    "-",
    " ",
    "",
]
PURITIES = [
    None,
    "",
    " ",
    "unk",
    "99,9",
    "99.90%",
    "0.004",
    "100",
    "1e2",
    "\tNaN",
    "5.",
    ".5",
]
CATEGORIES = [
    None,
    "",
    "--",
    "OTHER ",
    "Gold bar",
    "bar_gold",
    "gold",
    "bar",
    "vòng",
    "24k",
]
BRANDS = [None, "", " ", "VÀNG  a.b", "A.B", "Vàng x"]
UNITS = [None, "", " ", "VND/chi", "VND/Lượng", 'a,"b"\n']
LOADERS = [
    None,
    "",
    "1e3",
    "+5.",
    "-0.9",
    " 7",
    "x\r\ny",
    "9223372036854775808",
    "9223372036854775807.9",
]
DAYS = [
    "20220921",
    "20221001",
    "20221002",
    "20221102",
    "20230107",
    "20230108",
    "20230109",
]
PRICE_TEXTS = [None, "", "0", "1.000", "1,000", " 55 ", "1.000,000", "007"]
TIME_TEXTS = [
    None,
    "",
    "06/11/2022 01:30:00",
    "2022-11-06T01:30:00 ",
    "30/02/2022 00:00:00",
]


def generate_star_schema(rng: random.Random) -> dict[str, list]:
    def sample_values(*choices):
        return tuple(map(rng.choice, choices))

    prices = [None, 0.0, -5.5, 1e12, *(round(rng.gauss(100, 5), 1) for _ in range(30))]
    timestamps = [
        None,
        datetime(1990, 1, 1),
        datetime(1999, 12, 31),
        *map(day, range(9)),
    ]
    key_choices = ([1, -3], [*IDS, 99], IDS[:3], [*IDS[-3:], 99])
    value_choices = (prices, prices, UNITS, timestamps, [0, 1], LOADERS, [None, 0])
    fact_ids = [-(2**63), 2**63 - 1, *rng.sample(range(-(10**7), 10**7), 1_000)]
    snapshots = [
        (tag, day(offset))
        for tag in ("before", "final", "Final")
        for offset in range(3)
    ]
    snapshot_rows = [
        (id, "n", *sample_values([None, "a"], [None, ""]), None, *snapshot)
        for id in IDS
        for snapshot in snapshots
    ]
    return {
        "price_fact": [
            (id, *sample_values(*key_choices, *value_choices)) for id in fact_ids
        ],
        "type_dim": [
            (id, *sample_values(NAMES, PURITIES, CATEGORIES, BRANDS))
            for id in range(20, 80)
        ]
        + [(id, rng.choice(NAMES[:3]), None, "", None) for id in IDS],
        "location_dim": [(id, *sample_values(NAMES, [None, ""])) for id in IDS],
        "source_dim": [(1, "a", "", None)],
        "time_dim": [
            (id, day(rng.randrange(3) / 2), None, 13, None, 0) for id in IDS[:-1]
        ],
        "etl_checkpoint": [
            ("daily", day(5)),
            ("stream", None),
            ("it's", datetime(2030, 1, 1)),
        ],
        "match_rules": [("nhan", "nhan", "block"), ("", "-", "force")],
        "id_mapping": [
            (name, id, rng.choice(IDS))
            for name in ("type", "location", "other")
            for id in IDS[:11]
        ],
        "type_snapshots": rng.choices(snapshot_rows, k=2 * len(snapshot_rows)),
    }


def generate_landing_zone(rng: random.Random) -> dict[str, list]:
    def generate_array(element_factory):
        return rng.choice(
            [
                None,
                [],
                [None, element_factory()],
                [element_factory()],
                [element_factory(), element_factory()],
            ]
        )

    def generate_quote():
        return {
            "gia_mua": rng.choice(PRICE_TEXTS),
            "gia_ban": "1.000",
            "updated_at": rng.choice(TIME_TEXTS),
        }

    def make_struct_factory(field, element_factory):
        return lambda: {
            "name": rng.choice([None, *NAMES]),
            field: generate_array(element_factory),
        }

    def generate_document():
        return {
            "locations": generate_array(
                make_struct_factory(
                    "gold_type", make_struct_factory("data", generate_quote)
                )
            )
        }

    def generate_response():
        body = json.dumps(generate_document())
        body = rng.choice([None, "null", body[:-1], body + " x", *[body] * 6])
        status = rng.choice([200, 200, 200, 404, None])
        return rng.randrange(7), rng.choice(DAYS), status, body, day(rng.randrange(2))

    return {
        "crawl_cursor": list(
            enumerate([None, "", "20230108", "20240101", "20220920", "20230106"])
        ),
        "quote_archive": [
            (
                rng.randrange(7),
                rng.choice(DAYS),
                rng.choice([None, generate_document()]),
            )
            for _ in range(40)
        ],
        "landed_responses": rng.choices(
            [generate_response() for _ in range(150)], k=200
        ),
    }


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    folder = RawFolder(spark, tmp_path_factory.mktemp("odd"))
    rng = random.Random(7)
    folder.put(**generate_star_schema(rng), **generate_landing_zone(rng))
    return folder.path


@pytest.mark.parametrize(("query", "sql"), QUERIES.values(), ids=QUERIES)
def test_query_matches_reference_sql_on_edge_cases(spark, odd_dir, query, sql):
    assert_matches_sql(query(spark, odd_dir), odd_dir, sql)
