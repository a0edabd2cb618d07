import random
import unicodedata
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from starclean.domain import CATEGORY_PLACEHOLDERS
from starclean.functions import attributes, dates, numbers, text
from tests import brute_force

batch_settings = settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)


@pytest.fixture
def check(frame):
    """Return a helper that checks a column function against a dict of inputs and expected outputs."""

    def assert_outputs(column_fn, expected):
        result_df = frame([(value,) for value in expected], value="string").select(
            "value", column_fn(col("value"))
        )
        assert dict(result_df.collect()) == expected

    return assert_outputs


def test_fold_accents(check):
    decomposed = unicodedata.normalize("NFD", "Hà Nội")
    check(text.fold_accents, {" Hà Nội\u00a0": "ha noi", decomposed: "ha noi"})
    check(text.fold_accents, {"Đà\tNẵng\n": "đa\tnang", None: "", " ": ""})
    check(text.rule_key, {"Đà Nẵng": "da nang"})


def test_fold_accents_in_other_scripts(check):
    names = [
        "서울",
        "ガス",
        "Ἀθῆναι",
        "İzmir",
        "Йошкар-Ола",
        "Ørsted 🌟",
        "\u212b",
        "\u0301",
    ]
    check(text.fold_accents, {name: brute_force.folded(name) for name in names})


def test_token_sort_key(check):
    check(
        text.token_sort_key,
        {
            "GOLD-BAR": "bar gold",
            "bar_gold bar": "bar bar gold",
            "vòng tay": "ng tay v",
        },
    )
    check(text.token_sort_key, {"--": "", "\N{KELVIN SIGN}9": "9", None: None})


def test_title_case(check):
    check(
        text.title_case,
        {
            "24k gold": "24K Gold",
            "a1b2c": "A1B2C",
            "nhẫn TRƠN": "Nhẫn Trơn",
            "": "",
            None: None,
        },
    )


def test_null_if_placeholder_matches_whole_values_only(check):
    check(
        lambda value: text.null_if_placeholder(value, CATEGORY_PLACEHOLDERS),
        {
            "\tOther\u00a0": None,
            "NaN": None,
            " ": None,
            None: None,
            " others ": " others ",
            "no ne": "no ne",
        },
    )


def test_purity_standardization(check):
    valid = {"99,9": "99.90%", "24K": "24.00%", "-5": "5.00%", "ca. 75": "0.75%"}
    valid |= {"99.125": "99.12%", "0100.": "100.00%"}
    invalid = [
        "999.9",
        "0",
        "0.00",
        "9.9.9",
        "unk",
        ".",
        "",
        "100.000000000000000001",
        "9" * 400,
        None,
    ]
    check(attributes.standard_purity, valid | dict.fromkeys(invalid))
    check(
        lambda value: attributes.standard_purity(value, keep_invalid=True),
        valid | dict(zip(invalid, invalid)),
    )


def test_purity_rounding_matches_python_float_formatting(check):
    midpoints = [f"{thousandths / 1000:.3f}" for thousandths in range(5, 100_000, 70)]
    check(
        attributes.standard_purity,
        {value: f"{float(value):.2f}%" for value in midpoints},
    )


def test_brand_standardization(check):
    check(
        attributes.standard_brand,
        {
            "Z.K.L": "ZKL",
            " VÀNG ZKL ": "ZKL",
            "VÀ.NG ZKL": "ZKL",
            "Vàng Zkl": "VÀNG ZKL",
        },
    )
    check(attributes.standard_brand, {"\tß": "\tSS", "": "", None: None})
    check(
        lambda value: attributes.standard_brand(value, ignore_case=True),
        {"Vàng Zkl": "ZKL"},
    )


def test_unit_lookup_requires_exact_match(check):
    decomposed = unicodedata.normalize("NFD", "VND/chỉ")
    check(attributes.standard_unit, {"VND/chỉ": "VND/Lượng", decomposed: decomposed})
    check(attributes.standard_unit, {"vnd/gram": "vnd/gram", None: None})
    check(
        attributes.unit_factor,
        {"VND/Lượng": 1.0, "VND/Gr": 37.5, "VND/luong ": None, None: None},
    )


def test_coerce_id(check):
    valid = {
        " 4107.9 ": 4107,
        "0004107": 4107,
        "4.107E+03": 4107,
        "-2.5": -2,
        "-.5": 0,
        "+7.": 7,
        "9007199254740993": 9007199254740993,
        "6." + "9" * 60: 6,
        "0." + "0" * 60 + "42e62": 42,
        "-9223372036854775808.9": -(2**63),
        "0e99999999999999999999": 0,
        "1e-99999999999999999999": 0,
    }
    invalid = [
        "9223372036854775808",
        "1e19",
        "1e" + "9" * 400,
        "NaN",
        "4,107",
        ".",
        "e5",
        "1e",
    ]
    invalid += ["\t5", "5\n", "٤", "", None]
    check(numbers.coerce_id, valid | dict.fromkeys(invalid))


@batch_settings
@given(
    st.lists(
        st.from_regex(
            r"[+-]?[0-9]{1,22}\.[0-9]{0,22}(e[+-]?[0-2]?[0-9])?", fullmatch=True
        ),
        min_size=20,
    )
)
def test_coerce_id_matches_exact_decimal_truncation(check, texts):
    truncated = {value: int(Decimal(value)) for value in texts}
    check(
        numbers.coerce_id,
        {
            value: integer if -(2**63) <= integer < 2**63 else None
            for value, integer in truncated.items()
        },
    )


def test_parse_price(check):
    prices = dict.fromkeys(
        ["68.350.000", "68,350,000", " 68350000 ", "0" * 30 + "68350000"], 68_350_000.0
    )
    invalid = [
        "68.35",
        "68.350,000",
        "6835.000",
        "-",
        "0",
        "0.000",
        "1" + "0" * 15,
        "9" * 400,
        "5\n",
        "1e3",
        "",
        None,
    ]
    check(numbers.parse_price, prices | {"9" * 15: 1e15 - 1} | dict.fromkeys(invalid))


def test_parse_quote_time_in_dst_time_zone(check, configure):
    configure("spark.sql.session.timeZone", "America/New_York")
    dst_gap_time = datetime(2022, 3, 13, 2, 30)
    invalid = [
        "31/02/2022 09:05:00",
        "1/10/2022 09:05:00",
        "2022-10-31 09:05:00",
        "31/10/2022T09:05:00",
        "09:05",
        None,
    ]
    invalid += [
        "2022-10-31T24:00:00",
        "2022-10-31T23:59:60",
        "2022-10-31T09:05:00Z",
        "0000-01-01T00:00:00",
    ]
    check(
        dates.parse_quote_time,
        {" 13/03/2022 02:30:00 ": dst_gap_time, "2022-03-13T02:30:00": dst_gap_time}
        | dict.fromkeys(invalid),
    )


def test_parse_and_format_day(check):
    check(dates.parse_day, {"20240229": date(2024, 2, 29), "": None, None: None})
    check(
        lambda value: dates.format_day(dates.parse_day(value)), {"20221001": "20221001"}
    )


def test_composite_key_preserves_null_positions(frame):
    keys_df = frame([(1, None, 2), (1, 2, None)], a="int", b="int", c="int").select(
        numbers.format_composite_key("a", "b", "c")
    )
    assert [key for (key,) in keys_df.collect()] == ["1||2", "1|2|"]


def test_common_subsequence_length(frame):
    rng = random.Random(1)
    pairs = [
        ["".join(rng.choices("ab độ𝒳$\\", k=rng.randrange(14))) for _ in "ab"]
        for _ in range(600)
    ]
    sizes = [
        (61, 62),
        (62, 62),
        (63, 200),
        (124, 5),
        (125, 124),
        (0, 70),
        (70, 0),
        (2_000, 1_900),
    ]
    pairs += [
        ["".join(rng.choices("ab#𝒳", k=size)) for size in pair] for pair in sizes
    ] + [["a" * 200] * 2]
    lengths_df = frame(pairs, a="string", b="string").select(
        text.common_subsequence_length("a", "b")
    )
    assert [length for (length,) in lengths_df.collect()] == [
        brute_force.lcs_length(a, b) for a, b in pairs
    ]
