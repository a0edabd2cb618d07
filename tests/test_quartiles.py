import random

import numpy as np
import pytest

from starclean.operators.facts import outlier_flag_sql
from starclean.operators.group_quartiles import (
    approximate_group_fences,
    exact_group_quartiles,
    trim_outliers_iteratively,
)
from starclean.operators.quartiles import (
    RANK_ERROR,
    approximate_quartiles,
    exact_quartiles,
)
from starclean.tuning import GROUP_VALUES
from tests.compare import allowed_quartiles, assert_same_rows, collect_sorted_rows

_rng = random.Random(1)
SAMPLES = {
    "one": [5.0],
    "four": [1.0, 2.0, 3.0, 4.0],
    "ties": [7.0] * 300 + [1.0, 9.0],
    "signs": [-3.5, -0.0, 0.0, -1e9, 2.5, 1e-9],
    "crowded": [68e6 + _rng.random() / 1e3 for _ in range(3_000)],
    "heavy tails": [
        round(_rng.lognormvariate(0, 3) * _rng.choice((1, 1, -1)), 1)
        for _ in range(400)
    ],
}


@pytest.mark.parametrize("values", SAMPLES.values(), ids=SAMPLES)
def test_exact_quartiles(frame, values):
    actual = exact_quartiles(
        frame([(value, None) for value in [*values, None]], a="double", b="double"),
        ["a", "b"],
    )
    assert actual["a"] == pytest.approx(
        (len(values), *np.quantile(values, [0.25, 0.75])), rel=1e-15
    )
    assert actual["b"] == (0, None, None)


@pytest.mark.parametrize("values", SAMPLES.values(), ids=SAMPLES)
def test_approximate_quartiles(frame, values):
    n, q1, q3 = approximate_quartiles(
        frame([(value,) for value in values], a="double"), ["a"]
    )["a"]
    allowed_q1, allowed_q3 = allowed_quartiles(values)
    assert n == len(values) and q1 in allowed_q1 and q3 in allowed_q3


def test_approximate_quartiles_stay_within_rank_error_at_high_cardinality(spark):
    n, q1, q3 = approximate_quartiles(spark.range(1, 2_000_001), ["id"])["id"]
    assert abs(q1 - n / 4) <= RANK_ERROR * n and abs(q3 - 3 * n / 4) <= RANK_ERROR * n


def test_exact_and_approximate_quartiles_can_flag_different_outliers(frame):
    prices_df = frame([(1.0,), (2.0,), (3.0,), (7.0,), (None,)], price="double")
    for quartiles_fn, expected_outliers in (
        (exact_quartiles, []),
        (approximate_quartiles, [(7.0,)]),
    ):
        assert (
            collect_sorted_rows(
                prices_df.filter(
                    f"{outlier_flag_sql(quartiles_fn(prices_df, ['price']))} = 1"
                )
            )
            == expected_outliers
        )


@pytest.fixture(params=[500_000, 5], ids=["sorted in a task", "ranked across tasks"])
def grouped(frame, configure, request):
    configure(GROUP_VALUES, request.param)
    return frame(
        [(name, value) for name, values in SAMPLES.items() for value in values],
        name="string",
        value="double",
    )


def test_exact_group_quartiles(grouped):
    expected = [
        (name, *map(float, np.quantile(values, [0.25, 0.75])))
        for name, values in SAMPLES.items()
    ]
    assert_same_rows(
        collect_sorted_rows(exact_group_quartiles(grouped, ["name"])), expected
    )


def test_approximate_group_fences(grouped):
    actual = collect_sorted_rows(
        approximate_group_fences(grouped, ["name"]), "name", "n", "q1", "q3"
    )
    assert [name for name, *_ in actual] == sorted(SAMPLES)
    for name, n, q1, q3 in actual:
        allowed_q1, allowed_q3 = allowed_quartiles(SAMPLES[name])
        assert n == len(SAMPLES[name]) and q1 in allowed_q1 and q3 in allowed_q3


def test_trim_outliers_iteratively(grouped):
    def trim_outliers(name, values, iterations=0):
        q1, q3 = np.quantile(values, [0.25, 0.75])
        inliers = [
            value
            for value in values
            if q1 - 1.5 * (q3 - q1) - 1e-6 <= value <= q3 + 1.5 * (q3 - q1) + 1e-6
        ]
        if len(inliers) < len(values):
            return trim_outliers(name, inliers, iterations + 1)
        return (
            name,
            iterations,
            len(SAMPLES[name]),
            len(values),
            min(values),
            max(values),
        )

    expected = [trim_outliers(name, values) for name, values in SAMPLES.items()]
    assert max(row[1] for row in expected) > 3
    assert_same_rows(
        collect_sorted_rows(trim_outliers_iteratively(grouped, ["name"])), expected
    )
