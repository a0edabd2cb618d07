"""Evaluate the models against their baselines on held-out data."""

from statistics import median, mode

import pytest

from starclean.plans.learning import learn_sell_price, learn_type_category
from tests.compare import connect_duckdb, collect_sorted_rows
from tests.warehouses import day, make_fact


def test_category_model_halves_majority_class_baseline_error(spark, large_dir):
    rows = learn_type_category(spark, large_dir).collect()
    train_labels = [row.label for row in rows if row.label and not row.held_out]
    test_rows = [row for row in rows if row.label and row.held_out]
    assert len(test_rows) >= 200 and {row.predicted for row in rows} <= set(
        train_labels
    )
    majority_label = mode(train_labels)
    assert 2 * sum(row.predicted != row.label for row in test_rows) <= sum(
        row.label != majority_label for row in test_rows
    )

    name_by_id = dict(
        connect_duckdb(large_dir)
        .sql("SELECT id, lower(trim(type_name, ' ')) FROM type_dim")
        .fetchall()
    )
    test_names, train_names = (
        {name_by_id[row.id] for row in rows if row.held_out == is_held_out}
        for is_held_out in (True, False)
    )
    assert (
        len(rows) == len(name_by_id)
        and not test_names & train_names
        and 0.15 < len(test_names) / len(test_names | train_names) < 0.25
    )


def test_held_out_labels_do_not_leak_into_category_model(spark, raw):
    names = [
        f"{kind} {number}" for kind in ("Nhẫn", "Thỏi") for number in range(20)
    ] + [" "]

    def fit_predict(category_fn):
        raw.put(
            type_dim=[
                (id, name, None, category_fn(id, name), None)
                for id, name in enumerate(names)
            ]
        )
        return collect_sorted_rows(
            learn_type_category(spark, raw.path), "id", "held_out", "predicted"
        )

    reference = fit_predict(
        lambda id, name: "Ring" if name.startswith("N") else "GOLD-BAR"
    )
    assert [predicted for _, _, predicted in reference[:40]] == ["ring"] * 20 + [
        "bar gold"
    ] * 20
    assert (
        fit_predict(
            lambda id, name: (
                "leak" if reference[id][1] else "ring" if id < 20 else "bar gold"
            )
        )
        == reference
    )
    assert {predicted for _, _, predicted in fit_predict(lambda id, name: "Other")} == {
        None
    }


def test_spread_model_outperforms_global_median_baseline(spark, medium_dir):
    baseline_sql = """SELECT median(sell_price / buy_price) FROM price_fact WHERE buy_price > 0 AND sell_price > 0
        AND recorded_at <= (SELECT last_run FROM etl_checkpoint WHERE job_name = 'daily')"""
    ((median_ratio,),) = connect_duckdb(medium_dir).sql(baseline_sql).fetchall()
    rows = learn_sell_price(spark, medium_dir).collect()
    assert all(0 < row.predicted_sell < float("inf") for row in rows)
    labelled_rows = [
        row for row in rows if row.sell_price is not None and row.sell_price > 0
    ]
    model_error = median(
        abs(row.predicted_sell / row.sell_price - 1) for row in labelled_rows
    )
    assert len(labelled_rows) >= 1_000
    assert (
        model_error
        < median(
            abs(row.buy_price * median_ratio / row.sell_price - 1)
            for row in labelled_rows
        )
        / 2
    )


@pytest.mark.parametrize(
    ("history", "expected"),
    [([make_fact(1, 0, sell=110.0)], 220.0), ([make_fact(1, 0, sell=-1.0)], 200.0)],
)
def test_future_sell_prices_do_not_leak_into_spread_model(
    spark, raw, history, expected
):
    future_facts = [make_fact(id, 5, buy=200.0, sell=900.0) for id in range(2, 9)]
    raw.put(
        etl_checkpoint=[("daily", day(1))],
        price_fact=[
            *history,
            *future_facts,
            make_fact(9, 5, buy=0.0),
            make_fact(10, None),
        ],
    )
    assert collect_sorted_rows(learn_sell_price(spark, raw.path), "predicted_sell") == [
        (pytest.approx(expected),)
    ] * len(future_facts)
