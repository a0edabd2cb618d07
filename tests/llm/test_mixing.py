import re
from collections import Counter

import pytest

from starclean.llm.mixing import plan_mix
from starclean.operators import staging
from starclean.tuning import BROADCAST_BYTES, HOT_KEY_ROWS
from tests.compare import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.odd import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    with_conflicting_columns,
)


def count_words_by_source(rows):
    word_counts = Counter()
    for source, text in rows:
        word_counts[source] += len(brute_force.words(text))
    return word_counts


def test_mix_meets_targets_on_edge_cases_regardless_of_physical_plan(
    documents, prose, configure
):
    sources = ["b", "B", "é", "🌟", "\uffff", None, "", "b", "b"]
    rows = [(id, prose(id * 7 % 900), None, sources[id % 9]) for id in range(200)]
    rows += [(-id, text, None, "odd") for id, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [rows[50]] * 3 + [(None, "no id", None, "tiny"), (300, None, None, "empty")]
    docs_df = with_conflicting_columns(documents(rows))
    mix = plan_mix(docs_df, (3, 1, 2), volume=1.5, block_words=100)
    report = collect_sorted_rows(mix.report())
    sizes = count_words_by_source((source, text) for _, text, _, source in rows)
    targets = brute_force.compute_source_targets(sizes, (3, 1, 2), 1.5, 2)
    sampled_counts = Counter()
    for _, source, size, source_size, target, n_sampled in report:
        assert (source_size, target) == (
            sizes[source],
            pytest.approx(targets[source]),
        ) and n_sampled <= 2 * size
        sampled_counts[source] += n_sampled
    assert len(report) == len(rows) and all(
        abs(sampled_counts[source] - targets[source]) <= 0.5 for source in targets
    )
    assert (
        count_words_by_source(
            collect_sorted_rows(mix.documents(docs_df), "source", "text")
        )
        == sampled_counts
    )
    assert_extra_columns_preserved(mix.documents(docs_df))

    configure(BROADCAST_BYTES, 0)
    configure(HOT_KEY_ROWS, 5)
    configure("spark.sql.shuffle.partitions", 13)
    assert (
        collect_sorted_rows(
            plan_mix(
                documents(rows[::-1]), (3, 1, 2), volume=1.5, block_words=100
            ).report()
        )
        == report
    )


def test_every_schedule_window_matches_target_proportions(documents):
    docs_df = documents(
        (id, " ".join(f"{id}.{i}" for i in range(37)), None, "abcd"[id % 4])
        for id in range(400)
    )
    _, sources, texts = zip(
        *collect_sorted_rows(
            plan_mix(
                docs_df, {"a": 5, "b": 3, "c": 2}, volume=0.5, block_words=10
            ).blocks(docs_df)
        )
    )
    word_counts = Counter(word for text in texts for word in text.split())
    assert {len(text.split()) for text in texts} == {10} and len(
        word_counts
    ) == word_counts.total() == 7_400
    for window in brute_force.sliding_windows(sources, 50):
        assert all(
            abs(window.count(source) - expected) <= 3
            for source, expected in zip("abc", (25, 15, 10))
        )


def test_query_plans_have_no_python_udfs_or_cross_joins(documents, monkeypatch, capsys):
    def with_explain(write):
        return lambda df: df.explain() or write(df)

    monkeypatch.setattr("starclean.llm.mixing.store", with_explain(staging.store))
    monkeypatch.setattr(staging, "materialize", with_explain(staging.materialize))
    docs_df = documents([(1, "one\ntwo  three four", None, "a")])
    mixed_df = plan_mix(docs_df, [1], volume=1.5).documents(docs_df)
    mixed_df.explain()
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", capsys.readouterr().out
    )
    assert collect_sorted_rows(mixed_df, "text") == [
        ("one\ntwo",),
        ("one\ntwo  three four",),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["no rows", "no words"])
def test_mix_is_empty_when_input_has_no_words(documents, rows):
    mix = plan_mix(documents(rows), [1])
    assert collect_sorted_rows(mix.report(), "target", "taken") == [(0.0, 0)] * len(
        rows
    )
    assert mix.documents(documents(rows)).collect() == []
