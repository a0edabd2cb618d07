import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from starclean.llm.fm_index import FmIndex, Sequences, WaveletTree
from starclean.llm.substrings import remove_repeated_spans
from starclean.llm.tokens import lengths_to_offsets
from starclean.tuning import BROADCAST_BYTES, HOT_KEY_ROWS
from tests.compare import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.odd import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    with_conflicting_columns,
)

RESULT_COLUMNS = ("doc_id", "n_words", "n_removed", "kept_text")


@given(st.lists(st.integers(0, 20), max_size=200), st.integers(0, 20), st.data())
def test_wavelet_tree_counts_equal_and_smaller_values(values, value, data):
    start, end = sorted(data.draw(st.integers(0, len(values))) for _ in range(2))
    span, n_smaller = WaveletTree(np.array(values, int), 21).descend(
        np.array([value]), np.array([[start], [end]])
    )
    assert span[1] - span[0] == values[start:end].count(value)
    assert n_smaller == sum(other < value for other in values[start:end])


@settings(deadline=None)
@given(
    st.lists(st.text("123", min_size=1, max_size=15), min_size=1, max_size=6),
    st.text("1234", max_size=15),
)
def test_matching_statistics_consider_only_earlier_occurrences(indexed, unseen):
    def to_sequences(texts):
        symbols = np.array(list(map(int, "".join(texts))))
        return Sequences(
            symbols, np.arange(len(symbols)), lengths_to_offsets(list(map(len, texts)))
        )

    indexed_text = " ".join(indexed)
    query_text = " ".join([*indexed, unseen])
    expected = [
        sum(
            0 <= indexed_text.find(suffix[:length]) < offset
            for length in range(1, len(suffix) + 1)
        )
        for offset in range(len(query_text))
        if (suffix := query_text[offset:].partition(" ")[0])
    ]
    assert (
        FmIndex(to_sequences(indexed), 5)
        .matching_statistics(to_sequences([*indexed, unseen]))
        .tolist()
        == expected
    )


def test_span_removal_matches_reference_on_duplicates_and_edge_cases(documents, prose):
    passage, original = prose(60), prose(300)
    boundary_texts = [
        f"{marker} {' '.join(map(str, range(count)))} {marker}"
        for count, marker in ((19, "a"), (20, "b"), (20, "c"))
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        original,
        original.replace(" ", "\n"),
        original.replace(" ta ", " x "),
        passage * 3,
    ]
    rows = list(
        enumerate(
            texts
            + [f"{prose(n_words)} {passage} {prose(30)}" for n_words in range(20)],
            start=-3,
        )
    )
    deduped_df = remove_repeated_spans(with_conflicting_columns(documents(rows)))
    assert collect_sorted_rows(deduped_df, *RESULT_COLUMNS) == list(
        brute_force.remove_duplicate_spans(rows, 20)
    )
    assert collect_sorted_rows(
        deduped_df.filter("doc_id BETWEEN 7 AND 9"), "removed"
    ) == [([],), ([],), ([(1, 21)],)]
    assert_extra_columns_preserved(deduped_df, "n_words", "removed")


def test_skewed_anchors_and_shards_do_not_affect_results(documents, configure):
    configure(BROADCAST_BYTES, 0)
    configure(HOT_KEY_ROWS, 5)
    rng = random.Random(3)
    skewed_texts = [" ".join(rng.choices("abc", k=40)) for _ in range(25)]
    rows = list(enumerate(skewed_texts + ["one hot line of just 7 words"] * 200))
    deduped_df = remove_repeated_spans(documents(rows), window=6, shard_words=200)
    assert collect_sorted_rows(deduped_df, *RESULT_COLUMNS) == list(
        brute_force.remove_duplicate_spans(rows, 6)
    )


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(documents):
    rows = [
        (None, "a b c"),
        (7, "a b c a b"),
        (7, "a b c a b"),
        (1, "x y 1"),
        (1, "x y 2"),
    ]
    actual = collect_sorted_rows(
        remove_repeated_spans(documents(rows), window=2), "doc_id", "n_removed"
    )
    assert actual == [(None, 3), (1, 0), (1, 2), (7, 2), (7, 2)]


def test_empty_input_returns_no_rows(documents):
    assert remove_repeated_spans(documents([])).collect() == []
