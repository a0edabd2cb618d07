import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from starclean.llm import bpe
from tests.compare import in_order, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.odd import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    with_conflicting_columns,
)

TEXTS = st.text("''  \n\u00a0\x1cstrevmldS1٣.é\u0301🌟", max_size=20) | st.text(
    max_size=10
)


@settings(max_examples=600, deadline=None)
@given(st.lists(TEXTS, max_size=5))
def test_pre_tokenize_matches_regex(texts):
    expected = [
        [word.encode() for word in regex.findall(bpe.PATTERN, text)] for text in texts
    ]
    assert (
        bpe.pre_tokenize(pa.array(["'", *texts], pa.string())[1:]).to_pylist()
        == expected
    )


def test_merge_pairs_matches_tiktoken(ranks):
    tokenizer = brute_force.build_reference_tokenizer(ranks)

    @given(st.text("aaeentshé漢", min_size=1, max_size=60))
    def assert_merges_match(word):
        assert bpe.merge_pairs(word.encode(), ranks) == tokenizer.encode_ordinary(word)

    assert_merges_match()


@pytest.mark.parametrize(
    "broadcast_bytes", [0, 10_000_000], ids=["all shuffled", "frequent broadcast"]
)
def test_encode_matches_tiktoken_and_round_trips(
    documents, prose, ranks, broadcast_bytes
):
    frequent_words_text = " ".join(map(str, [*range(17_000)] * 4))
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|> we'll  ",
        frequent_words_text,
        *(prose(200) for _ in range(20)),
    ]
    rows = [
        *enumerate(texts),
        (6, texts[6]),
        (6, "same id"),
        (None, "no id"),
        (None, "nor here"),
    ]
    tokenizer = brute_force.build_reference_tokenizer(ranks)
    result_df = bpe.decode(
        bpe.encode(with_conflicting_columns(documents(rows)), ranks, broadcast_bytes),
        ranks,
    )
    assert collect_sorted_rows(result_df, "doc_id", "ids", "decoded") == in_order(
        (id, tokenizer.encode_ordinary(text or ""), (text or "").encode())
        for id, text in rows
    )
    assert_extra_columns_preserved(result_df, "ids", "decoded")


def test_decode_handles_null_empty_and_invalid_token_ids(frame, ranks):
    ids_df = frame(
        enumerate([None, [], [ranks[b"a"], -1, None, 10**9]]),
        number="int",
        ids="array<int>",
    )
    assert collect_sorted_rows(bpe.decode(ids_df, ranks), "decoded") == [
        (b"",),
        (b"",),
        (("a" + "\ufffd" * 3).encode(),),
    ]


def test_round_trip_handles_invalid_utf8_and_empty_input(spark, ranks):
    invalid_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF') AS text")
    assert collect_sorted_rows(
        bpe.decode(bpe.encode(invalid_df, ranks), ranks), "decoded"
    ) == [("a\ufffd".encode(),)]
    assert bpe.decode(bpe.encode(invalid_df.limit(0), ranks), ranks).collect() == []
