"""End-to-end corpus pipeline tests. The toxic term and the credential are synthetic."""

import pytest

import corpus_pipeline
from starclean.operators.staging import store
from starclean.sources.raw import table_path
from tests.compare import in_order, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.odd import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    with_conflicting_columns,
)


@pytest.fixture
def corpus(documents, frame, tmp_path):
    """Return a function that writes the documents and labels tables and returns (docs_df, data directory).

    Documents containing "grobble" are labelled toxic.
    """

    def write_corpus(rows):
        docs_df = documents(rows).selectExpr("*", "bigint(length(text)) AS n_chars")
        labels = [(id, 1, int("grobble" in (text or ""))) for id, text, *_ in rows]
        docs_df.write.parquet(table_path(tmp_path, "documents"))
        frame(labels, doc_id="bigint", quality="int", toxic="int").write.parquet(
            table_path(tmp_path, "labels")
        )
        return docs_df, str(tmp_path)

    return write_corpus


def test_each_stage_transforms_previous_stage_output(spark, corpus, prose, ranks):
    clean = [(id, prose(40), "xx", "ab"[id % 2]) for id in range(100)]
    toxic = [
        (id, f"{prose(20)} grobble {prose(20)}", "xx", "a") for id in range(100, 130)
    ]
    edge_cases = [
        *enumerate(EDGE_CASE_TEXTS, start=200),
        (None, "no id"),
        (300, "my password = madeupvalue here"),
    ]
    docs_df, data_dir = corpus(
        [*clean, *toxic, *edge_cases, clean[0], (400, clean[1][1].replace("ta", "TA"))]
    )
    results = [with_conflicting_columns(docs_df)]
    for _, apply_stage in corpus_pipeline.STAGES:
        results.append(store(apply_stage(spark, results[-1], data_dir)))
    _, non_toxic_df, deduped_df, redacted_df, mixed_df, tokens_df = results

    non_toxic_ids = [(id,) for id, *_ in clean + edge_cases]
    assert collect_sorted_rows(non_toxic_df, "doc_id") == in_order(
        [*non_toxic_ids, (0,), (400,)]
    )
    assert (
        collect_sorted_rows(deduped_df, "doc_id")
        == collect_sorted_rows(redacted_df, "doc_id")
        == in_order(set(non_toxic_ids) - {(201,), (202,)})
    )
    assert collect_sorted_rows(
        redacted_df.exceptAll(deduped_df), "text", "n_chars"
    ) == [("my [REDACTED] here", 18)]
    words_before, words_after = (
        sum(len(brute_force.words(text)) for (text,) in collect_sorted_rows(df, "text"))
        for df in results[3:5]
    )
    assert words_after == pytest.approx(1.5 * words_before, abs=2)
    encode = brute_force.build_reference_tokenizer(ranks).encode_ordinary
    expected = in_order(
        (id, encode(text), True)
        for id, text in collect_sorted_rows(mixed_df, "doc_id", "text")
    )
    assert (
        collect_sorted_rows(tokens_df, "doc_id", "token_ids", "round_trip") == expected
    )
    for result_df in results[1:-1]:
        assert result_df.dtypes == results[0].dtypes
        assert_extra_columns_preserved(result_df)


def test_empty_corpus_returns_no_rows(spark, corpus):
    assert corpus_pipeline.run(spark, corpus([])[1]).collect() == []
