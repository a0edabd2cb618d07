"""Validate report queries on the sample corpus against SQL, reference implementations and held-out labels."""

import hashlib
import html
import re
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest

from starclean.llm import queries
from starclean.sources.raw import table_path
from tests.compare import collect_sorted_rows
from tests.llm import brute_force


def sha256_hex(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def column(medium_dir):
    """Return a function that reads a sample table column into a dict keyed by the table's first column."""

    def read_column(table_name, column_name):
        table = pq.read_table(table_path(medium_dir, table_name))
        return dict(sorted(zip(table[0].to_pylist(), table[column_name].to_pylist())))

    return read_column


@pytest.fixture(scope="module")
def texts(column):
    return column("documents", "text")


def test_quality_verdicts_match_reference_and_labels(spark, medium_dir, texts, column):
    rows = collect_sorted_rows(queries.quality_verdicts(spark, medium_dir))
    labels = column("labels", "quality")
    assert [row[:6] for row in rows] == [
        (id, *brute_force.rule_counts(text)) for id, text in texts.items()
    ]
    correct = [
        kept == labels[id]
        for id, *_, failed, kept, _ in rows
        if id in labels and not failed
    ]
    assert sum(correct) >= 0.99 * len(correct)


def test_secret_spans_match_reference(spark, medium_dir, texts):
    def summarize_spans(spans):
        serialized = ",".join("{}:{}:{}".format(*span) for span in spans)
        counts = Counter(kind for kind, _, _ in spans)
        return (
            counts["assign"],
            counts["access"],
            counts["hex"],
            sha256_hex(serialized),
            serialized,
        )

    expected = [
        (id, *summarize_spans(brute_force.base_secrets(text)))
        for id, text in texts.items()
    ]
    assert collect_sorted_rows(queries.secret_spans(spark, medium_dir)) == expected


def test_simhash_classes_match_reference(spark, medium_dir, texts):
    fingerprints = {id: brute_force.simhash(text) for id, text in texts.items()}
    expected = sorted(
        (id, f"{fingerprints[id]:016x}", component_id)
        for id, component_id in brute_force.components(fingerprints, 2).items()
    )
    assert collect_sorted_rows(queries.simhash_classes(spark, medium_dir)) == expected


def test_toxicity_precision_and_recall_on_held_out_documents(
    spark, medium_dir, texts, column
):
    rows = collect_sorted_rows(queries.toxicity_scores(spark, medium_dir))
    labels = column("labels", "toxic")
    confusion = Counter(
        (labels[id], predicted)
        for id, held_out, _, predicted in rows
        if held_out and id in labels
    )
    assert (
        len(rows) == len(texts)
        and confusion[0, 1] == 0
        and confusion[1, 1] >= 3 * confusion[1, 0]
    )


def test_language_id_accuracy_on_held_out_documents(spark, medium_dir, column):
    rows = collect_sorted_rows(queries.language_predictions(spark, medium_dir))
    languages = column("documents", "lang")
    correct = [
        predicted == languages[id] for id, held_out, predicted, _ in rows if held_out
    ]
    assert len(rows) == len(languages) and sum(correct) >= 0.99 * len(correct) > 300


def test_bm25_neighbours_match_reference(spark, medium_dir, texts):
    expected = brute_force.bm25_top_k(
        texts.items(), [(id, text) for id, text in texts.items() if id % 20 == 0], 10
    )
    actual = collect_sorted_rows(
        queries.bm25_neighbours(spark, medium_dir), "query_id", "rank", "doc_id"
    )
    assert actual == [hit[:3] for hit in expected]


def test_bpe_round_trip_matches_tiktoken(spark, medium_dir, texts, ranks):
    encoded = zip(
        texts.items(),
        map(
            brute_force.build_reference_tokenizer(ranks).encode_ordinary, texts.values()
        ),
    )
    expected = [
        (id, len(ids), sha256_hex(",".join(map(str, ids))), sha256_hex(text))
        for (id, text), ids in encoded
    ]
    assert collect_sorted_rows(queries.bpe_round_trip(spark, medium_dir)) == expected


def test_page_texts_match_article_content(spark, medium_dir, column):
    def extract_article(page):
        blocks = re.split(
            "</?(?:p|h1|br)>",
            re.sub("</?b>", "", re.search("(?s)<article>(.*)</article>", page)[1]),
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    expected = [
        (id, extract_article(page), len(extract_article(page)))
        for id, page in column("pages", "html").items()
    ]
    assert (
        collect_sorted_rows(
            queries.page_texts(spark, medium_dir), "page_id", "text", "n_chars"
        )
        == expected
    )


def test_repeated_passages_match_duckdb(spark, medium_dir):
    table = duckdb.read_parquet(table_path(medium_dir, "documents"))
    expected = table.query("documents", queries.REPEATED_PASSAGES_SQL)
    assert collect_sorted_rows(queries.repeated_passages(spark, medium_dir)) == sorted(
        expected.fetchall()
    )


def test_source_mix_meets_targets(spark, medium_dir, texts):
    rows = queries.source_mix(spark, medium_dir).collect()
    assert {row.doc_id: row.size for row in rows} == {
        id: len(brute_force.words(text)) for id, text in texts.items()
    }
    targets = brute_force.compute_source_targets(
        {row.source: row.source_size for row in rows}, (3, 1, 2), 1.5, 2
    )
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    sampled_counts = {
        source: sum(row.taken for row in rows if row.source == source)
        for source in targets
    }
    assert sampled_counts == pytest.approx(targets, abs=0.5) and all(
        row.taken <= 2 * row.size for row in rows
    )
