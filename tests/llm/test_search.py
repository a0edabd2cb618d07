import numpy as np
import pytest

from starclean.llm.search import search_top_k
from starclean.llm.wand import ShardIndex
from tests.compare import in_order, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.odd import EDGE_CASE_TEXTS, with_conflicting_columns


def test_pruning_skips_most_documents_and_preserves_top_k(monkeypatch):
    rng = np.random.default_rng(0)
    term_probs = 1 / np.arange(1, 501) ** 0.8
    scores = (rng.random((500, 4_001)) < term_probs[:, None]) * rng.integers(
        5, 9, (500, 4_001)
    )
    scores *= (1 - 3 * np.log(term_probs)).astype(int)[:, None]
    index = ShardIndex(*np.nonzero(scores), scores[np.nonzero(scores)], *scores.shape)
    probe_sizes, probe = [], index._probe
    monkeypatch.setattr(
        index,
        "_probe",
        lambda rows, docs: probe_sizes.append(len(docs)) or probe(rows, docs),
    )
    for query in scores.T[:100]:
        expected = scores[query > 0].sum(axis=0)
        docs, actual = index.search(np.flatnonzero(query), k=10)
        assert (
            set(np.flatnonzero(expected >= np.sort(expected)[-10])) <= set(docs)
            and (actual == expected[docs]).all()
        )
    assert sum(probe_sizes) < 0.05 * 100 * 4_001


@pytest.mark.parametrize(
    "sizes",
    [{}, {"block_terms": 25_000, "shard_postings": 1}],
    ids=["whole", "in pieces"],
)
def test_top_k_matches_exhaustive_search(documents, prose, sizes):
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(5 + 3 * i) for i in range(300)),
        *["Tied copy, ta ne!"] * 12,
    ]
    rows = [*enumerate(texts), (3, "one"), (None, "one")]
    query_rows = [*rows[:40], rows[-3], (None, "ta ta unheard"), (-1, "unheard")]
    queries_df = documents([*query_rows, query_rows[20]]).withColumnRenamed(
        "doc_id", "query_id"
    )
    docs_df = with_conflicting_columns(documents(rows)).coalesce(2)
    actual = collect_sorted_rows(
        search_top_k(docs_df, with_conflicting_columns(queries_df), k=5, **sizes)
    )
    expected = in_order(brute_force.bm25_top_k(rows, query_rows, k=5))
    assert [hit[:3] for hit in actual] == [hit[:3] for hit in expected]
    assert [hit[3] for hit in actual] == pytest.approx(
        [hit[3] for hit in expected], rel=1e-6
    )


@pytest.mark.parametrize(
    ("rows", "asked"), [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, "")])]
)
def test_empty_corpus_or_queries_return_no_hits(documents, rows, asked):
    assert (
        search_top_k(
            documents(rows), documents(asked).withColumnRenamed("doc_id", "query_id")
        ).collect()
        == []
    )


def test_medium_length_posting_lists_are_not_scanned(monkeypatch):
    rng = np.random.default_rng(1)
    scores = (rng.random((300, 2_000)) < 0.3) * rng.integers(1, 2**34, (300, 2_000))
    index = ShardIndex(*np.nonzero(scores), scores[np.nonzero(scores)], *scores.shape)
    scanned_terms, walk = [], index._walk
    monkeypatch.setattr(
        index,
        "_walk",
        lambda terms, sums: scanned_terms.extend(terms) or walk(terms, sums),
    )
    docs, actual = index.search(np.arange(300), k=10)
    assert (
        sorted(actual)[-10:] == sorted(scores.sum(axis=0))[-10:]
        and (actual == scores.sum(axis=0)[docs]).all()
    )
    assert not scanned_terms and index.table.nbytes <= 8 * np.count_nonzero(scores)


@pytest.mark.parametrize("known_threshold", [False, True])
def test_quantized_bounds_preserve_top_k_with_near_tied_scores(known_threshold):
    rng = np.random.default_rng(2)
    term_mask = rng.random((400, 999)) < 1 / np.arange(1, 401)[:, None] ** 0.5
    term_mask[:, :30] = True
    scores = term_mask * (
        2**27 * np.arange(1, 401)[:, None] + rng.integers(0, 2, term_mask.shape)
    )
    index = ShardIndex(*np.nonzero(scores), scores[np.nonzero(scores)], *scores.shape)
    for query in term_mask.T[25:75]:
        expected = scores[query].sum(axis=0)
        threshold = np.sort(expected)[-10]
        docs, actual = index.search(
            np.flatnonzero(query), 10, threshold if known_threshold else None
        )
        assert (
            set(np.flatnonzero(expected >= threshold)) <= set(docs)
            and (actual == expected[docs]).all()
        )
