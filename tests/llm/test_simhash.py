import random

import pytest

from starclean.llm.simhash import (
    drop_near_duplicates,
    cluster_near_duplicates,
    find_near_duplicate_edges,
)
from starclean.operators.graphs import connected_components
from starclean.tuning import BROADCAST_BYTES, HOT_KEY_ROWS
from tests.compare import in_order, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.odd import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    with_conflicting_columns,
)


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_edges_connect_all_fingerprints_within_hamming_radius(frame, radius):
    rng = random.Random(radius)
    fingerprints = {0, -1, -(2**63)}
    while len(fingerprints) < 120:
        flip_mask = sum(
            rng.sample(
                [-(2**63), *(1 << bit for bit in range(0, 63, 4))], rng.randint(1, 5)
            )
        )
        fingerprints.add(rng.choice(sorted(fingerprints)) ^ flip_mask)
    edges = find_near_duplicate_edges(
        frame(zip(fingerprints), fingerprint="bigint"), radius
    )
    expected = brute_force.components(
        {fingerprint: fingerprint % 2**64 for fingerprint in fingerprints}, radius
    )
    assert collect_sorted_rows(connected_components(edges).frame) == sorted(
        (a, b) for a, b in expected.items() if a != b
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1_000_000])
def test_clusters_exact_duplicates_near_duplicates_and_edge_cases(
    documents, prose, configure, broadcast_bytes
):
    configure(BROADCAST_BYTES, broadcast_bytes)
    configure(HOT_KEY_ROWS, 3)
    original = prose(500)
    texts = [
        *EDGE_CASE_TEXTS,
        "two words",
        "ONE",
        "a b c d",
        *["A hot copy"] * 20,
        *(prose(50) for _ in range(10)),
    ]
    rows = [
        *enumerate(texts + [f"{original} {prose(3)}" for _ in range(15)], start=-5),
        (-2, "one"),
    ]
    fingerprints = {id: brute_force.simhash(text) for id, text in rows}
    component_ids = brute_force.components(fingerprints, 2)
    assert len(set(component_ids.values())) < len(set(fingerprints.values()))
    actual = cluster_near_duplicates(
        with_conflicting_columns(documents(rows))
    ).collect()
    assert sorted(
        (id, fingerprint % 2**64, component_id)
        for id, fingerprint, component_id in actual
    ) == sorted((id, fingerprints[id], component_ids[id]) for id, _ in rows)


def test_deduplication_keeps_one_row_per_cluster(documents, configure, capsys):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    rows = [
        (5, "same"),
        (4, "SAME"),
        (4, "SAME"),
        (None, "same"),
        (None, "alone"),
        (4, "other"),
        (8, None),
        (9, ""),
    ]
    deduped_df = drop_near_duplicates(with_conflicting_columns(documents(rows)))
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == in_order(
        [(4, "SAME"), (None, "alone"), (4, "other"), (8, None)]
    )
    assert_extra_columns_preserved(deduped_df)
    deduped_df.explain()
    assert "hashpartitioning(cast(" not in capsys.readouterr().out


def test_empty_input_returns_no_rows(documents):
    assert cluster_near_duplicates(documents([])).collect() == []
