"""Secret detection and redaction tests. All credentials are fake."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starclean.llm.automaton import compile_matcher, compile_start_finder
from starclean.llm.secret_scan import RULES, Scanner, find_secrets, redact_secrets
from tests.compare import in_order, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.odd import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    with_conflicting_columns,
)

SCANNER = Scanner(RULES)
PATTERNS = ["ab*c", "(?i:A|bc){2,3}", "[^a]c?a", "(ab)+|.b", "c[abc]*d"]
START_FINDER = compile_start_finder(PATTERNS)
FRAGMENTS = [
    "token",
    "API_key",
    "apikey",
    "Passwd",
    "ſecret",
    "secret",
    *"=:'\" \né🌟-",
    "AKIA",
    "Q7" * 4,
    "0a9f" * 3,
]


@given(st.text("abcdA\n", max_size=40), st.integers(1, 30))
def test_single_pass_finds_all_match_start_offsets(fragment, repeats):
    data = (fragment[:-1] * repeats + fragment[-1:]).encode()
    match_masks = START_FINDER.accepts[
        START_FINDER.states(np.frombuffer(data, np.uint8)[::-1])
    ][::-1]
    for i, pattern in enumerate(PATTERNS):
        starts = [
            match.start() for match in re.finditer(f"(?={pattern})".encode(), data)
        ]
        assert np.flatnonzero(match_masks >> i & 1).tolist() == starts


def test_compile_matcher_minimizes_dfa_and_rejects_backreferences():
    assert len(compile_matcher(["(a|b)*abb"]).accepts) == 5
    assert len(compile_matcher(["ax+|bx+|cxx*"]).accepts) == 4
    with pytest.raises(ValueError, match="cannot express"):
        compile_matcher([r"(a)\1"])


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([*FRAGMENTS, "token=", "secret: "]), max_size=30).map(
            "".join
        ),
        max_size=4,
    )
)
def test_spans_match_backtracking_regex(texts):
    actual = SCANNER.spans(pa.array(texts, pa.string())).to_pylist()
    assert [[tuple(span.values()) for span in spans] for spans in actual] == list(
        map(brute_force.base_secrets, texts)
    )


@pytest.mark.parametrize(
    ("kind", "secret"),
    [
        ("github", "ghp_" + "Zy" * 18),
        ("slack", "xoxb-" + "12-Zy" * 5),
        ("stripe", "sk_live_" + "Zy" * 12),
        ("google", "AIza" + "Zy-_0" * 7),
        ("jwt", "eyJ" + "Zy" * 8 + ".eyJ" + "Zy" * 8 + ".Zy"),
        ("bearer", "Authorization: Bearer " + "Zy" * 9),
        ("url_login", "://someone:madeup@"),
        (
            "private_key",
            "-----BEGIN RSA PRIVATE KEY-----\n"
            + "Zy+/\n" * 200
            + "-----END RSA PRIVATE KEY-----",
        ),
    ],
    ids=lambda value: value[:12],
)
def test_detects_additional_secret_types(kind, secret):
    spans = SCANNER.spans(pa.array([f"é {secret} z", secret[:12]])).to_pylist()
    assert spans == [[{"kind": kind, "start": 2, "end": 2 + len(secret)}], []]


def test_find_secrets_matches_reference_on_edge_cases(documents):
    texts = [
        *EDGE_CASE_TEXTS,
        "secret: token: madeupvalue",
        "🌟 token=" + "f" * 24,
        "0" * 300_000,
        "AKIA" * 5,
    ]
    rows = [*enumerate(texts), (11, texts[11]), (None, texts[13])]
    result_df = find_secrets(with_conflicting_columns(documents(rows)))
    assert collect_sorted_rows(result_df, "doc_id", "secrets") == in_order(
        (id, brute_force.base_secrets(text)) for id, text in rows
    )
    assert_extra_columns_preserved(result_df, "secrets")
    assert find_secrets(documents([])).collect() == []


def test_redaction_replaces_secrets_with_marker(documents):
    texts = [None, "", "no secret", f'é token = "{"f" * 24}" and {"AKIA" * 5}']
    redacted = collect_sorted_rows(
        redact_secrets(documents(enumerate(texts)), marker="*"), "doc_id", "text"
    )
    assert redacted == list(enumerate([None, "", "no secret", 'é *" and *']))
