"""Secret detection and redaction, using a single-pass automaton that combines all rules."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from starclean.llm.automaton import SEPARATOR, compile_matcher, compile_start_finder
from starclean.llm.columns import sanitize_text
from starclean.llm.tokens import raw_bytes
from starclean.llm.workers import to_list_array, make_block_udf, to_struct_array


@dataclass(frozen=True)
class Rule:
    """A secret pattern: the prefix ``lead``, then ``body``. Matches with a body under ``min_body`` bytes are dropped.

    Both are regular expressions over UTF-8 bytes. Anchors, lookarounds and backreferences are not supported.
    """

    kind: str
    lead: str
    body: str
    min_body: int = 1


# Assignments to credential-like names, cloud access keys and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
        r"[A-Za-z0-9+/_.=-]+",
        6,
    ),
    Rule("access", r"AKIA", r"[A-Z0-9]+", 16),
    Rule("hex", r"", r"[0-9a-f]{24,}"),
)

# The base rules plus the published formats of common tokens and keys.
RULES = (
    *BASE_RULES,
    Rule("github", r"gh[pousr]_|github_pat_", r"[A-Za-z0-9_]+", 36),
    Rule("slack", r"xox[abprs]-", r"[A-Za-z0-9-]+", 20),
    Rule("stripe", r"[rs]k_live_", r"[A-Za-z0-9]+", 20),
    Rule("google", r"AIza", r"[A-Za-z0-9_-]+", 35),
    Rule("jwt", r"eyJ", r"[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 30),
    Rule("bearer", r"(?i:authorization): *Bearer +", r"[A-Za-z0-9+/_.=-]+", 16),
    Rule("url_login", r"://[A-Za-z0-9_.-]+:", r"[^\s/@:]+@", 4),
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----",
        r"[A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----",
    ),
)

_LEAD, _WHOLE = 1, 2


class Scanner:
    """Finds the non-overlapping, leftmost-longest matches of each rule.

    The combined automaton scans each byte once to find the start offset and rule of every match.
    Only the bytes of those matches are rescanned to find the end offsets.
    """

    def __init__(self, rules: Sequence[Rule]):
        self.rules = rules
        patterns = [f"(?:{rule.lead})(?:{rule.body})" for rule in rules]
        self.start_finder = compile_start_finder(patterns)
        self.matchers = [
            compile_matcher([rule.lead, pattern])
            for rule, pattern in zip(rules, patterns)
        ]

    def spans(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = raw_bytes(texts)
        data = np.insert(data, offsets[1:], SEPARATOR)
        text_starts = offsets[:-1] + np.arange(len(texts))
        starts, rule_indices, ends = (
            np.array(sorted(self._byte_spans(data)), np.int64).reshape(-1, 3).T
        )
        text_indices = np.searchsorted(text_starts, starts, side="right") - 1
        continuations = np.flatnonzero(data & 0xC0 == 0x80)
        start, end, base = (
            pos - np.searchsorted(continuations, pos)
            for pos in (starts, ends, text_starts[text_indices])
        )
        kinds = pa.array([rule.kind for rule in self.rules], pa.string()).take(
            rule_indices
        )
        return to_list_array(
            to_struct_array(kind=kinds, start=start - base, end=end - base),
            text_indices,
            len(texts),
        )

    def _byte_spans(self, data: np.ndarray) -> Iterator[tuple[int, int, int]]:
        states = self.start_finder.states(data[::-1])[::-1]
        accepts = self.start_finder.accepts
        starts = np.flatnonzero((accepts != 0).take(states))
        for rule_index, (rule, matcher) in enumerate(zip(self.rules, self.matchers)):
            end = 0
            for start in starts[
                accepts[states[starts]] >> rule_index & 1 == 1
            ].tolist():
                if start < end:
                    continue
                prefix_length = body_length = 0
                for length, accepted in matcher.matches(memoryview(data)[start:]):
                    if accepted & _WHOLE:
                        end = start + length
                        body_length = length - prefix_length
                    if accepted & _LEAD:
                        prefix_length = length
                if body_length >= rule.min_body:
                    yield start, rule_index, end


@cache
def _get_scanner(rules: tuple[Rule, ...]) -> Scanner:
    return Scanner(rules)


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add a ``secrets`` array of ``kind``, ``start`` and exclusive ``end``, with offsets in code points.

    The array is sorted by start, then by rule, and is empty for empty or null text. Spans of different
    kinds may overlap. A match dropped as too short still consumes its input, so the same rule cannot
    match again inside it.

    Texts are never truncated. All rows and other columns are preserved, including duplicates and nulls.
    An existing ``secrets`` column is overwritten. Empty input produces an empty DataFrame.
    """
    find_spans = _get_scanner(tuple(rules)).spans
    scan_udf = make_block_udf(
        docs.sparkSession,
        find_spans,
        "array<struct<kind: string, start: bigint, end: bigint>>",
    )
    return docs.withColumn("secrets", scan_udf(sanitize_text()))


def redact_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, marker: str = "[REDACTED]"
) -> DataFrame:
    """Replace each secret in ``text`` with ``marker``, merging overlapping spans. Null text stays null.

    All rows and other columns are preserved. See ``find_secrets`` for the matching behavior.
    """
    scanner = _get_scanner(tuple(rules))

    def redact(texts: pa.Array) -> pa.Array:
        matches = scanner.spans(texts).to_pylist()
        return pa.array(
            [
                _without(text, spans, marker)
                for text, spans in zip(texts.to_pylist(), matches)
            ],
            pa.string(),
        )

    redacted = make_block_udf(docs.sparkSession, redact, "string")(sanitize_text())
    return docs.withColumn("text", when(col("text").isNotNull(), redacted))


def _without(text: str, spans: list[dict], marker: str) -> str:
    segments, end = [], 0
    for span in spans:
        if span["start"] >= end:
            segments.append(text[end : span["start"]])
        end = max(end, span["end"])
    return marker.join([*segments, text[end:]])
