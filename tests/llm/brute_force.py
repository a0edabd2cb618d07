"""Naive reference implementations used to verify the corpus operators."""

import math
import re
from collections import Counter
from fractions import Fraction
from string import ascii_lowercase, ascii_uppercase

import regex
import tiktoken
import xxhash

from starclean.llm import bpe

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

# Secret kind -> (regex, capture group to measure, minimum length of that group).
SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}


def words(text):
    return WORD_PATTERN.findall(text or "")


def sliding_windows(items, size):
    return [
        tuple(items[start : start + size]) for start in range(len(items) - size + 1)
    ]


def rule_counts(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    counts = Counter(sliding_windows(tokens, 5))
    repeated = {
        start + i
        for start, ngram in enumerate(sliding_windows(tokens, 5))
        if counts[ngram] > 1
        for i in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def base_secrets(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def simhash(text, shingle_size=3):
    tokens = words(
        (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    )
    shingles = sliding_windows(tokens, min(shingle_size, len(tokens))) if tokens else []
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)), 2
    )


def components(fingerprints, radius):
    """Map each key to the smallest key in its connected component, linking fingerprints within the Hamming radius."""
    component_ids = {}
    for root in sorted(fingerprints):
        stack = [root] if root not in component_ids else []
        while stack:
            component_ids[node := stack.pop()] = root
            nearby = (
                key
                for key, value in fingerprints.items()
                if (value ^ fingerprints[node]).bit_count() <= radius
            )
            stack += [
                key for key in nearby if key not in component_ids and key not in stack
            ]
    return component_ids


def bm25_top_k(docs, queries, k, k1=1.2, b=0.75):
    def count_terms(text):
        return Counter(regex.findall(r"[\p{L}\p{N}\p{M}]+", (text or "").lower()))

    corpus = [(doc_id, tf := count_terms(text), tf.total()) for doc_id, text in docs]
    doc_freqs = Counter(term for _, tf, _ in corpus for term in tf)
    mean_length = sum(length for _, _, length in corpus) / max(len(corpus), 1)

    def score(shared, tf, length):
        length_norm = k1 * (1 - b + b * length / mean_length)
        idf = (
            math.log(
                1 + (len(corpus) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)
            )
            for term in shared
        )
        return math.fsum(
            weight * tf[term] * (k1 + 1) / (tf[term] + length_norm)
            for weight, term in zip(idf, shared)
        )

    for query_id, text in queries:
        terms = count_terms(text).keys()
        hits = [
            (score(shared, tf, length), doc_id)
            for doc_id, tf, length in corpus
            if (shared := terms & tf.keys())
        ]
        hits.sort(key=lambda hit: (-hit[0], hit[1] is None, hit[1]))
        yield from (
            (query_id, rank, doc_id, value)
            for rank, (value, doc_id) in enumerate(hits[:k], start=1)
        )


def build_reference_tokenizer(ranks):
    return tiktoken.Encoding(
        "plain", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def remove_duplicate_spans(docs, window_size):
    """Yield (doc_id, word count, removed word count, deduplicated text) for each document."""
    seen = set()
    for doc_id, text in sorted(docs):
        tokens, removed = words(text), set()
        for start, ngram in enumerate(sliding_windows(tokens, window_size)):
            if ngram in seen:
                removed.update(range(start, start + window_size))
            seen.add(ngram)
        yield doc_id, len(tokens), len(removed), " ".join(
            word for i, word in enumerate(tokens) if i not in removed
        )


def compute_source_targets(sizes, weight_cycle, volume, max_repeats):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {
        name: weight_cycle[i % len(weight_cycle)] for i, name in enumerate(names)
    }
    budget, capped = Fraction(volume) * sum(sizes.values()), {}
    while True:
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        shares = {
            name: (budget - sum(capped.values())) * weight / sum(uncapped.values())
            for name, weight in uncapped.items()
        }
        newly_capped = {
            name: max_repeats * sizes[name]
            for name, share in shares.items()
            if share > max_repeats * sizes[name]
        }
        if not newly_capped:
            return {name: float(target) for name, target in (capped | shares).items()}
        capped |= newly_capped
