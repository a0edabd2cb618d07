"""Brute-force reference implementations of the similarity logic that compare all pairs in plain Python."""

import math
import re
import unicodedata
from collections import Counter
from fractions import Fraction
from functools import cache
from itertools import combinations


def grams(name):
    words = [f" {word} " for word in name.split()]
    return Counter(
        word[i : i + size]
        for word in words
        for size in (1, 2)
        for i in range(len(word) - size + 1)
    )


def fit_vectorizer(names):
    """Fit TF-IDF weights on ``names``, including duplicates, and return a function mapping a name to its unit vector."""
    doc_freq = Counter(gram for name in names for gram in grams(name))

    @cache
    def vectorize(name):
        weights = {
            gram: count * (math.log((1 + len(names)) / (1 + doc_freq[gram])) + 1)
            for gram, count in grams(name).items()
            if gram in doc_freq
        }
        norm = math.hypot(*weights.values())
        return {gram: weight / norm for gram, weight in weights.items()}

    return vectorize


def cosine(left, right):
    return round(sum(weight * right.get(gram, 0) for gram, weight in left.items()), 9)


def cosine_pairs(names, threshold):
    vectorize = fit_vectorizer(names)
    scored_pairs = (
        (a, b, cosine(vectorize(a), vectorize(b)))
        for a, b in combinations(sorted(set(names)), 2)
    )
    return [pair for pair in scored_pairs if pair[2] >= threshold]


def lcs_length(left, right):
    previous = [0] * (len(right) + 1)
    for x in left:
        current = [0]
        for i, y in enumerate(right):
            current.append(
                previous[i] + 1 if x == y else max(previous[i + 1], current[i])
            )
        previous = current
    return previous[-1]


def tokens(name):
    return set(
        re.findall(
            r"\w+", "".join(char for char in name if not 128 <= ord(char) <= 255)
        )
    )


@cache
def token_set_score(left, right):
    a, b = tokens(left), tokens(right)
    if not a or not b:
        return 0
    texts = [" ".join(sorted(a & b) + sorted(diff)) for diff in (set(), a - b, b - a)]
    return max(
        round(Fraction(200 * lcs_length(x, y), len(x) + len(y)))
        for x, y in combinations(texts, 2)
    )


def token_set_pairs(names, threshold):
    scored_pairs = (
        (a, b, token_set_score(a, b)) for a, b in combinations(sorted(set(names)), 2)
    )
    return [pair for pair in scored_pairs if pair[2] >= threshold]


def folded(name):
    decomposed = unicodedata.normalize("NFD", name.strip().lower())
    return "".join(char for char in decomposed if unicodedata.category(char) != "Mn")


def build_match_reason_fn(names, rules, threshold):
    """Build a function that returns the match or block reason for two names, or None if neither applies."""
    vectorize = fit_vectorizer(names)
    rule_set = {(frozenset((a, b)), rule_type) for a, b, rule_type in rules}

    def get_match_reason(a, b):
        keys = frozenset(folded(name).replace("đ", "d") for name in (a, b))
        for rule_type in ("block", "force"):
            if (keys, rule_type) in rule_set:
                return rule_type
        if cosine(vectorize(a), vectorize(b)) >= threshold:
            return "cosine"
        return "token_set" if token_set_score(a, b) >= 90 else None

    return get_match_reason


def assign_leaders(ids, is_match):
    """Map each id to its cluster leader, assigning greedily in ascending id order."""
    leaders, leader_by_id = [], {}
    for member in sorted(ids):
        leader_by_id[member] = next(
            (leader for leader in leaders if is_match(leader, member)), member
        )
        if leader_by_id[member] == member:
            leaders.append(member)
    return leader_by_id


def assign_name_leaders(name_by_id, rules, threshold):
    get_match_reason = build_match_reason_fn(
        list(name_by_id.values()), rules, threshold
    )
    return assign_leaders(
        name_by_id,
        lambda a, b: get_match_reason(name_by_id[a], name_by_id[b])
        not in (None, "block"),
    )


def components(edges) -> set[frozenset]:
    """Return the connected components of the graph as sets of nodes."""
    component_by_node = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        smaller, larger = sorted((component_by_node[a], component_by_node[b]), key=len)
        if smaller is not larger:
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return set(
        map(
            frozenset,
            {id(members): members for members in component_by_node.values()}.values(),
        )
    )
