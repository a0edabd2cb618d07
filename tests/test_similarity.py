"""Test the pruned similarity joins and distributed clustering against brute-force pairwise implementations."""

import random
import unicodedata
from itertools import combinations

import pytest
from pyspark.sql.functions import array, col, lower, posexplode, translate

from starclean.operators.joins import signature_join
from starclean.operators.similarity import cosine as cosine_join
from starclean.operators.similarity import matching
from starclean.operators.similarity.approximate import approximate_pairs
from starclean.operators.similarity.cosine import CosineIndex, find_best_matches
from starclean.operators.similarity.matching import (
    NameMatcher,
    name_components,
    with_leader,
)
from starclean.operators.similarity.names import distinct_names, format_report_pairs
from starclean.operators.similarity.tfidf import fit_vocabulary, gram_weights
from starclean.operators.similarity.token_set import TokenSetIndex
from starclean.sources.raw import read_table
from starclean.tuning import (
    BROADCAST_BYTES,
    HOT_KEY_ROWS,
    PARTNERS_PER_NAME,
    TILE_ROWS,
    UNCHECKED_NAMES,
)
from tests import brute_force
from tests.compare import assert_same_rows, collect_sorted_rows

EDGE_CASE_NAMES = [
    "",
    " ",
    "\t",
    "-",
    "à",
    "a",
    "a a",
    "aa",
    "aaaaaaaaaa",
    "aaaaaaaaaaa",
]
EDGE_CASE_NAMES += ["🌟 a", "_", "a\u00a0b", "b\u2003a ", "#a"]


def generate_misspelt_names(seed: int, count: int) -> list[str]:
    """Generate synthetic names by randomly mutating earlier ones, so that many scores fall near a threshold."""
    rng = random.Random(seed)
    letters = "abcdeghnđộẫà1𝒳 "
    names = [
        "".join(rng.choices(letters + "  ", k=length))
        for length in (4, 9, 10, 19, 28, 60)
    ]
    while len(names) < count:
        name = rng.choice(names)
        pos = rng.randrange(len(name) + 1)
        words = name.split(" ")
        variants = (
            name[:pos] + rng.choice(letters) + name[pos:],
            name[:pos] + rng.choice(letters) + name[pos + 1 :],
            name[:pos] + name[pos + 1 :],
            " ".join(rng.sample(words, len(words))),
            " ".join([*words[1:], rng.choice(rng.choice(names).split(" "))]),
            unicodedata.normalize("NFD", name),
        )
        names.append(rng.choice(variants))
    return names + EDGE_CASE_NAMES


@pytest.fixture
def staged(frame):
    return lambda names: distinct_names(
        frame(list(enumerate(names)), id="bigint", name="string"), col("name")
    )


@pytest.fixture
def rule_table(frame):
    return lambda rules: frame(rules, a="string", b="string", kind="string")


def test_tfidf_weights_match_brute_force(staged):
    names = generate_misspelt_names(0, 30)
    vectorize = brute_force.fit_vectorizer(names)
    names_df = staged(names)
    expected = [
        (name, gram, weight)
        for name in set(names)
        for gram, weight in vectorize(name).items()
    ]
    assert_same_rows(
        collect_sorted_rows(
            gram_weights(names_df, fit_vocabulary(names_df)), "name", "gram", "weight"
        ),
        expected,
    )


@pytest.mark.parametrize("threshold", [0.4, 0.75, 0.9, 1.0])
def test_cosine_join_matches_brute_force(staged, threshold):
    names = generate_misspelt_names(1, 400)
    pairs_df = format_report_pairs(CosineIndex.build(staged(names), threshold).pairs())
    assert_same_rows(
        collect_sorted_rows(pairs_df), brute_force.cosine_pairs(names, threshold)
    )


@pytest.mark.parametrize("threshold", [68, 80, 90, 100])
def test_token_set_join_matches_brute_force(staged, threshold):
    names = generate_misspelt_names(2, 200)
    pairs_df = format_report_pairs(
        TokenSetIndex.build(staged(names), threshold).pairs()
    )
    assert_same_rows(
        collect_sorted_rows(pairs_df), brute_force.token_set_pairs(names, threshold)
    )


def test_tiling_and_salting_do_not_change_results(staged, configure):
    for setting, value in ((TILE_ROWS, 5), (BROADCAST_BYTES, 0), (HOT_KEY_ROWS, 10)):
        configure(setting, value)
    names = generate_misspelt_names(2, 200)
    cosine_df = CosineIndex.build(staged(names), 0.75).pairs()
    token_set_df = TokenSetIndex.build(staged(names), 90).pairs()
    assert_same_rows(
        collect_sorted_rows(format_report_pairs(cosine_df)),
        brute_force.cosine_pairs(names, 0.75),
    )
    assert_same_rows(
        collect_sorted_rows(format_report_pairs(token_set_df)),
        brute_force.token_set_pairs(names, 90),
    )


def test_long_names_are_compared_without_truncation(staged):
    rng = random.Random(3)
    prefix, suffix, other_suffix = (
        "".join(rng.choices(letters, k=1_500))
        for letters in ("abcde", "fghij", "klmno")
    )
    names = [
        prefix + suffix,
        prefix + suffix[:-9] + "x" + suffix[-8:],
        prefix + other_suffix,
    ]
    assert collect_sorted_rows(
        TokenSetIndex.build(staged(names), 90).pairs(),
        "a_first_id",
        "b_first_id",
        "score",
    ) == [(0, 1, 100)]


def test_rejects_thresholds_too_low_for_pruning(staged):
    with pytest.raises(ValueError, match="threshold"):
        TokenSetIndex.build(staged(["a"]), 50)
    with pytest.raises(ValueError, match="threshold"):
        CosineIndex.build(staged(["a"]), 0)


def test_find_best_matches(staged):
    names = generate_misspelt_names(4, 160)
    reference_names = names[::2]
    query_names = [*names[1::2], "zzz", names[0] + " zzz"]
    vectorize = brute_force.fit_vectorizer(reference_names)

    def get_expected_match(name):
        cosine, negated_id = max(
            (brute_force.cosine(vectorize(name), vectorize(other)), -id)
            for id, other in enumerate(reference_names)
        )
        return (name, -negated_id, cosine) if cosine >= 0.75 else (name, None, None)

    assert_same_rows(
        collect_sorted_rows(
            find_best_matches(staged(query_names), staged(reference_names), 0.75)
        ),
        map(get_expected_match, set(query_names)),
    )


@pytest.mark.parametrize("alphabets", [1, 3])
def test_approximate_join_has_high_recall_and_no_false_positives(
    spark, large_dir, alphabets
):
    # Generate additional synthetic names by rotating the alphabet.
    letters = "abcdeghiklmnopqrstuvy"
    name_variants = [
        translate(lower("type_name"), letters, letters[shift:] + letters[:shift])
        for shift in range(alphabets)
    ]
    variants_df = read_table(spark, large_dir, "type_dim").select(
        "id", posexplode(array(*name_variants))
    )
    names_df = distinct_names(variants_df, col("col"), order="3 * id + pos")
    exact_pairs = set(collect_sorted_rows(CosineIndex.build(names_df, 0.75).pairs()))
    approx_pairs = collect_sorted_rows(approximate_pairs(names_df, 0.75))
    assert set(approx_pairs) <= exact_pairs and len(set(approx_pairs)) == len(
        approx_pairs
    ) >= 0.95 * len(exact_pairs)


NAMES_WITH_RULES = [
    "hà nội",
    "ha noi ",
    "hn",
    "đà nẵng",
    "dn",
    "sài gòn",
    "sài gòn mới",
    "sai gon",
]
NAMES_WITH_RULES += ["solo", "solo", "sôlô", " ", " "]
RULES = [
    ("hn", "ha noi", "force"),
    ("ha noi", "hn", "force"),
    ("da nang", "dn", "force"),
    ("sai gon", "sai gon moi", "force"),
    ("sai gon moi", "sai gon", "block"),
    ("solo", "solo", "block"),
    ("hn", "dn", "suggest"),
    ("nowhere", "hn", "force"),
]


def test_rules_override_scores(staged, rule_table):
    get_match_reason = brute_force.build_match_reason_fn(NAMES_WITH_RULES, RULES, 0.8)
    pairs = (
        (a, b, get_match_reason(a, b))
        for a, b in combinations(sorted(set(NAMES_WITH_RULES)), 2)
    )
    decisions_df = NameMatcher.build(
        staged(NAMES_WITH_RULES), rule_table(RULES), 0.8
    ).verdicts()
    assert_same_rows(
        collect_sorted_rows(format_report_pairs(decisions_df)),
        [(a, b, reason, reason != "block") for a, b, reason in pairs if reason],
    )


@pytest.mark.parametrize(
    ("more_rules", "in_waves"),
    [([], False), ([("", "", "force"), ("solo", "dn", "force")], False), ([], True)],
)
def test_leaders_match_sequential_clustering_in_id_order(
    frame, rule_table, configure, more_rules, in_waves
):
    if in_waves:
        configure(UNCHECKED_NAMES, 12)
        configure(PARTNERS_PER_NAME, 1)
    names = generate_misspelt_names(2, 120) + NAMES_WITH_RULES
    name_by_id = dict(zip(random.Random(5).sample(range(-500, 500), len(names)), names))
    names_df = frame(list(name_by_id.items()), id="bigint", name="string")
    clustered_df = with_leader(
        names_df, col("name"), rule_table(RULES + more_rules), 0.9
    )
    assert dict(
        collect_sorted_rows(clustered_df, "id", "leader_id")
    ) == brute_force.assign_name_leaders(name_by_id, RULES + more_rules, 0.9)


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(
    spark, configure, monkeypatch
):
    configure(UNCHECKED_NAMES, 100)
    original_follow_leaders = matching.follow_leaders
    edge_counts = []
    monkeypatch.setattr(
        matching,
        "follow_leaders",
        lambda edges_df: edge_counts.append(edges_df.count())
        or original_follow_leaders(edges_df),
    )
    name_expr = "if(id < 1900, md5(string(id)), 'plain gold wedding ring with an engraved number ' || id) AS name"
    clustered_df = with_leader(
        spark.range(4_000).selectExpr("id", name_expr), col("name"), None, None
    )
    assert collect_sorted_rows(clustered_df, "id", "leader_id") == [
        (id, min(id, 1_900)) for id in range(4_000)
    ]
    assert sum(edge_counts) < 2_100**2 / 100


def test_matching_is_not_transitive_but_connected_components_are(frame, staged):
    names = ["red", "red ring", "ring", "ring", "coin"]
    clustered_df = with_leader(
        frame(list(enumerate(names)), id="bigint", name="string"),
        col("name"),
        None,
        None,
    )
    assert collect_sorted_rows(clustered_df, "id", "leader_id") == [
        (0, 0),
        (1, 0),
        (2, 2),
        (3, 2),
        (4, 4),
    ]
    assert collect_sorted_rows(
        name_components(NameMatcher.build(staged(names), None, None))
    ) == [
        ("coin", "coin", 1, 1),
        ("red", "red", 3, 4),
        ("red ring", "red", 3, 4),
        ("ring", "red", 3, 4),
    ]


def test_pruning_intra_cluster_edges_preserves_connected_components(staged, configure):
    configure(UNCHECKED_NAMES, 100)
    configure(PARTNERS_PER_NAME, 20)
    prefixes = (
        "plain gold wedding ring with an engraving",
        "heavy silver bracelet from the old workshop",
    )
    prefixes += ("sealed bullion ingot of highest fineness",)
    names = [
        f"{prefix} {cluster_id}{number:02}"
        for cluster_id, prefix in enumerate(prefixes)
        for number in range(40)
    ]
    # The first name joins the ring cluster and also matches the ingots. The next three connect via a non-leader bracelet.
    names += [
        f"{prefixes[0]} 000 {prefixes[2]} 211",
        "133",
        "133 pendant",
        "pendant",
        "coin",
    ]
    matcher = NameMatcher.build(staged(names), None, None)
    sparse_edges, all_edges = (
        {frozenset(pair) for pair in collect_sorted_rows(pairs_df)}
        for pairs_df in (matcher.links(), matcher.edges())
    )
    assert sparse_edges <= all_edges and len(sparse_edges) < len(all_edges) / 10
    assert brute_force.components(sparse_edges) == brute_force.components(all_edges)


def test_connected_components_do_not_depend_on_tuning_settings(
    staged, rule_table, configure
):
    matcher = NameMatcher.build(
        staged(generate_misspelt_names(2, 120) + NAMES_WITH_RULES),
        rule_table(RULES),
        0.9,
    )
    expected = collect_sorted_rows(name_components(matcher))
    configure(UNCHECKED_NAMES, 100)
    configure(PARTNERS_PER_NAME, 4)
    assert collect_sorted_rows(name_components(matcher)) == expected


def test_vectors_and_band_lists_are_not_replicated_per_signature(staged, monkeypatch):
    def spy_on_signature_join(left, right, *args):
        input_dtypes.update(dtype for _, dtype in left.dtypes + right.dtypes)
        return signature_join(left, right, *args)

    input_dtypes = set()
    names = ["plain gold ring", "plain gold rings", "coin"]
    monkeypatch.setattr(
        "starclean.operators.similarity.cosine.signature_join", spy_on_signature_join
    )
    pairs_df = format_report_pairs(approximate_pairs(staged(names), 0.75))
    assert_same_rows(
        collect_sorted_rows(pairs_df), brute_force.cosine_pairs(names, 0.75)
    )
    assert input_dtypes == {"bigint", "double"}


def test_candidates_are_pruned_by_character_frequency(staged):
    names = ["a" * count + "b" * (30 - count) for count in (5, 15, 25, 24)]
    index = TokenSetIndex.build(staged(names), 90)
    candidates_df = index._candidates(index, "a_first_id < b_first_id").distinct()
    assert collect_sorted_rows(candidates_df, "a_first_id", "b_first_id") == [(2, 3)]


def test_long_names_with_saturated_bitmaps_are_pruned_before_scoring(
    staged, monkeypatch
):
    rng = random.Random(6)
    letters = [chr(0x4E00 + offset) for offset in range(300)]
    names = ["".join(rng.choices(letters, k=600)) for _ in range(12)]
    names.append(names[0][:-5])
    scoring_inputs = []
    original_cosines = cosine_join._cosines
    monkeypatch.setattr(
        cosine_join,
        "_cosines",
        lambda candidates_df: scoring_inputs.append(candidates_df)
        or original_cosines(candidates_df),
    )
    pairs_df = format_report_pairs(CosineIndex.build(staged(names), 0.75).pairs())
    assert_same_rows(
        collect_sorted_rows(pairs_df), brute_force.cosine_pairs(names, 0.75)
    )
    assert (
        scoring_inputs[0].count() == 1 and "a_vector" not in scoring_inputs[0].columns
    )


def test_containment_candidates_are_pruned_when_long_tokens_differ(staged):
    index = TokenSetIndex.build(
        staged(["aa abababab", "aa ababababab", "abababab", "ababababab"]), 90
    )
    candidates_df = index._candidates(
        index, "a_is_token AND a_first_id != b_first_id"
    ).distinct()
    assert collect_sorted_rows(candidates_df, "a_first_id", "b_first_id") == [
        (2, 0),
        (3, 1),
    ]
