import numpy as np

from starclean.llm.quality import fit_log_ratios, evaluate_quality
from tests.compare import in_order, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.odd import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    with_conflicting_columns,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def test_rule_counts_match_reference_on_edge_cases(documents, prose):
    texts = [
        *EDGE_CASE_TEXTS,
        "a\na\n a\n\n\n \n \na\r\na",
        "a b c d e x a b c d e",
        "a b c d",
        "e a b c d e",
        prose(3_000),
    ]
    rows = [*enumerate(texts), (3, "one"), (None, "no id")]
    docs_df = with_conflicting_columns(documents(rows))
    scored_df = evaluate_quality(docs_df, fit_log_ratios(docs_df, docs_df))
    assert collect_sorted_rows(scored_df, "doc_id", *COUNT_COLUMNS) == in_order(
        (id, *brute_force.rule_counts(text)) for id, text in rows
    )
    assert_extra_columns_preserved(scored_df, "n_words", "kept", "log_ratio")


def test_rule_thresholds_with_empty_trusted_corpus(documents):
    def make_unique_words(count):
        return " ".join(map(str, range(count)))

    repeated_ngram = "a b c d e " * 2
    docs_df = documents(
        enumerate(
            [
                make_unique_words(9),
                make_unique_words(10),
                repeated_ngram + make_unique_words(40),
                repeated_ngram + make_unique_words(39),
            ]
        )
    )
    scored_df = evaluate_quality(
        docs_df, fit_log_ratios(documents([]), docs_df), threshold=0.0
    )
    assert collect_sorted_rows(
        scored_df, "doc_id", "base_failed", "kept", "log_ratio"
    ) == [
        (0, True, False, 0.0),
        (1, False, True, 0.0),
        (2, False, True, 0.0),
        (3, True, False, 0.0),
    ]


def test_log_ratio_filters_noise_missed_by_rules_and_is_length_invariant(
    documents, prose
):
    # Generate synthetic low-quality documents by corrupting clean text.
    noisy_texts = [prose(80).replace(" ", " | ") for _ in range(10)] + [
        prose(80).upper() for _ in range(10)
    ]
    clean_texts = [prose(20 + 3 * i) for i in range(100)]
    docs_df = documents(
        enumerate([*clean_texts, " ".join([clean_texts[50]] * 20), *noisy_texts])
    )
    trusted_df = docs_df.filter("doc_id < 100 AND doc_id % 3 = 0")
    raw_df = docs_df.filter("doc_id != 100")
    scored_df = evaluate_quality(docs_df, fit_log_ratios(trusted_df, raw_df))
    _, failed, kept, ratios = zip(
        *collect_sorted_rows(scored_df, "doc_id", "base_failed", "kept", "log_ratio")
    )
    assert all(kept[:100]) and not any(kept[101:]) and not any(failed[111:])
    assert np.isclose(ratios[100], ratios[50], atol=0.02)


def test_empty_input_returns_no_rows(documents):
    assert (
        evaluate_quality(
            documents([]), fit_log_ratios(documents([]), documents([]))
        ).collect()
        == []
    )
