"""Classifier tests. All toxic terms and language samples are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from starclean.llm.language import fit_languages, identify_languages
from starclean.llm.linear import Examples, fit_ftrl, fit_svm
from starclean.llm.sampling import bounded_sample, text_metadata
from starclean.llm.toxicity import fit_toxicity, score_toxicity
from tests.compare import collect_sorted_rows
from tests.llm.odd import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    with_conflicting_columns,
)

SYLLABLES = {
    "es": "la ci on ña ra do",
    "pt": "la ci ão nh ra do",
    "it": "la zi one gn ra to",
    "de": "sch ung ei en ch te",
    "xx": "ка то ни ва ло ми",
}


def test_ftrl_assigns_weight_only_to_predictive_features():
    labels = np.arange(400) % 2
    features = np.column_stack(
        [labels, np.random.default_rng(0).integers(2, 100, len(labels))]
    ).ravel()
    weights = fit_ftrl(
        Examples(np.arange(0, 801, 2), features, np.ones(800)),
        labels,
        100,
        epochs=3,
        l1=2.0,
    )
    assert weights[0] < -3 and weights[1] > 3 and not weights[2:].any()


def test_svm_converges_to_known_optimum():
    examples = Examples(np.arange(4), np.array([0, 1, 1]), np.array([1.0, 1.0, 5.0]))
    assert fit_svm(examples, np.array([1, -1, -1]), 2, epochs=100) == pytest.approx(
        [2 / 3, -2 / 3]
    )


def test_sample_is_bounded_deterministic_and_preserves_rare_labels(documents):
    rows = (
        [(id, f"{id:0100}", "common") for id in range(2_000)]
        + [(-1, "copy", "rare")] * 50
        + [(-2, "unlabelled")]
    )

    def collect_sample(docs_df):
        labelled_df = docs_df.select(
            col("lang").alias("label"), text_metadata().alias("card")
        )
        sample_df, labels = bounded_sample(docs_df, labelled_df, max_chars=20_000)
        assert labels == ["common", "rare"]
        return collect_sorted_rows(sample_df, "label", "text")

    sample = collect_sample(documents(rows))
    assert (
        len(sample) == 51
        and sample[-1] == ("rare", "copy")
        and sample == collect_sample(documents(rows[::-1]).coalesce(1))
    )


def test_toxicity_learns_unigrams_and_skip_grams_and_handles_long_texts(
    documents, frame, prose
):
    def make_text(id):
        filler = f"filler{id}"
        phrases = [
            "grobble",
            f"zarp {filler} wug",
            f"wug {filler} zarp",
            f"wug {filler} zarp",
            "",
            "",
        ]
        return f"{prose(30)} {phrases[id % 6]} {prose(10)}"

    docs_df = with_conflicting_columns(
        documents(
            [*((id, make_text(id)) for id in range(600)), (700, None), (None, "x")]
        )
    )
    labels = [
        *((id, int(id % 6 < 2)) for id in range(600)),
        (0, 1),
        (1, None),
        (None, 1),
        (700, 0),
        (999, 1),
    ]
    model = fit_toxicity(docs_df, frame(labels, doc_id="bigint", toxic="int"))
    assert 0 < len(model.weights) < 20

    toxic_texts = [
        make_text(600),
        make_text(601),
        f"{prose(50_000)} GROBBLE! {prose(50_000)}",
    ]
    clean_texts = [make_text(602), make_text(604), prose(100_000), *EDGE_CASE_TEXTS]
    scored_df = score_toxicity(
        with_conflicting_columns(documents(enumerate(toxic_texts + clean_texts))), model
    )
    scores = [
        score for _, score in collect_sorted_rows(scored_df, "doc_id", "toxicity")
    ]
    assert 1 >= min(scores[:3]) > 0.7 > 0.3 > max(scores[3:]) >= 0
    assert_extra_columns_preserved(scored_df, "toxicity")


@pytest.mark.parametrize(
    "marks", [[], [(1, 0)], [(1, 0), (2, 1)]], ids=["none", "one kind", "too few"]
)
def test_toxicity_flags_nothing_with_insufficient_training_data(
    documents, frame, marks
):
    docs_df = documents([(1, "some words"), (2, "other words")])
    model = fit_toxicity(docs_df, frame(marks, doc_id="bigint", toxic="int"))
    assert all(
        0 < score <= 0.5
        for (score,) in collect_sorted_rows(score_toxicity(docs_df, model), "toxicity")
    )
    assert score_toxicity(documents([]), model).collect() == []


def test_language_id_distinguishes_languages_within_a_family(documents):
    rng = random.Random(2)

    def generate_rows(rows_per_language):
        for id, language in enumerate([*SYLLABLES] * rows_per_language):
            yield id, " ".join(
                "".join(rng.choices(SYLLABLES[language].split(), k=3))
                for _ in range(12)
            ), language

    training = [
        *generate_rows(30),
        (1, None, "es"),
        (None, "123", "digits"),
        (2, "unlabelled"),
    ]
    model = fit_languages(with_conflicting_columns(documents(training)))
    assert (
        model.families == [["de"], ["es", "it", "pt"], ["xx"]]
        and len(model.weights) == 6
    )
    actual = collect_sorted_rows(
        identify_languages(documents(generate_rows(20)), model),
        "lang",
        "lang_pred",
        "lang_score",
    )
    assert all(
        language == predicted and 0.5 < score <= 1
        for language, predicted, score in actual
    )

    edge_case_df = identify_languages(
        with_conflicting_columns(
            documents(enumerate(["12 ?! \u0301", *EDGE_CASE_TEXTS]))
        ),
        model,
    )
    actual = collect_sorted_rows(edge_case_df, "doc_id", "lang_pred", "lang_score")
    assert [row[1:] for row in actual[:4]] == [("und", 0.0)] * 4
    assert all(
        language in SYLLABLES and 0 <= score <= 1 for _, language, score in actual[4:]
    )
    assert_extra_columns_preserved(edge_case_df, "lang_pred")


@pytest.mark.parametrize(
    ("training", "expected"), [([], "und"), ([(1, "ein Wort", "de")], "de")]
)
def test_language_id_handles_empty_or_minimal_training_data(
    documents, training, expected
):
    model = fit_languages(documents(training))
    assert collect_sorted_rows(
        identify_languages(documents([(1, "word")]), model), "lang_pred"
    ) == [(expected,)]
    assert identify_languages(documents([]), model).collect() == []
