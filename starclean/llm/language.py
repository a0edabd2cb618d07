"""Two-stage language identification: predict the family, then the language within it.

Each family has a one-vs-rest linear support vector machine (SVM). Within a family, each pair of
languages has a one-vs-one classifier, whose weights are dedicated to distinguishing those two.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from starclean.llm.columns import sanitize_text, with_struct_fields
from starclean.llm.linear import Examples, fit_svm, sigmoid
from starclean.llm.sampling import bounded_sample, text_metadata
from starclean.llm.tokens import (
    LETTER,
    MARK,
    Characters,
    Hashes,
    lengths_to_offsets,
    run_start_mask,
    join_words,
    offsets_to_parent_indices,
    split_words,
)
from starclean.llm.workers import (
    blocks,
    make_block_udf,
    prepare_workers,
    to_struct_array,
)
from starclean.operators.staging import create_literal_df

UNDETERMINED = "und"

# ISO 639-1 codes by language family. Any other label is treated as its own family.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "indo-aryan": ("bn", "hi", "mr", "ne", "ur"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "tr", "uz"),
    "uralic": ("et", "fi", "hu"),
}

_NGRAM_OFFSETS = ((0,), (0, 1), (0, 1, 2), (0, 1, 2, 3))
_BUCKET_BITS = 16

# Each classifier takes 256 KiB, so the broadcast model stays within 128 MiB.
_MAX_CLASSIFIERS = 512

# Training texts are split into chunks that cycle through these word counts, so the classifiers also see short texts.
_CHUNK_WORD_COUNTS = (1, 2, 3, 5, 8, 13, 21, 34, 55)
_EPOCHS = 4

# Maps an SVM margin of 1 to a confidence of 0.98.
_MARGIN_SCALE = 4.0


@dataclass(frozen=True)
class LanguageModel:
    """Languages grouped by family, with one row of weights per classifier in ``build_binary_problems`` order."""

    families: list[list[str]]
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        vectors = _build_ngram_vectors(texts)
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.families:
            classifiers = iter(self.weights)
            margins = np.column_stack(
                [_compute_margins(vectors, next(classifiers)) for _ in self.families]
            )
            predicted_families = np.where(
                np.diff(vectors.bounds) > 0, margins.argmax(axis=1), -1
            )
            for family_index, family in enumerate(self.families):
                row_mask = predicted_families == family_index
                pairwise_weights = {
                    pair: next(classifiers)
                    for pair in combinations(range(len(family)), 2)
                }
                predictions, confidence = _vote_one_vs_one(
                    _select_rows(vectors, row_mask), pairwise_weights, len(family)
                )
                languages[row_mask] = np.array(family, object)[predictions]
                scores[row_mask] = confidence * sigmoid(
                    _MARGIN_SCALE * margins[row_mask, family_index]
                )
        return to_struct_array(
            lang_pred=pa.array(languages, pa.string()), lang_score=scores
        )


def build_binary_problems(families: list[list[str]]) -> list[dict[str, int]]:
    """Return each classifier's +1/-1 labels by language: one-vs-rest for families, then one-vs-one within them."""
    languages = [language for family in families for language in family]
    one_vs_rest = [
        {language: 1 if language in family else -1 for language in languages}
        for family in families
    ]
    return one_vs_rest + [
        {a: 1, b: -1} for family in families for a, b in combinations(family, 2)
    ]


def fit_languages(
    docs: DataFrame,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    sample_chars: int = 3_000_000,
) -> LanguageModel:
    """Train a model to predict ``lang`` from the labelled rows whose text contains a letter.

    Training uses a sample of at most roughly ``sample_chars`` characters, split equally among the
    languages. Each classifier is fitted in its own task.
    """
    spark = docs.sparkSession
    labelled_df = docs.filter(sanitize_text().rlike(r"\p{L}")).select(
        col("lang").cast("string").alias("label"), text_metadata().alias("card")
    )
    sample_df, languages = bounded_sample(docs, labelled_df, sample_chars)
    family_by_language = {
        language: tuple(members)
        for members in families.values()
        for language in members
    }
    languages_by_family: dict[tuple, list[str]] = {}
    for language in languages:
        languages_by_family.setdefault(
            family_by_language.get(language, (language,)), []
        ).append(language)
    problems = build_binary_problems(list(languages_by_family.values()))
    if len(problems) > _MAX_CLASSIFIERS:
        raise ValueError(
            f"these languages need more than {_MAX_CLASSIFIERS} machines; split the largest families"
        )

    sign_rows = [
        (index, *label_sign)
        for index, signs in enumerate(problems)
        for label_sign in signs.items()
    ]
    signs_df = create_literal_df(
        spark, sign_rows, {"machine": "int", "label": "string", "sign": "int"}
    )
    prepare_workers(spark)
    training_df = sample_df.join(broadcast(signs_df), "label").repartition(
        4 * len(problems) + 1, "machine"
    )
    weight_rows = (
        training_df.groupBy("machine")
        .applyInArrow(_fit_classifier, "machine int, weights binary")
        .collect()
    )
    weights = np.frombuffer(
        b"".join(row.weights for row in sorted(weight_rows)), np.float32
    )
    return LanguageModel(
        list(languages_by_family.values()), weights.reshape(-1, 1 << _BUCKET_BITS)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the prediction ``lang_pred`` and its confidence ``lang_score`` (0 to 1). Both depend only on the text.

    Null texts and texts without letters get ``und`` with a score of 0, as do all texts if the model
    has no languages. Exact ties go to the language that sorts first.

    Texts are never truncated. All rows and other columns are preserved, including duplicates and nulls;
    existing columns with an output column's name are overwritten. Empty input produces empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    schema = "lang_pred string, lang_score double"
    return with_struct_fields(
        docs,
        make_block_udf(
            docs.sparkSession,
            lambda texts: broadcast_model.value.predict(texts),
            schema,
        )(sanitize_text()),
    )


def _normalize_letters(texts: pa.Array) -> Hashes:
    """Return lowercase letter code points with one space around each word. Texts without letters are skipped."""
    space = pa.scalar(" ", texts.type)
    separator = pa.scalar("", texts.type)
    characters = Characters.of(
        pc.binary_join_element_wise(space, pc.utf8_lower(texts), space, separator)
    )
    doc_indices = offsets_to_parent_indices(characters.bounds)
    is_letter = characters.classes == LETTER
    in_word = is_letter | (characters.classes == MARK)
    has_letter = np.logical_or.reduceat(is_letter, characters.bounds[:-1])
    keep_mask = (in_word | characters.run_starts(in_word)) & has_letter[doc_indices]
    return Hashes(
        np.where(in_word, characters.codes, ord(" "))[keep_mask].astype(np.uint64),
        doc_indices[keep_mask],
    )


def _build_ngram_vectors(texts: pa.Array) -> Examples:
    """Build a unit-norm vector per text from the square roots of its relative character n-gram frequencies."""
    buckets, doc_indices = _normalize_letters(texts).buckets(
        _NGRAM_OFFSETS, _BUCKET_BITS
    )
    keys = np.sort(
        (doc_indices << _BUCKET_BITS | buckets).astype(
            np.min_scalar_type(len(texts) << _BUCKET_BITS)
        )
    )
    run_starts = np.flatnonzero(run_start_mask(keys))
    counts = np.diff(run_starts, append=len(keys))
    doc_indices = (keys[run_starts] >> _BUCKET_BITS).astype(np.intp)
    values = np.sqrt(counts / np.bincount(doc_indices, counts)[doc_indices]).astype(
        np.float32
    )
    features = (keys[run_starts] % (1 << _BUCKET_BITS)).astype(np.int32)
    return Examples(
        np.searchsorted(doc_indices, np.arange(len(texts) + 1)), features, values
    )


def _select_rows(vectors: Examples, row_mask: np.ndarray) -> Examples:
    sizes = np.diff(vectors.bounds)
    feature_mask = np.repeat(row_mask, sizes)
    return Examples(
        lengths_to_offsets(sizes[row_mask]),
        vectors.features[feature_mask],
        vectors.values[feature_mask],
    )


def _compute_margins(vectors: Examples, weights: np.ndarray) -> np.ndarray:
    margins = np.zeros(len(vectors.bounds) - 1)
    nonempty = np.diff(vectors.bounds) > 0
    margins[nonempty] = np.add.reduceat(
        weights.take(vectors.features) * vectors.values, vectors.bounds[:-1][nonempty]
    )
    return margins


def _vote_one_vs_one(
    vectors: Examples, pairwise_weights: dict, n_classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the language with the most votes and its lowest pairwise probability, which also breaks ties."""
    votes = np.zeros((n_classes, len(vectors.bounds) - 1))
    min_probs = np.ones((n_classes, len(vectors.bounds) - 1))
    for (a, b), weights in pairwise_weights.items():
        prob_a = sigmoid(_MARGIN_SCALE * _compute_margins(vectors, weights))
        for language, prob in ((a, prob_a), (b, 1 - prob_a)):
            votes[language] += prob > 0.5
            min_probs[language] = np.minimum(min_probs[language], prob)
    predictions = (2 * votes + min_probs).argmax(axis=0)
    return predictions, min_probs[predictions, np.arange(len(predictions))]


def _split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    words, doc_indices = split_words(texts)
    is_start = run_start_mask(doc_indices) | np.isin(
        np.arange(len(words)) % sum(_CHUNK_WORD_COUNTS),
        lengths_to_offsets(_CHUNK_WORD_COUNTS),
    )
    return (
        join_words(words, np.append(np.flatnonzero(is_start), len(words))),
        doc_indices[is_start],
    )


def _fit_classifier(lessons: pa.Table) -> pa.Table:
    lessons = lessons.sort_by([("text_hash", "ascending"), ("label", "ascending")])
    chunks, doc_indices = _split_into_chunks(lessons["text"].combine_chunks())
    examples = Examples.concatenate(
        [_build_ngram_vectors(chunks[block]) for block in blocks(chunks)]
    )
    weights = fit_svm(
        examples,
        lessons["sign"].to_numpy()[doc_indices],
        1 << _BUCKET_BITS,
        epochs=_EPOCHS,
    )
    return pa.table(
        {
            "machine": lessons["machine"][:1],
            "weights": [weights.astype(np.float32).tobytes()],
        }
    )
