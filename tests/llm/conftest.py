import random

import pytest

from starclean.llm import bpe, presets

DOCUMENT_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
}


@pytest.fixture
def documents(frame):
    """Return a factory that builds a DataFrame from (doc_id, text, lang, source) tuples. Missing fields are null."""
    return lambda rows: frame(
        [(*row, None, None)[:4] for row in rows], **DOCUMENT_SCHEMA
    ).repartition(3)


@pytest.fixture(scope="session")
def ranks():
    return bpe.load_ranks(presets.RANKS_FILE)


@pytest.fixture
def prose():
    """Return a factory for synthetic text with a given word count and Zipf-like word frequencies."""
    rng = random.Random(1)
    syllables = ("ta", "ne", "ri", "so", "lum", "ke", "bé")
    vocabulary = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(900)
    ]
    weights = [1 / rank for rank in range(2, len(vocabulary) + 2)]
    return lambda n_words: " ".join(rng.choices(vocabulary, weights, k=n_words))
