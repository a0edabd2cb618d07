"""Synthetic edge-case inputs that every operator must handle."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS\n",
    "no\u00a0break\x1cand\u2028other\x85spaces \x00 here",
    "ÀÉ İ ß 🌟🌟 漢字 e\u0301 ٣ it's <b>#1</b> & 100%",
    "a " * 400,
    "x" * 30_000,
    " ".join(f"w{i % 40_000}" for i in range(50_000)),
]

# Names that collide with output and intermediate columns, including case variants.
CONFLICTING_COLUMN_NAMES = (
    "key _key _KEY_ _fields row words _words _spans _size _layout _rare_ids _salt _toxicity toxicity score label "
    "n_words KEPT log_ratio secrets fingerprint component_id lang_pred ids decoded host draw cohort size offset "
    "target taken start end removed anchor term query rank a.b"
).split()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def assert_extra_columns_preserved(
    result_df: DataFrame, *overwritten_columns: str
) -> None:
    """Assert that column names are unique and conflicting columns are unchanged, except for those overwritten."""
    assert len({name.lower() for name in result_df.columns}) == len(result_df.columns)
    preserved_columns = [
        f"`{name}`"
        for name in CONFLICTING_COLUMN_NAMES
        if name.lower() not in overwritten_columns
    ]
    assert set(result_df.select(*preserved_columns).first()) == {"extra"}
