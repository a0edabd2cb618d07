"""Column expressions shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    split,
    xxhash64,
)

MAX_ID = 2**63 - 1

# Keys use the type they have after a Parquet round trip, since casting a join key would add a shuffle.
KEY_TYPE = "struct<id: bigint, text_hash: bigint>"


def sanitize_text(column: str = "text") -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def split_on_whitespace(text: Column) -> Column:
    """Split the text on ASCII whitespace, dropping empty strings."""
    return array_remove(split(text, r"[\x20\x09-\x0D]"), "")


def document_key() -> Column:
    """Build the key used to identify and sort documents: the id (nulls last), then a hash of the text.

    Duplicate rows share a key. Rows with the same id but different text are distinct documents.
    """
    return F.struct(
        coalesce(col("doc_id").cast("bigint"), lit(MAX_ID)).alias("id"),
        xxhash64(sanitize_text()).alias("text_hash"),
    ).cast(KEY_TYPE)


def is_holdout() -> Column:
    """Return whether a document is in the deterministic one-third holdout split. Null ids are never held out."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1, lit(False)
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def pack_columns(columns: list[str]) -> Column:
    """Pack pass-through columns into a struct so their names cannot collide with a step's own columns."""
    return F.struct(*("`" + name.replace("`", "``") + "`" for name in columns))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, overwriting existing columns of the same name."""
    struct_col = unique_column_name(df, "_fields")
    with_struct_df = df.withColumn(struct_col, struct)
    return with_struct_df.withColumns(
        {
            name: col(struct_col)[name]
            for name in with_struct_df.schema[struct_col].dataType.names
        }
    ).drop(struct_col)
