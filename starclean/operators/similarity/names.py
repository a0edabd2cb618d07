"""Helpers for the distinct names of a table, which are the input to all similarity joins.

A join returns pairs with the columns in ``PAIR_COLUMNS``. In a self-join, side ``a`` has the smaller name.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from starclean.operators.staging import Staged, stage

NAME_COLUMNS = ("first_id", "name")
PAIR_COLUMNS = ("a_first_id", "a_name", "b_first_id", "b_name")

# Size expansion bound: each byte of a name yields at most two n-gram or token rows of at most 64 bytes each.
PIECES_FACTOR = 128

# Tokenising a name costs far more than reading it, so keep partitions small.
_NAMES_PER_TASK = 400


def distinct_names(df: DataFrame, name_col: Column, order: str = "id") -> Staged:
    """Deduplicate to one row per name so that identical names are never compared with each other.

    The result has ``name``, ``first_id`` (the smallest ``order`` value for that name) and
    ``row_count``. ``order`` must be unique. The ``total_rows`` metric is the sum of the counts.
    """
    names = df.groupBy(name_col.alias("name")).agg(
        expr(f"bigint(min({order})) AS first_id"), expr("count(*) AS row_count")
    )
    return stage(names, total_rows=expr("coalesce(sum(row_count), 0)"))


def spread(names: Staged) -> DataFrame:
    """Partition by name so that downstream per-name operations need no further shuffle."""
    return names.spread("name", _NAMES_PER_TASK)


def normalize_pair_order(pairs: DataFrame, *columns: str) -> DataFrame:
    """Put the smaller name of each pair on side ``a``, and keep the symmetric ``columns``."""
    return pairs.selectExpr(
        "if(a_name < b_name, a_first_id, b_first_id) AS a_first_id",
        "least(a_name, b_name) AS a_name",
        "if(a_name < b_name, b_first_id, a_first_id) AS b_first_id",
        "greatest(a_name, b_name) AS b_name",
        *columns,
    )


def format_report_pairs(pairs: DataFrame) -> DataFrame:
    """Format pairs for reports by renaming the name columns to ``name_a`` and ``name_b`` and dropping the ids."""
    return pairs.selectExpr(
        "a_name AS name_a", "b_name AS name_b", f"* EXCEPT ({', '.join(PAIR_COLUMNS)})"
    )
