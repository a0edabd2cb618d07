"""Change detection and history over dimension snapshots, each identified by ``tag`` and ``taken_at``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, max_by, year

from starclean.operators.joins import lookup_join
from starclean.operators.sequences import with_consecutive_ids
from starclean.operators.staging import materialize

SNAPSHOT_KEY = ["taken_at", "tag"]


def get_latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the latest snapshot for each tag, deduplicating rows that were loaded more than once."""
    latest_keys = snapshots.groupBy("tag").agg(F.max("taken_at").alias("taken_at"))
    return (
        lookup_join(snapshots, latest_keys, SNAPSHOT_KEY, "left_semi")
        .select(*snapshots.columns)
        .distinct()
    )


def find_changed_rows(
    before: DataFrame,
    after: DataFrame,
    compared: Sequence[str],
    shown: Sequence[str] = (),
) -> DataFrame:
    """Return ids present in both versions whose ``compared`` columns differ, with before and after values.

    The comparison is null-safe. The ``shown`` columns are taken from ``before``.
    """
    struct_sql = f"struct({', '.join(compared)})"
    before_values = before.selectExpr("id", *shown, f"{struct_sql} AS before")
    joined = before_values.join(after.selectExpr("id", f"{struct_sql} AS after"), "id")
    diff_exprs = (
        f"{side}.{column} AS {column}_{side}"
        for column in compared
        for side in ("before", "after")
    )
    return joined.filter("before != after").selectExpr("id", *shown, *diff_exprs)


def get_last_known_values(snapshots: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the latest non-null value of each column for each ``id``."""
    latest_template = (
        "max_by({0}, struct(taken_at, tag)) FILTER (WHERE {0} IS NOT NULL) AS {0}"
    )
    return snapshots.groupBy("id").agg(
        *(expr(latest_template.format(column)) for column in columns)
    )


def build_attribute_history(
    snapshots: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Build SCD Type 2 history: one version per run of consecutive snapshots where an id is present and unchanged.

    ``valid_to`` is the time of the first snapshot after the run, or null for a current version. Rows
    are deduplicated first, so each id's window partition has at most one row per snapshot.
    """
    snapshot_keys = materialize(snapshots.select(*SNAPSHOT_KEY).distinct())
    numbered = materialize(
        with_consecutive_ids(snapshot_keys, year("taken_at"), SNAPSHOT_KEY, "position")
    )
    next_snapshots = numbered.selectExpr(
        "position - 1 AS position", "taken_at AS next_taken_at"
    )
    with_position = lookup_join(
        snapshots,
        numbered.join(next_snapshots, "position", "left"),
        SNAPSHOT_KEY,
        "inner",
    )
    state_sql = f"struct({', '.join(attributes)}) AS state"
    deduplicated = with_position.selectExpr(
        "id", "position", "taken_at", "next_taken_at", state_sql
    ).distinct()

    window_sql = "OVER (PARTITION BY id ORDER BY position)"
    is_same_version = (
        f"lag(position) {window_sql} = position - 1 AND lag(state) {window_sql} = state"
    )
    versions = (
        deduplicated.selectExpr("*", f"if({is_same_version}, 0, 1) AS starts")
        .selectExpr("*", f"int(sum(starts) {window_sql}) AS version")
        .groupBy("id", "version", "state")
        .agg(
            F.min("taken_at").alias("valid_from"),
            max_by("next_taken_at", "position").alias("valid_to"),
        )
    )
    return versions.select("id", "version", "state.*", "valid_from", "valid_to")
