import pytest
from pyspark.sql.functions import expr, spark_partition_id

from starclean.operators.joins import lookup_join, signature_join
from starclean.operators.staging import stage
from starclean.tuning import BROADCAST_BYTES, HOT_KEY_ROWS, TILE_ROWS
from tests.compare import collect_sorted_rows


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where half the rows have join key 0 and some have a null key."""
    return spark.range(6_000).selectExpr(
        "id", "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 7 > 0 THEN id % 90 END AS key"
    )


@pytest.fixture
def table(spark):
    return spark.range(60).selectExpr("int(id) AS key", "string(id) AS label")


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_unsalted_join(skewed, table, configure, how):
    configure(BROADCAST_BYTES, 0)
    configure(HOT_KEY_ROWS, 100)
    assert collect_sorted_rows(
        lookup_join(skewed, table, "key", how)
    ) == collect_sorted_rows(skewed.join(table, "key", how))


def test_hot_key_is_distributed_across_partitions(skewed, table, configure):
    configure(BROADCAST_BYTES, 0)
    configure(HOT_KEY_ROWS, 100)
    configure("spark.sql.adaptive.enabled", "false")
    partition_counts_df = (
        lookup_join(skewed, table, "key").groupBy(spark_partition_id()).count()
    )
    assert max(row["count"] for row in partition_counts_df.collect()) < 6_000 / 4


def test_lookup_table_is_broadcast_only_within_threshold(
    skewed, table, configure, capsys
):
    size_bytes = stage(table).bytes
    for threshold, expected_join in (
        (size_bytes, "BroadcastHashJoin"),
        (size_bytes - 1, "SortMergeJoin"),
    ):
        configure(BROADCAST_BYTES, threshold)
        lookup_join(skewed, table, "key").explain()
        assert expected_join in capsys.readouterr().out


def test_staged_size_includes_long_nested_strings(spark):
    staged = stage(
        spark.range(10).selectExpr("struct(repeat('x', 1000) AS text) AS nested")
    )
    assert staged.rows == 10 and staged.bytes > 10_000


def test_tiled_join_emits_each_matching_pair_once(spark, configure):
    configure(TILE_ROWS, 7)
    df = spark.range(60).selectExpr(
        "id AS name", "if(id < 40, 0, id div 2) AS signature"
    )
    pairs_df = signature_join(df, df, expr("a_name < b_name"), names=60)
    expected = [
        (a, b)
        for a in range(60)
        for b in range(a + 1, 60)
        if b < 40 or a // 2 == b // 2
    ]
    assert (
        "tile_row" in pairs_df.columns
        and collect_sorted_rows(pairs_df, "a_name", "b_name") == expected
    )


def test_row_replication_factor_does_not_grow_with_join_size(spark, configure):
    def count_tile_columns(num_names):
        df = spark.range(num_names).selectExpr("id AS name", "id % 3 AS signature")
        pairs_df = signature_join(df, df, expr("a_name < b_name"), num_names)
        assert pairs_df.count() == num_names * (num_names // 3 - 1) // 2
        return pairs_df.select("tile_column").distinct().count()

    configure(TILE_ROWS, 5)
    assert count_tile_columns(1_500) == count_tile_columns(300) > 1


@pytest.mark.parametrize("tile", [7, 1_000])
def test_prefiltered_join_returns_same_pairs_regardless_of_tile_size(
    spark, configure, tile
):
    configure(TILE_ROWS, tile)
    df = spark.range(90).selectExpr(
        "id AS name", "id % 2 AS signature", "id % 5 AS block", "id % 3 AS sketch"
    )
    prefilter = expr("a_block <= b_block AND a_sketch != b_sketch")
    pairs_df = signature_join(df, df, expr("a_name < b_name"), 90, prefilter)
    expected = [
        (a, b)
        for a in range(90)
        for b in range(a + 2, 90, 2)
        if a % 5 <= b % 5 and a % 3 != b % 3
    ]
    assert collect_sorted_rows(pairs_df, "a_name", "b_name") == expected
