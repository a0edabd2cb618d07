"""Table checksums for change detection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count

from starclean.operators.staging import union_all


def checksum(row_hash: Column) -> Column:
    """Aggregate row hashes into an order-independent checksum."""
    return concat_ws("/", count("*"), F.sum(row_hash.cast("decimal(28, 0)")))


def compute_digest(*tables: DataFrame) -> str:
    """Return a digest that changes whenever a row in any of the tables changes."""
    hash_dfs = (
        table.selectExpr(f"xxhash64({table_idx}, to_json(struct(*))) AS hash")
        for table_idx, table in enumerate(tables)
    )
    return union_all(hash_dfs).agg(checksum(col("hash"))).first()[0]
