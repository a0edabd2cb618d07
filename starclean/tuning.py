"""Size thresholds for choosing execution strategies. They do not affect results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class ConfigurableLimit:
    """An integer limit that can be overridden in the Spark session config."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum measured size of a table to broadcast.
BROADCAST_BYTES = ConfigurableLimit("spark.starclean.broadcastBytes", 64 * 1024 * 1024)

# A join key with at most this many rows is never salted, regardless of its share of the table.
HOT_KEY_ROWS = ConfigurableLimit("spark.starclean.hotKeyRows", 5_000)

# Minimum tile size for a similarity join, in names per side. Larger joins use larger tiles.
TILE_ROWS = ConfigurableLimit("spark.starclean.tileRows", 2_000)

# Names are clustered in multiple passes when both the name count and the average matches per name exceed these limits.
# Connected components then skips the pairs within any cluster that has more than PARTNERS_PER_NAME non-leader members.
UNCHECKED_NAMES = ConfigurableLimit("spark.starclean.uncheckedNames", 5_000)
PARTNERS_PER_NAME = ConfigurableLimit("spark.starclean.partnersPerName", 100)

# Maximum number of values per group to sort in a single task. Larger groups are ranked across tasks.
GROUP_VALUES = ConfigurableLimit("spark.starclean.groupValues", 500_000)

# Number of consecutive time ids that share files when written together, for new fact tables.
TIMES_PER_FOLDER = ConfigurableLimit("spark.starclean.timesPerFolder", 64)

# Number of consecutive days per partition, for new feed quote tables.
DAYS_PER_PARTITION = ConfigurableLimit("spark.starclean.daysPerPartition", 7)
