"""Size limits that can be tuned per cluster through the Spark configuration."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import SparkSession


class Setting(NamedTuple):
    """An integer-valued Spark config key and its default."""

    name: str
    default: int

    def get(self, spark: SparkSession) -> int:
        """Return the value configured in the session, or the default."""
        return int(spark.conf.get(self.name, str(self.default)))


# Broadcast threshold, compared against a table's measured size.
BROADCAST_BYTES = Setting("spark.starweave.broadcastBytes", 64 << 20)

# Pre-aggregate partial sums if that saves the driver from collecting over this many bytes per pass.
COLLECTED_BYTES = Setting("spark.starweave.collectedBytes", 4 << 20)

# Rows per salt bucket (one task each) for a skewed key when the table is too large to broadcast.
ROWS_PER_SALT = Setting("spark.starweave.rowsPerSalt", 100_000)

# Maximum rows per training block; models with many factors use smaller blocks.
MAX_BLOCK_ROWS = Setting("spark.starweave.maxBlockRows", 1_000_000)

# Each block gets its own partition, up to this many blocks.
MAX_BLOCK_PARTITIONS = Setting("spark.starweave.maxBlockPartitions", 20_000)

# Number of training blocks; a multiple of this is used if the blocks would be too large.
TRAINING_TASKS = Setting("spark.starweave.trainingTasks", 8)

# A sort with a known row count gets at least one task per this many rows.
MAX_SORT_ROWS = Setting("spark.starweave.maxSortRows", 500_000)
