import pytest


@pytest.fixture(autouse=True)
def several_partitions(configure):
    """Force multiple partitions for small test DataFrames to mimic large inputs."""
    configure(
        {
            "spark.sql.shuffle.partitions": 3,
            "spark.sql.leafNodeDefaultParallelism": 3,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
