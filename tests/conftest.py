"""Shared fixtures for the Spark session and test data."""

import os
from contextlib import ExitStack

import pytest

from starweave.session import build_session
from starweave.sources.tables import SCHEMAS
from tests import made_up
from tests.support import changed_settings, make_input_df, write_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    # Allow two attempts per task so that failures are retried, as on a cluster.
    session = build_session("local[*, 2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(changed_settings(spark, settings))


@pytest.fixture
def as_if_large(configure):
    """Force large-scale code paths on small inputs: salting, many blocks and no broadcast joins."""
    configure(
        {
            "spark.starweave.broadcastBytes": -1,
            "spark.starweave.rowsPerSalt": 20,
            "spark.starweave.maxBlockRows": 200,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": 5,
        }
    )


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd():
    return made_up.make_edge_case_tables()


@pytest.fixture(scope="session")
def odd_dir(spark, odd, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd")
    for table_name, rows in odd.items():
        write_table(data_dir, table_name, rows)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for table_name in SCHEMAS:
        write_table(data_dir, table_name, [])
    return str(data_dir)


@pytest.fixture(scope="session")
def odd_ratings(spark, odd):
    return make_input_df(spark, "ratings", odd["ratings"])


@pytest.fixture(scope="session")
def planted(spark, tmp_path_factory):
    """Return synthetic ratings with biases, latent factors and drift for the models to recover."""
    data_dir = tmp_path_factory.mktemp("planted")
    write_table(data_dir, "ratings", made_up.make_synthetic_ratings())
    return spark.read.parquet(f"{data_dir}/ratings.parquet")
