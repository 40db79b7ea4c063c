"""Versioned job output, published as numbered releases.

Each run writes to a new `<out_dir>/release-NNNNNN` directory and commits by adding a manifest.
A job's current output is its latest committed release, so a rerun replaces the previous output
atomically, an interrupted run leaves it intact, and a job can read the output it is replacing.
Cleanup of superseded releases is left to the storage retention policy. A hint file in `out_dir`
points to the latest release to avoid a directory listing.
"""

from __future__ import annotations

import json
import logging
import re
import reprlib
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, xxhash64

from starweave.sources import storage

log = logging.getLogger(__name__)

MANIFEST = "_MANIFEST.json"
_LATEST_HINT_FILE = "_NEWEST"
_RELEASE_NAME = re.compile(r"release-([0-9]+)")


@dataclass
class Release:
    """The output directory and reported metrics of a single run."""

    spark: SparkSession
    folder: str
    figures: dict[str, Any] = field(default_factory=dict)

    def path(self, name: str) -> str:
        """Return the path of the output `name` within this release."""
        return f"{self.folder}/{name}"

    def save(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a Parquet table and read it back to avoid recomputing it."""
        df.write.partitionBy(list(partition_by)).parquet(self.path(name))
        return (
            self.spark.read.schema(df.schema)
            .parquet(self.path(name))
            .select(df.columns)
        )

    def load(self, name: str) -> DataFrame:
        """Read a table written by `save`."""
        return self.spark.read.parquet(self.path(name))

    def report(self, **figures: Any) -> None:
        """Log metrics, such as error rates, and record them for the manifest."""
        self.figures.update(figures)
        for name, value in figures.items():
            log.info(
                "%s: %s",
                name,
                reprlib.repr(value) if isinstance(value, list) else value,
            )


@contextmanager
def publish(spark: SparkSession, out_dir: str | None) -> Iterator[Release]:
    """Create the next release in `out_dir`, and commit it if the block exits without an exception.

    Without `out_dir`, the release is written to a unique path in the cluster's shared storage.
    """
    root = out_dir or storage.make_unique_path(spark, "output")
    release_no = _max_release_number(spark, root) + 1
    while not storage.create_if_absent(
        spark, f"{_release_path(root, release_no)}/_CLAIMED"
    ):
        release_no += 1
    release = Release(spark, _release_path(root, release_no))
    yield release
    storage.write_text_atomic(
        spark, release.path(MANIFEST), json.dumps(release.figures, indent=1)
    )
    storage.write_hint(spark, f"{root}/{_LATEST_HINT_FILE}", release_no)
    log.info("published %s", release.folder)


def iter_releases(spark: SparkSession, out_dir: str) -> Iterator[Release]:
    """Yield the committed releases in `out_dir`, newest first."""
    for release_no in range(_max_release_number(spark, out_dir), 0, -1):
        release = Release(spark, _release_path(out_dir, release_no))
        if storage.exists(spark, release.path(MANIFEST)):
            release.figures = json.loads(
                storage.read_text(spark, release.path(MANIFEST))
            )
            yield release


def get_latest_release(spark: SparkSession, out_dir: str) -> Release:
    """Return the latest committed release in `out_dir`."""
    release = next(iter_releases(spark, out_dir), None)
    if release is None:
        raise FileNotFoundError(f"no complete release in {out_dir}")
    return release


def find_resumable_release(
    spark: SparkSession, out_dir: str, input_fingerprint: str
) -> Release | None:
    """Return the latest release if its inputs match `input_fingerprint`, otherwise None."""
    release = next(iter_releases(spark, out_dir), None)
    return (
        release
        if release and release.figures.get("inputs") == input_fingerprint
        else None
    )


def run_stage(
    spark: SparkSession,
    out_dir: str,
    input_fingerprint: str,
    build: Callable[[Release], object],
) -> Release:
    """Run one stage of a restartable job, reusing its latest release if the inputs are unchanged."""
    if existing_release := find_resumable_release(spark, out_dir, input_fingerprint):
        log.info("reusing %s", existing_release.folder)
        return existing_release
    with publish(spark, out_dir) as release:
        build(release)
        release.report(inputs=input_fingerprint)
    return release


def compute_fingerprint(*tables: DataFrame) -> str:
    """Return a fingerprint of each table's row count and checksum, independent of row order."""
    parts = []
    for table in tables:
        row_hash = xxhash64(*table.columns, *map(isnull, table.columns))
        row_count, checksum = table.agg(
            count("*"), F.sum(row_hash.cast("decimal(28, 0)"))
        ).first()
        parts.append(f"{row_count}:{checksum}")
    return "/".join(parts)


def _release_path(root: str, release_no: int) -> str:
    return f"{root}/release-{release_no:06d}"


def _max_release_number(spark: SparkSession, root: str) -> int:
    """Return the highest release number, committed or not, or 0 if there are no releases."""
    release_no = storage.read_hint(spark, f"{root}/{_LATEST_HINT_FILE}")
    if release_no is None or not storage.exists(spark, _release_path(root, release_no)):
        matches = map(_RELEASE_NAME.fullmatch, storage.list_names(spark, root))
        return max((int(match[1]) for match in matches if match), default=0)
    while storage.exists(spark, _release_path(root, release_no + 1)):
        release_no += 1
    return release_no
