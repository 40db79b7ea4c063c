"""Jobs that load external rating files and exchange datasets and predictions with external trainers.

Export jobs return file contents as rows (`file_name`, `line_no`, `line`) and publish to `files`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, lit

from starweave.domain import LEARNING_SPLITS, PROBE, QUAL, ROW_ORDERS, TRAIN, VAL
from starweave.functions.ratings import in_splits, is_rated
from starweave.functions.timeline import closed_bin
from starweave.operators.ordering import with_row_numbers
from starweave.operators.splits import rated_rows, filter_splits
from starweave.plans.inputs import read_ratings
from starweave.sources import rating_csv, triples
from starweave.sources.matrix_market import split_trainer_output, to_matrix_market_lines
from starweave.sources.releases import publish
from starweave.sources.storage import materialize
from starweave.sources.tables import read_table
from starweave.sources.text_files import read_folder_lines, read_lines, write_line_files


def load_rating_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load CSV columns by header with strict integer parsing; write invalid rows to `quarantine`."""
    return _load_csv(read_table(spark, data_dir, "csv_lines"), out_dir)


def load_csv_folder(
    spark: SparkSession, folder: str, out_dir: str | None = None
) -> DataFrame:
    """Load the CSV files in `folder` using the same rules as `load_rating_csv`."""
    return _load_csv(read_folder_lines(spark, folder), out_dir)


def audit_rating_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each CSV file passes strict validation and, if not, where and why it fails."""
    return rating_csv.audit_files(
        rating_csv.validate_lines(read_table(spark, data_dir, "csv_lines"))
    )


def load_triple_folders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the train and test matrices declared in each folder's meta file.

    Invalid lines are written to `quarantine`, and mismatches with the meta files to `problems`.
    """
    return _load_triples(read_table(spark, data_dir, "triple_lines"), out_dir)


def load_stored_triples(
    spark: SparkSession, root: str, out_dir: str | None = None
) -> DataFrame:
    """Load the folders under `root` using the same rules as `load_triple_folders`."""
    return _load_triples(triples.read_triple_lines(spark, root), out_dir)


def export_triple_folder(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the factorization trainer's data folder: training triples, probe triples and meta."""
    data_files = ["train.txt", "probe.txt"]
    lines = triples.build_triple_folder_lines(
        read_ratings(spark, data_dir), *data_files
    )
    return _export(lines, data_files, out_dir)


def export_matrix_market(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the training set, and qual followed by probe, in Matrix Market format."""
    split_filters = {
        "train": in_splits(LEARNING_SPLITS) & is_rated(),
        "qual": in_splits([QUAL]),
        "probe": in_splits([PROBE]),
    }
    files = {"train": ["train"], "qual_probe": ["qual", "probe"]}
    lines = to_matrix_market_lines(read_ratings(spark, data_dir), split_filters, files)
    return _export(lines, list(files), out_dir)


def export_matrix_market_time(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export six datasets in Matrix Market format with the time bin as a third dimension."""
    split_filters = {
        "train": in_splits([TRAIN]) & is_rated(),
        "qual": in_splits([QUAL]),
        "val": in_splits([VAL]),
        "probe": in_splits([PROBE]),
    }
    files = {name: [name] for name in split_filters}
    files |= {"qual_val": ["qual", "val"], "qual_probe": ["qual", "probe"]}
    binned_df = read_ratings(spark, data_dir).withColumn("time_bin", closed_bin())
    return _export(
        to_matrix_market_lines(binned_df, split_filters, files, ["time_bin"]),
        list(files),
        out_dir,
    )


def export_colon_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the training set as `user::movie::rating::day` lines in movie-user order."""
    training = rated_rows(read_ratings(spark, data_dir)).filter("day_no IS NOT NULL")
    export_df = training.withColumn("file_name", lit("train.dat"))
    numbered_df = with_row_numbers(
        export_df, ["file_name"], ROW_ORDERS["mu"], "line_no", n_rows=export_df.count()
    )
    lines = numbered_df.select(
        "file_name",
        "line_no",
        concat_ws("::", "user_id", "movie_id", "rating", "day_no").alias("line"),
    )
    return _export(lines, ["train.dat"], out_dir).drop("file_name")


def import_engine_predictions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    text_path: str | None = None,
) -> DataFrame:
    """Split an external trainer's Matrix Market output into `qual.pred` and `probe.pred`.

    The trainer output is read from `text_path` if provided.
    """
    trainer_output = (
        read_lines(spark, text_path)
        if text_path
        else read_table(spark, data_dir, "mm_lines")
    )
    predictions = split_trainer_output(
        trainer_output, filter_splits(read_ratings(spark, data_dir), [QUAL]).count()
    )
    lines = predictions.selectExpr(
        "concat(dataset, '.pred') AS file_name",
        "seq_no",
        "coalesce(written, 'nan') AS line",
    )
    with publish(spark, out_dir) as release:
        write_line_files(
            lines,
            release.path("files"),
            ["seq_no"],
            expected=["qual.pred", "probe.pred"],
        )
    return predictions.drop("written")


def _load_csv(lines: DataFrame, out_dir: str | None) -> DataFrame:
    validated_df = materialize(rating_csv.validate_lines(lines))
    with publish(lines.sparkSession, out_dir) as release:
        release.report(
            rejected_lines=release.save(
                "quarantine", rating_csv.get_rejected_rows(validated_df)
            ).count()
        )
    return rating_csv.get_valid_rows(validated_df)


def _load_triples(lines: DataFrame, out_dir: str | None) -> DataFrame:
    datasets = materialize(triples.parse_declared_datasets(lines))
    parsed_df = materialize(triples.parse_triples(lines, datasets))
    rejected_df = parsed_df.filter("reason IS NOT NULL").drop(*triples.TRIPLE, "weight")
    with publish(lines.sparkSession, out_dir) as release:
        release.report(
            problems=release.save(
                "problems", triples.find_folder_problems(lines, datasets)
            ).count(),
            rejected_lines=release.save("quarantine", rejected_df).count(),
        )
    return parsed_df.filter("reason IS NULL").drop("file_name", "reason", "line")


def _export(lines: DataFrame, file_names: list[str], out_dir: str | None) -> DataFrame:
    with publish(lines.sparkSession, out_dir) as release:
        write_line_files(
            lines,
            release.path("files"),
            ["line_no"],
            in_order=True,
            expected=file_names,
        )
    return lines
