"""Corpus pipeline from raw documents to token ids: filter, deduplicate, decontaminate, tokenize.

Every stage takes a session, the previous stage's output, and the data directory. All but the last
preserve the input columns. As in the `starweave.llm` operators, rows with a null id are dropped,
rows are deduplicated by id, and null text is treated as empty.
No stage truncates long texts, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, regexp_count, size

from starweave.llm import sentence_pieces
from starweave.llm.decontamination import ContainmentSearch
from starweave.llm.frames import deduplicate_by_key, prefiltered_anti_join
from starweave.llm.jobs import score_quality
from starweave.llm.line_dedup import TemplateTree
from starweave.llm.near_dedup import ChosenPathJoin
from starweave.llm.tables import read_corpus_table, read_piece_model
from starweave.sources.releases import Release, compute_fingerprint, run_stage
from starweave.sources.storage import make_unique_path, materialize

_INPUT_TABLE_NAMES = ("documents", "labels", "benchmark")


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents rejected by the compression classifier trained on `labels`."""
    scored_df = score_quality(docs, read_corpus_table(spark, data_dir, "labels"))
    return _drop_documents(docs, scored_df.filter("predicted = 0"))


def drop_recurring_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop boilerplate lines and boilerplate-only documents, and recompute `n_chars` if present.

    Lines repeated only among duplicates of one document are kept. Removing them would reduce the
    duplicates to their differences, so the next stage could no longer detect them.
    """
    cleaned = TemplateTree(spare_copies=True).clean(docs)
    is_unchanged = size(cleaned.columns[-1]) == 0
    df = cleaned.filter(is_unchanged | col("text").rlike(r"\S")).drop(
        cleaned.columns[-1]
    )
    if "n_chars" in docs.columns:
        df = df.withColumn(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    return df


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates."""
    return _drop_documents(docs, ChosenPathJoin().components(docs).filter("NOT kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a `benchmark` item.

    Items shorter than one shingle, such as the answer "Yes", do not indicate leakage.
    """
    search = ContainmentSearch()
    items = read_corpus_table(spark, data_dir, "benchmark")
    items = items.filter(
        regexp_count("text", lit(r"[^\s\p{Punct}]+")) >= search.shingle_words
    )
    return _drop_documents(docs, search.matches(docs, items))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids, and check that they decode to its text."""
    return sentence_pieces.encode(docs, read_piece_model())


STAGES = [
    ("quality_filter", drop_low_quality),
    ("line_dedup", drop_recurring_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents`, writing each stage's output as Parquet under `out_dir`.

    A rerun with the same `out_dir` and input tables resumes after the last completed stage.
    If an input table has changed, every stage writes a new release.
    """
    docs, *other_dfs = (
        read_corpus_table(spark, data_dir, name) for name in _INPUT_TABLE_NAMES
    )
    base_dir = out_dir or make_unique_path(spark, "corpus")
    fingerprint = compute_fingerprint(docs, *other_dfs) if out_dir else base_dir

    def write_stage_output(release: Release) -> None:
        release.save("documents", stage(spark, docs, data_dir))

    for name, stage in STAGES:
        release = run_stage(
            spark, f"{base_dir}/{name}", fingerprint, write_stage_output
        )
        docs, fingerprint = release.load("documents"), release.folder
    return docs


def _drop_documents(docs: DataFrame, drop_df: DataFrame) -> DataFrame:
    return prefiltered_anti_join(
        deduplicate_by_key(docs), materialize(drop_df.select("doc_id"))
    )
