"""Schemas and readers for the corpus tables, and the jobs' default tokenizer model."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

DEFAULT_PIECE_MODEL = "piece_bpe_32k.model"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_piece_model(path: str | None = None) -> bytes:
    """Read the SentencePiece model at `path`, or the default in `TOKENIZER_DIR` if omitted."""
    if not (path or os.environ.get("TOKENIZER_DIR")):
        raise ValueError("give the path of a SentencePiece model, or set TOKENIZER_DIR")
    return Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_PIECE_MODEL)
    ).read_bytes()
