"""Job entry points that run each corpus operator on a full table from a data directory."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from starweave.llm import sentence_pieces
from starweave.llm.capture_index import build_capture_index
from starweave.llm.conversation_repair import ConversationRepair
from starweave.llm.decontamination import ContainmentSearch
from starweave.llm.exact_dedup import find_exact_duplicates
from starweave.llm.licence_scan import fit_licence_model
from starweave.llm.line_dedup import TemplateTree
from starweave.llm.manifest import MerkleManifest
from starweave.llm.near_dedup import ChosenPathJoin
from starweave.llm.pii_candidates import PLAIN_KINDS
from starweave.llm.pii_scan import find_candidates, fit_pii_model
from starweave.llm.quality import fit_quality_model
from starweave.llm.secret_scan import RULES, scan_secrets
from starweave.llm.substring_dedup import remove_repeated_substrings
from starweave.llm.tables import read_corpus_table, read_piece_model
from starweave.llm.warc import read_archives, write_archives
from starweave.sources.storage import make_unique_path, materialize

# Minimum score (inclusive) for a document to pass the quality filter.
MIN_QUALITY = 0.3


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents into connected components, keeping the first of each."""
    return ChosenPathJoin().components(read_corpus_table(spark, data_dir, "documents"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical apart from whitespace, keeping the longest per group."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir, "documents"))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's plaintext secrets by kind and list the spans of all its secrets.

    `spans` is a comma-separated list of `kind:start:end`. `base_sha256` hashes that list, excluding
    the `n_encoded` secrets found only after decoding. `unfinished` lists decompression bombs.
    """
    scanned = scan_secrets(read_corpus_table(spark, data_dir, "documents"))
    plaintext_secrets = F.filter(
        "secrets", lambda secret: size(secret["encodings"]) == 0
    )
    return scanned.withColumn("plain", plaintext_secrets).select(
        "doc_id", *_span_summary("secrets", RULES, others="n_encoded"), "unfinished"
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's plain PII matches by kind and list the spans of all findings.

    `spans` is a comma-separated list of `kind:start:end`. `base_sha256` hashes that list, excluding
    the `n_added` spans found only by the classifier, which is trained on the same documents.
    """
    candidates = materialize(
        find_candidates(read_corpus_table(spark, data_dir, "documents"))
    )
    scanned = fit_pii_model(candidates).decide(candidates)
    plain_findings = F.filter("findings", lambda finding: finding["is_plain"])
    return scanned.withColumn("plain", plain_findings).select(
        "doc_id", *_span_summary("findings", PLAIN_KINDS, others="n_added")
    )


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a Merkle root over all documents and an inclusion proof for each one."""
    return MerkleManifest().build(read_corpus_table(spark, data_dir, "documents"))


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all conversation turns after the minimum-cost edits that make roles alternate."""
    return (
        ConversationRepair()
        .repair(read_corpus_table(spark, data_dir, "conversations"))
        .turns
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which benchmark items each document contains."""
    docs, items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return ContainmentSearch().flag(docs, items)


def tokenized_documents(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids, and check that they decode to its text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return sentence_pieces.encode(docs, read_piece_model(model_path))


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives in `out_dir`, read them back and index their captures."""
    archive_dir = out_dir or make_unique_path(spark, "archives")
    write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    index = build_capture_index(read_archives(spark, archive_dir, with_payload=False))
    first_cols = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    ]
    return index.select(
        *first_cols, *(name for name in index.columns if name not in first_cols)
    )


def licence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licence families declared in each document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return fit_licence_model(docs).scan(docs)


def repeated_substring_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is removed as repeats of 100+ bytes, and hash the rest."""
    deduplicated = remove_repeated_substrings(
        read_corpus_table(spark, data_dir, "documents")
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that match a recurring template, keeping each template's first occurrence."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    cleaned = TemplateTree(keep_first=True).clean(docs)
    return cleaned.withColumn("n_dropped", size("dropped_lines").cast("long"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. `held_out` marks the 20% of ids excluded from training."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return score_quality(docs, labels)


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return `doc_id`, `held_out`, `score`, the `predicted` label and the compression `margin`."""
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    scored = fit_quality_model(docs, labels.filter(~held_out)).score(docs)
    predicted = (col("score") >= MIN_QUALITY).cast("int")
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "margin",
    )


def _span_summary(spans_col: str, kinds: Iterable[str], others: str) -> list[Column]:
    """Build the summary columns of a span report.

    These are the per-kind counts and hash of the `plain` column, the serialized `spans_col`, and
    the number of spans not in `plain`, aliased as `others`.
    """

    def serialize_spans(name: str) -> Column:
        entries = transform(
            name, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    def count_plain_spans(kind: str) -> Column:
        return size(F.filter("plain", lambda span: span["kind"] == kind)).cast("long")

    return [
        *(count_plain_spans(kind).alias(f"n_{kind}") for kind in kinds),
        sha2(serialize_spans("plain"), 256).alias("base_sha256"),
        serialize_spans(spans_col).alias("spans"),
        (size(spans_col) - size("plain")).cast("long").alias(others),
    ]
