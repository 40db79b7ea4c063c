"""Read and write web pages as compressed WARC archives.

Tasks stream archives through `pyarrow.fs`, so the folder can be on any supported filesystem shared
by all executors. Each archive is written to a temporary file and renamed after its first page only
once it is complete, so a retried task rewrites the same files.
"""

from __future__ import annotations

import re
import string
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    sha2,
    struct,
    unhex,
    unix_seconds,
)

from starweave.llm.frames import (
    prefiltered_left_join,
    deduplicate_by_key,
    with_group_totals,
)
from starweave.llm.tasks import map_rows
from starweave.llm.warc_format import (
    REVISIT_PROFILE,
    format_headers,
    pack_record,
    sha1_base32,
    parse_headers,
    iter_records,
)
from starweave.sources.storage import full_uri, list_names, make_folder, materialize

SUFFIX = ".warc.gz"
NO_URL = "about:blank"

_RECORD_SCHEMA = """archive string, offset long, length long, record_type string, url string,
    timestamp string, page_id long, refers_to long, payload_bytes long, payload_digest string,
    payload binary"""


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: Column | None = None,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 256 << 20,
    compression_level: int = 3,
) -> DataFrame:
    """Write one record per page (`page_id`, `url`, `html`) to archives in an empty or new `folder`.

    The payload is the UTF-8 encoded HTML, or empty if the HTML is null. Identical payloads of at
    least `min_revisit_bytes` are deduplicated: the page with the smallest id gets a response record
    and the rest get revisit records that refer to it. `captured_at` is a timestamp column that
    defaults to the Unix epoch if omitted or null. Null URLs become `about:blank`, and invalid URL
    characters are percent-encoded. Rows with a null id are dropped; for duplicate ids, the row whose
    HTML sorts last is written. Large pages are never truncated or split across records.

    Returns one row per `archive` with its `n_records` and `n_bytes`.
    """
    spark = pages.sparkSession
    if list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    make_folder(spark, folder)
    epoch_seconds = lit(None) if captured_at is None else unix_seconds(captured_at)
    captures = pages.select(
        col("page_id").cast("long"),
        coalesce("url", lit(NO_URL)).alias("url"),
        coalesce(epoch_seconds, lit(0)).alias("seconds"),
        coalesce("html", lit("")).cast("binary").alias("payload"),
    )
    captures = deduplicate_by_key(captures, "page_id", "payload")
    crawl_id = uuid.uuid4().hex
    folder_uri = full_uri(spark, folder)

    def write_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        fs, root = FileSystem.from_uri(folder_uri)
        for first_row in rows:
            name = f"pages-{first_row[0]}{SUFFIX}"
            temp_path = f"{root}/_{uuid.uuid4().hex}.open"
            with fs.open_output_stream(temp_path, None, buffer_size=1 << 20) as stream:
                n_records = n_bytes = 0
                for row in chain([first_row], rows):
                    n_records += 1
                    n_bytes += stream.write(
                        pack_record(*_build_record(crawl_id, *row), compression_level)
                    )
                    if n_bytes >= archive_bytes:
                        break
            fs.move(temp_path, f"{root}/{name}")
            yield name, n_records, n_bytes

    records = prefiltered_left_join(
        captures, _find_revisits(captures, min_revisit_bytes), "page_id"
    )
    return materialize(
        map_rows(
            records, write_partition, "archive string, n_records long, n_bytes long"
        )
    )


def read_archives(
    spark: SparkSession, folder: str, with_payload: bool = True
) -> DataFrame:
    """Read the response and revisit records from all `.warc.gz` files in `folder`.

    Each row has the record's `archive`, `offset`, compressed `length`, `record_type`, `url`,
    14-digit `timestamp`, `payload`, `payload_bytes` and `payload_digest` (base32 SHA-1). Revisit
    records have a null payload but report the size and digest of the original. `page_id` and
    `refers_to` are null for archives written by other tools. A corrupt archive fails the job.
    """

    def read_partition(paths: Iterator[tuple]) -> Iterator[tuple]:
        for (path,) in paths:
            fs, fs_path = FileSystem.from_uri(path)
            with fs.open_input_stream(fs_path, None, buffer_size=1 << 20) as stream:
                for offset, length, fields, block in iter_records(stream):
                    if fields.get("warc-type") in ("response", "revisit"):
                        *metadata, payload = _parse_record(fields, block)
                        name = fs_path.rpartition("/")[2]
                        yield name, offset, length, *metadata, (
                            payload if with_payload else None
                        )

    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{SUFFIX}")
        .load(folder)
    )
    return map_rows(files.select("_metadata.file_path"), read_partition, _RECORD_SCHEMA)


def _find_revisits(captures: DataFrame, min_bytes: int) -> DataFrame:
    """Map each duplicate page to its `original`: the lowest-id capture with the same payload."""
    capture_ref = struct("page_id", "url", "seconds")
    digests = captures.filter(F.length("payload") >= min_bytes).select(
        "page_id",
        capture_ref.alias("identity"),
        unhex(sha2("payload", 256)).alias("digest"),
    )
    aggs = {"n_pages": count("*"), "original": F.min("identity")}
    duplicates = with_group_totals(
        materialize(digests), ["digest"], "page_id", "n_pages > 1", **aggs
    )
    return materialize(
        duplicates.filter("page_id != original.page_id").select("page_id", "original")
    )


def _build_record(
    crawl_id: str,
    page_id: int,
    url: str,
    epoch_seconds: int,
    payload: bytes,
    original: dict | None,
) -> tuple[dict, bytes]:
    """Build the WARC header fields and content block for a page."""
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": f"<urn:page:{crawl_id}:{page_id}>",
        "WARC-Date": _format_warc_date(epoch_seconds),
        "WARC-Target-URI": quote(url, string.punctuation),
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "Content-Type": "application/http;msgtype=response",
    }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    if not original:
        return fields, format_headers("HTTP/1.1 200 OK", http_headers) + payload
    fields |= {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": f"<urn:page:{crawl_id}:{original['page_id']}>",
        "WARC-Refers-To-Target-URI": quote(original["url"], string.punctuation),
        "WARC-Refers-To-Date": _format_warc_date(original["seconds"]),
    }
    return fields, format_headers("HTTP/1.1 200 OK", http_headers)


def _format_warc_date(epoch_seconds: int) -> str:
    return datetime.fromtimestamp(epoch_seconds, UTC).isoformat().replace("+00:00", "Z")


def _parse_record(fields: dict[str, str], block: bytes) -> tuple:
    """Parse a record into the `_RECORD_SCHEMA` columns from `record_type` onward."""
    http_headers, payload = parse_headers(block)
    if fields["warc-type"] == "response":
        size, digest = len(payload), sha1_base32(payload)
    else:
        content_length = http_headers.get("content-length", "")
        size = int(content_length) if content_length.isdecimal() else None
        payload = None
        digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    return (
        fields["warc-type"],
        fields.get("warc-target-uri", NO_URL),
        re.sub(r"\D", "", fields.get("warc-date", ""))[:14],
        _parse_page_id(fields.get("warc-record-id", "")),
        _parse_page_id(fields.get("warc-refers-to", "")),
        size,
        digest,
        payload,
    )


def _parse_page_id(record_id: str) -> int | None:
    match = re.fullmatch(r"<urn:page:\w+:(-?\d+)>", record_id)
    return int(match[1]) if match else None
