import base64
import gzip
import hashlib
import io
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql.functions import col, lit, nullif, timestamp_seconds

from starweave.llm import warc
from starweave.llm.capture_index import SORT_COLUMNS, build_capture_index, url_key
from starweave.llm.loser_tree import merge_runs
from starweave.llm.warc import read_archives, write_archives
from starweave.llm.warc_format import pack_record, iter_records
from starweave.sources.tables import create_literal_table
from tests.llm.corpus import collect_by_id, prose, with_clashing_columns


def make_pages_df(spark, rows):
    return with_clashing_columns(
        create_literal_table(spark, rows, "page_id long, url string, html string")
    )


@pytest.mark.parametrize("min_revisit_bytes", [0, 5])
def test_write_read_round_trip(spark, tmp_path, min_revisit_bytes):
    bodies = [
        "<p>é</p>",
        None,
        "",
        "<p>é</p>",
        "\r\n\r\nWARC/1.1\r\n\0",
        prose(0, 100_000),
    ]
    bodies += ["hot"] * 50
    rows = [
        (page_id, f"http://example.org/{page_id}", html)
        for page_id, html in enumerate(bodies)
    ]
    rows[1:3] = [(1, None, None), (2, "http://example.org/ä b\r\nWARC-Type: x", "")]
    bad_id_rows = [
        rows[0],
        (4, "http://example.org/lost", ""),
        (None, "http://example.org/none", "x"),
    ]
    out_dir = f"{tmp_path}/with space"
    files_df = write_archives(
        make_pages_df(spark, rows + bad_id_rows), out_dir, None, min_revisit_bytes, 2000
    )
    assert files_df.count() > 3 and sum(
        file.n_records for file in files_df.collect()
    ) == len(rows)

    records = collect_by_id(read_archives(spark, out_dir).select("page_id", "*"))
    payloads = [(html or "").encode() for html in bodies]
    assert sorted(records) == list(range(len(rows)))
    for page_id, payload in enumerate(payloads):
        record = records[page_id]
        first_id = payloads.index(payload)
        is_revisit = first_id < page_id and len(payload) >= min_revisit_bytes
        expected = (
            ("revisit", first_id, None) if is_revisit else ("response", None, payload)
        )
        assert (record.record_type, record.refers_to, record.payload) == expected
        assert record.payload_bytes == len(payload)
        assert base64.b32decode(record.payload_digest) == hashlib.sha1(payload).digest()
        archive_data = (tmp_path / "with space" / record.archive).read_bytes()
        member = gzip.decompress(archive_data[record.offset :][: record.length])
        assert member.startswith(f"WARC/1.1\r\nWARC-Type: {expected[0]}\r\n".encode())
        assert member.endswith((expected[2] or b"") + b"\r\n\r\n")
    assert records[1].url == "about:blank" and records[1].timestamp == "19700101000000"
    assert records[2].url == "http://example.org/%C3%A4%20b%0D%0AWARC-Type:%20x"
    with pytest.raises(FileExistsError):
        write_archives(make_pages_df(spark, rows), out_dir)


def test_task_retry_does_not_duplicate_records(spark, tmp_path, monkeypatch):
    def flaky_pack_record(fields, block, level):
        is_first_attempt = TaskContext.get().attemptNumber() == 0
        assert not (
            is_first_attempt and fields["WARC-Target-URI"].endswith("/25")
        ), "made-up failure"
        return pack_record(fields, block, level)

    monkeypatch.setattr(warc, "pack_record", flaky_pack_record)
    rows = [
        (page_id, f"http://example.org/{page_id}", prose(page_id, 50))
        for page_id in range(90)
    ]
    write_archives(make_pages_df(spark, rows), str(tmp_path), archive_bytes=2000)
    records = read_archives(spark, str(tmp_path)).collect()
    assert sorted(record.page_id for record in records) == [*range(90)]


@pytest.mark.parametrize(
    "damage",
    [lambda raw: raw[:-3], lambda raw: raw[:30] + b"?" + raw[31:], gzip.compress],
)
def test_rejects_corrupt_archive(damage):
    record = pack_record({"WARC-Type": "response"}, b"HTTP/1.1 200 OK\r\n\r\nbody", 6)
    assert [parsed[:2] for parsed in iter_records(io.BytesIO(2 * record))] == [
        (0, len(record)),
        (len(record), len(record)),
    ]
    with pytest.raises(ValueError, match=f"at byte {len(record)}"):
        list(iter_records(io.BytesIO(record + damage(record))))


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 20)).map(sorted), max_size=12))
def test_loser_tree_merges_any_number_of_runs(runs):
    assert list(merge_runs(runs)) == sorted(item for run in runs for item in run)


def test_url_key_canonicalizes_urls(spark):
    expected_keys = {
        "HTTPS://me@WWW.Example.org:443/A?y=2&x=1#top": "org,example)/a?x=1&y=2",
        "http://example.org": "org,example)/",
        "http://sub.example.org:8080?": "org,example,sub:8080)/",
        "About:Blank": "about:blank",
        "": "",
    }
    urls_df = create_literal_table(
        spark, [(url,) for url in expected_keys], "url string"
    )
    assert dict(urls_df.select("url", url_key(col("url"))).collect()) == expected_keys


@pytest.mark.parametrize(("run_captures", "fan_in"), [(50_000, 64), (7, 3)])
def test_capture_index_is_globally_sorted_even_if_runs_spill(
    spark, tmp_path, run_captures, fan_in
):
    hosts = ["www.hot.example", "hot.example", "a.example", "b.test"]
    urls = (f"http://{hosts[i % 4]}/{i % 11 * (i % 4 > 1)}" for i in range(300))
    rows = [(page_id, url, prose(page_id % 50, 5)) for page_id, url in enumerate(urls)]
    captured_at = timestamp_seconds(nullif(col("page_id") * 37 % 41, lit(0)) * 10**7)
    write_archives(
        make_pages_df(spark, rows), str(tmp_path), captured_at, archive_bytes=10_000
    )
    index_df = build_capture_index(
        read_archives(spark, str(tmp_path)), run_captures, fan_in
    )
    sorted_rows = sorted(
        index_df.collect(), key=lambda row: [row[name] for name in SORT_COLUMNS]
    )
    assert [row.ordinal for row in sorted_rows] == [*range(300)]
    assert sorted(row.page_id for row in sorted_rows) == [*range(300)]
    totals = Counter(row.url_key for row in sorted_rows)
    running_counts = Counter()
    for row in sorted_rows:
        running_counts[row.url_key] += 1
        assert (row.capture_no, row.n_captures) == (
            running_counts[row.url_key],
            totals[row.url_key],
        )
    assert totals["example,hot)/0"] == 150
