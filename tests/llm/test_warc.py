"""Round-trip tests for WARC archives, read both through the index and with a standard Zstandard decoder."""

import base64
import hashlib
import io
import re

import pytest
import zstandard
from pyspark.errors import AnalysisException

from fillcurve.errors import InputError
from fillcurve.llm import queries
from fillcurve.llm.seekable import SeekableReader, SeekableWriter
from fillcurve.llm.warc import list_captures, read_index, read_records, write_archive
from fillcurve.session import create_small_df
from tests.llm.support import collect_by_id, read_table_rows, with_conflicting_columns

# The payload that mimics a WARC record and the URL with an injected header are synthetic test cases.
PAGES = [
    (5, "http://example.org/é", "<p>same</p>"),
    (2, None, "<p>same</p>"),
    (None, "", "<p>same</p>"),
    (
        3,
        "http://example.org/\r\nWARC-Type: x",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n😀\0",
    ),
    (7, "http://example.org/empty", ""),
    (6, "http://example.org/null", None),
    (8, "http://example.org/long", "long " * 400_000),
    *[(100 + i, f"http://example.org/{i}", f"<p>{i}</p>" * 40) for i in range(80)],
]


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def round_trip_warc(spark, pages, folder, **options):
    pages_df = with_conflicting_columns(
        create_small_df(spark, pages, "page_id long, url string, html string")
    ).repartition(2)
    write_archive(pages_df, folder, **options)
    return read_records(read_index(spark, folder), folder)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("archive")


@pytest.fixture(scope="module")
def records(spark, folder):
    return round_trip_warc(
        spark, PAGES, folder.as_uri(), frame_bytes=3_000, bundle_bytes=2_000
    )


def test_payloads_and_urls_round_trip(records):
    rows_by_id = collect_by_id(records, "page_id")
    assert len(rows_by_id) == len(PAGES)
    for page_id, url, html in PAGES:
        assert rows_by_id[page_id]["url"] == (
            url and url.replace("\r\n", "%0D%0A").replace(" ", "%20")
        )
        assert rows_by_id[page_id]["payload"] == (
            b"" if page_id in (5, None) else (html or "").encode()
        )


def test_duplicate_payloads_become_revisits_of_lowest_page_id(records):
    refers_to = {5: 2, None: 2, 7: 6}
    record_types = ["response", "revisit"]
    assert {row.page_id: row[1:5] for row in list_captures(records).collect()} == {
        page_id: (
            len((html or "").encode()),
            digest(html),
            record_types[page_id in refers_to],
            refers_to.get(page_id),
        )
        for page_id, _, html in PAGES
    }


@pytest.mark.usefixtures("records")
def test_standard_decoder_reads_complete_records_from_each_bundle(folder):
    bundles = list(folder.glob("bundles/*.warc.zst"))
    record_types = []
    assert len(bundles) > 2
    for bundle in bundles:
        remaining = (
            zstandard.ZstdDecompressor()
            .stream_reader(bundle.read_bytes(), read_across_frames=True)
            .readall()
        )
        while remaining:
            header, _, remaining = remaining.partition(b"\r\n\r\n")
            record_types.append(re.match(rb"WARC/1.1\r\nWARC-Type: (\w+)", header)[1])
            remaining = remaining[
                int(re.search(rb"Content-Length: (\d+)", header)[1]) + 4 :
            ]
    assert list(map(record_types.count, (b"warcinfo", b"revisit", b"response"))) == [
        len(bundles),
        3,
        len(PAGES) - 3,
    ]


def test_reads_record_by_id(spark, folder, records):
    expected = records.filter("page_id = 140").first()
    index_df = read_index(spark, str(folder))
    assert read_records(
        index_df.filter(index_df.record_id == expected.record_id), str(folder)
    ).collect() == [expected]


def test_seekable_reader_reads_frames_independently():
    stream = io.BytesIO()
    writer = SeekableWriter(stream, level=3)
    assert [writer.write_frame(content) for content in (b"first", b"", b"third")] == [
        0,
        1,
        2,
    ]
    with pytest.raises(InputError, match="seek table"):
        SeekableReader(stream)
    writer.write_table()
    assert stream.getvalue().endswith(bytes.fromhex("03000000 00 b1ea928f"))
    stream.getbuffer()[:8] = bytes(8)
    reader = SeekableReader(stream)
    assert (len(reader), reader.frame(2), reader.frame(1)) == (3, b"third", b"")


def test_handles_small_payloads_duplicate_rows_and_empty_input(spark, tmp_path):
    pages = [
        (1, "a", "xy"),
        (2, "b", "xy"),
        (3, "c", "xyz"),
        (3, "c", "xyz"),
        (4, "d", "xyz"),
        (4, "d", "xyz"),
    ]
    captures_df = list_captures(
        round_trip_warc(spark, pages, f"{tmp_path}/some", min_revisit_bytes=3)
    ).orderBy("page_id")
    assert [row.refers_to for row in captures_df.collect()] == [
        None,
        None,
        None,
        None,
        3,
        3,
    ]
    assert list_captures(round_trip_warc(spark, [], f"{tmp_path}/none")).count() == 0
    with pytest.raises(AnalysisException, match="already exists"):
        round_trip_warc(spark, pages, f"{tmp_path}/some")


def test_archived_pages_match_source_sizes_and_digests(spark, small_dir):
    assert {
        row.page_id: row[1:3]
        for row in queries.archived_pages(spark, small_dir).collect()
    } == {
        page["page_id"]: (len(page["html"].encode()), digest(page["html"]))
        for page in read_table_rows(small_dir, "pages")
    }
