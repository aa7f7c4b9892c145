"""Test WARC round trips and reads from every possible split offset, using synthetic pages."""

import base64
import gzip
import io
import random
from pathlib import Path

import pytest

from beltline.llm import queries
from beltline.llm.queries_sql import ARCHIVED_PAGES_SQL
from beltline.llm.warc import list_archives, read_warc, write_warc
from beltline.llm.warc_format import (
    GZIP_MAGIC,
    CorruptArchiveError,
    RangeReader,
    build_gzip_member,
    sha1_base32,
)
from tests.llm.corpus import create_df, generate_text, with_conflicting_columns
from tests.support import assert_same_rows, collect_dicts

PAGES_DDL = "page_id long, url string, html string"


def build_archive(blocks: list[bytes], compression_level: int) -> bytes:
    return b"".join(
        build_gzip_member({"WARC-Type": "resource"}, block, compression_level)
        for block in blocks
    )


def read_blocks(
    archive: bytes, split_bytes: int, skip_damaged: bool = False
) -> list[bytes]:
    reader = RangeReader(io.BytesIO(archive), len(archive), skip_damaged)
    starts = range(0, len(archive), split_bytes)
    return [
        r.block
        for start in starts
        for r in reader.records(start, min(start + split_bytes, len(archive)))
    ]


@pytest.mark.parametrize("split", [1, 2, 3, 50, 1000, 10**6])
def test_each_record_is_read_once_despite_embedded_gzip_headers(split):
    # Stored without compression, these payloads embed gzip magic bytes and whole members in the file.
    gzip_payloads = [
        GZIP_MAGIC * 9,
        gzip.compress(b"no record"),
        build_archive([b"inner", b"too"], 6),
    ]
    blocks = [
        b"",
        *gzip_payloads,
        random.Random(0).randbytes(70_000),
        b"\r\n\r\nWARC/1.1",
        gzip_payloads[-1],
    ]
    assert read_blocks(build_archive(blocks, 0), split) == blocks


@pytest.mark.parametrize("split", [1, 40, 10**6])
def test_corrupt_records_raise_unless_skip_damaged_is_set(split):
    first, second, third = (
        build_archive([block], 6) for block in (b"one", b"two", b"three")
    )
    # Deliberately corrupted: a bad checksum in the middle, and a truncated member at the end.
    archive = first + second[:-8] + bytes(8) + third + first[:-3]
    assert read_blocks(archive, split, skip_damaged=True) == [b"one", b"three"]
    with pytest.raises(CorruptArchiveError):
        read_blocks(archive, split)


def test_pages_round_trip_with_revisits_resolved(spark, tmp_path):
    long_html = f"<p>{generate_text(100_000, 0)}</p>"
    folder = str(tmp_path / "a b%20c")
    rows = [
        (1, "http://a.example/", long_html),
        (7, "http://a.example/\r\nX: y", long_html),
    ]
    rows += [(None, "", long_html), (2, None, None), (3, "http://b.example/", "")]
    rows += [(4, "é", "same")] * 2
    pages_df = with_conflicting_columns(create_df(spark, rows, PAGES_DDL))
    archives_df = write_warc(pages_df, folder, min_revisit_bytes=1)
    records = collect_dicts(read_warc(archives_df, split_bytes=9999))
    assert_same_rows(
        [
            (r["page_id"], r["url"], r["record_type"], r["refers_to"], r["payload"])
            for r in records
        ],
        [
            (1, "http://a.example/", "revisit", 7, None),
            (7, "http://a.example/%0D%0AX: y", "response", None, long_html.encode()),
            (None, "about:blank", "revisit", 7, None),
            (2, "about:blank", "response", None, b""),
            (3, "http://b.example/", "response", None, b""),
            *[(4, "é", "response", None, b"same")] * 2,
        ],
    )
    by_id = {record["page_id"]: record for record in records}
    assert (
        by_id[1]["refers_to_record"] == by_id[7]["record_id"] != by_id[1]["record_id"]
    )
    payload_metadata = by_id[1]["payload_bytes"], by_id[1]["payload_digest"]
    assert payload_metadata == (
        len(long_html.encode()),
        sha1_base32(long_html.encode()),
    )

    reloaded_df = read_warc(list_archives(spark, folder))
    assert_same_rows(
        reloaded_df.select("record_id"), [(record["record_id"],) for record in records]
    )
    decompressed = b"".join(
        gzip.decompress(path.read_bytes()) for path in Path(folder).iterdir()
    )
    assert decompressed.count(b"WARC/1.1\r\nWARC-Type: ") == len(rows)
    with pytest.raises(ValueError, match="not empty"):
        write_warc(pages_df, folder)


def test_empty_input_writes_no_archives(spark, tmp_path):
    assert (
        read_warc(write_warc(create_df(spark, [], PAGES_DDL), str(tmp_path))).collect()
        == []
    )
    assert read_warc(list_archives(spark, str(tmp_path))).collect() == []


def test_query_matches_reference_sql(spark, folder, duck):
    actual = [
        (page_id, size, base64.b32decode(digest).hex(), *rest)
        for page_id, size, digest, *rest in queries.archived_pages(
            spark, folder
        ).collect()
    ]
    assert_same_rows(actual, duck.sql(ARCHIVED_PAGES_SQL).to_arrow_table())
