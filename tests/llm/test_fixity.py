"""Tests for WARC I/O and fixity audits, using synthetic pages and deliberately corrupted files."""

import datetime as dt
import gzip
import hashlib
import random
from itertools import accumulate

import pytest

from cargomix.llm.fixity import MerkleForest, audit_replicas
from cargomix.llm.warc import read_records, write_archives
from cargomix.small_tables import create_small_df
from tests.tables import values

FETCHED_AT = dt.datetime(2025, 1, 1, tzinfo=dt.UTC)
PAGES_SCHEMA = "page_id long, url string, html string"


def make_warc_record(record_id: int, body: bytes | None = None) -> bytes:
    body = body or random.Random(record_id).randbytes(200)
    header = f"WARC/1.0\r\nWARC-Target-URI: http://x/{record_id}\r\ncontent-length: {len(body)}"
    return header.encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def store(folder, **archives: list[bytes]) -> str:
    folder.mkdir(exist_ok=True)
    for name, records in archives.items():
        (folder / name.replace("_", ".")).write_bytes(b"".join(records))
    return str(folder)


def test_writes_each_page_exactly_once(spark, tmp_path):
    long_html = random.Random(1).randbytes(300_000).hex()
    rows = [
        (None, None, None),
        (1, "http://x/a b\r\n", "é"),
        *[(2, "http://x/2", "\r\n\r\nWARC/1.1")] * 2,
        (3, "", long_html),
    ]
    folder = tmp_path / "a b"
    pages_df = create_small_df(spark, rows, PAGES_SCHEMA).selectExpr(
        "0 AS archive", "*", "0 AS records"
    )
    manifest_df = write_archives(pages_df.coalesce(1), str(folder), FETCHED_AT, 300)
    assert values(manifest_df, "records", order=["archive"]) == [2, 2, 1]

    actual = []
    for row in read_records(spark, str(folder)).orderBy("archive", "offset").collect():
        member = (folder / row.archive).read_bytes()[
            row.offset : row.offset + row.length
        ]
        assert row.readable and row.digest == hashlib.sha256(member).digest()
        actual.append(
            (row.url, gzip.decompress(member).partition(b"\r\n\r\n")[2][:-4].decode())
        )
    assert actual == [
        ("", ""),
        ("http://x/a%20b%0D%0A", "é"),
        *(row[1:] for row in rows[2:]),
    ]
    with pytest.raises(FileExistsError):
        write_archives(pages_df, str(folder), FETCHED_AT)


def test_reports_offset_and_replica_for_each_fault_type(spark, tmp_path):
    raw = [make_warc_record(record_id) for record_id in range(100)]
    gzipped = [gzip.compress(record) for record in raw]
    corrupted = [
        *gzipped[:40],
        gzipped[40][:50] + bytes(8) + gzipped[40][58:],
        *gzipped[41:],
    ]
    tampered = [
        *raw[:7],
        make_warc_record(7, bytes(200)),
        *raw[8:70],
        b"X" + raw[70][1:],
        *raw[71:99],
    ]
    replica_dirs = {
        "good": store(
            tmp_path / "good", a_warc=raw, b_warc_gz=gzipped, c_warc=raw[:1], d_warc=raw
        ),
        "rotten": store(
            tmp_path / "rotten",
            a_warc=raw,
            b_warc_gz=corrupted,
            c_warc=raw[1:2],
            d_warc=raw,
        ),
        "tampered": store(
            tmp_path / "tampered",
            a_warc=tampered,
            b_warc_gz=gzipped,
            c_warc=[],
            d_warc=raw,
        ),
    }
    records = {
        name: read_records(spark, folder) for name, folder in replica_dirs.items()
    }
    forest = MerkleForest.build(records, range_bits=10, fanout_bits=3)

    offsets, gzip_offsets = (
        [0, *accumulate(map(len, archive))] for archive in (raw, gzipped)
    )
    assert values(
        forest.damage(), "archive", "offset", "replica", "fault", "repair_from"
    ) == [
        ("a.warc", offsets[7], "tampered", "altered", "good"),
        ("a.warc", offsets[70], "tampered", "unreadable", "good"),
        ("a.warc", offsets[99], "tampered", "missing", "good"),
        ("b.warc.gz", gzip_offsets[40], "rotten", "unreadable", "good"),
        ("c.warc", 0, "good", "disputed", None),
        ("c.warc", 0, "rotten", "disputed", None),
        ("c.warc", 0, "tampered", "missing", None),
    ]
    assert forest.mismatching_ranges().count() == 5
    assert len(set(values(forest.roots().filter("archive = 'd.warc'"), "root"))) == 1


def test_records_cover_every_byte_of_corrupt_file(spark, tmp_path):
    parts = [
        b"\x1f\x8b\x08junk" * 5000,
        gzip.compress(make_warc_record(1)),
        gzip.compress(make_warc_record(2))[:-3],
    ]
    records_df = read_records(spark, store(tmp_path, a_warc_gz=parts))
    assert values(records_df, "length", "readable", order=["offset"]) == [
        *zip(map(len, parts), (False, True, False))
    ]


def test_empty_input_produces_empty_manifest_and_audit(spark, tmp_path):
    assert write_archives(
        create_small_df(spark, [], PAGES_SCHEMA), str(tmp_path), FETCHED_AT
    ).isEmpty()
    assert audit_replicas(
        spark, {"one": str(tmp_path), "other": str(tmp_path)}
    ).isEmpty()
