"""Write web pages to WARC archives and list archive records with their hashes.

Spark lists the files and distributes them across tasks. Each task streams its files through Arrow
filesystems, because Spark would load a whole archive into memory and has no binary writer.
"""

import datetime as dt
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, count, islice
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cargomix.sources.folders import Folder, resolve_arrow_filesystem
from cargomix.workspace import materialize, distribute_library

ARCHIVE_BYTES = 1 << 30

_RECORD_SCHEMA = "archive string, offset long, length long, digest binary, readable boolean, url string"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_WARC_MAGIC = b"WARC/"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 31
_CHUNK_BYTES = 1 << 14
_MAX_HEADER_BYTES = 1 << 20
_ROWS_PER_BATCH = 10_000


def write_archives(
    pages: DataFrame,
    folder: str,
    fetched_at: dt.datetime,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write each row of ``page_id``, ``url`` and ``html`` as a WARC record in its own gzip member.

    Returns each new ``archive`` with its number of ``records``. Null fields are written as empty,
    duplicate rows are preserved and long pages are not truncated. Other columns are ignored, and
    empty input produces no files. The folder must be empty or not exist. Files are written under a
    temporary name and renamed on completion, so task retries leave no partial archives.
    """
    output_folder = Folder(pages.sparkSession, folder)
    if output_folder.names():
        raise FileExistsError(f"{folder} is not empty")
    root_uri = output_folder.create().uri()
    warc_date = f"{fetched_at.astimezone(dt.UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, (fs, path) = TaskContext.get(), resolve_arrow_filesystem(root_uri)
        rows = (row for batch in batches for row in zip(*batch.columns, strict=True))
        members = (
            _gzip_record(*(field.as_py() for field in row), warc_date) for row in rows
        )
        for file_index, first_member in zip(count(), members):
            name = f"part-{task.partitionId():06}-{file_index:04}.warc.gz"
            temp_path = f"{path}/.{name}-{task.taskAttemptId()}"
            record_count = 0
            with fs.open_output_stream(temp_path, None, buffer_size=1 << 20) as archive:
                for member in chain([first_member], members):
                    archive.write(member)
                    record_count += 1
                    if archive.tell() >= archive_bytes:
                        break
            fs.move(temp_path, f"{path}/{name}")
            yield pa.record_batch({"archive": [name], "records": [record_count]})

    distribute_library(pages.sparkSession)
    fields = pages.select("page_id", make_valid_utf8("url"), col("html").cast("binary"))
    return materialize(
        fields.mapInArrow(write_partition, "archive string, records long"), "archives"
    )


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the records of all ``.warc`` and per-record gzipped ``.warc.gz`` files.

    Each row has the ``archive`` path relative to the folder, the record's ``offset`` and ``length``,
    the SHA-256 ``digest`` of those bytes and the target ``url``. Corrupt bytes up to the next valid
    record are reported as one row with ``readable`` set to false, so the rows cover every byte.
    """
    root_uri = Folder(spark, folder).uri()
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (uri for batch in batches for uri in batch["path"].to_pylist()):
            (fs, path), name = resolve_arrow_filesystem(uri), uri.removeprefix(
                root_uri
            ).lstrip("/")
            with io.BufferedReader(fs.open_input_file(path), 1 << 20) as archive:
                records = (
                    (name, *record)
                    for record in _iter_records(archive, uri.endswith(".gz"))
                )
                while rows := list(islice(records, _ROWS_PER_BATCH)):
                    yield pa.record_batch(list(zip(*rows, strict=True)), schema=schema)

    distribute_library(spark)
    reader = spark.read.options(
        recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    return (
        reader.format("binaryFile")
        .load(folder)
        .select("path")
        .mapInArrow(read_partition, _RECORD_SCHEMA)
    )


def _gzip_record(
    page_id: int | None, url: str | None, html: bytes | None, warc_date: str
) -> bytes:
    url = re.sub(r"[\x00-\x20]", lambda match: quote(match[0]), url or "")
    html = html or b""
    header = (
        "WARC/1.1",
        "WARC-Type: resource",
        f"WARC-Record-ID: <{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {page_id} {warc_date}').urn}>",
        f"WARC-Date: {warc_date}",
        f"WARC-Target-URI: {url}",
        "Content-Type: text/html; charset=utf-8",
        f"Content-Length: {len(html)}",
    )
    record = "\r\n".join(header).encode() + _BLANK_LINE + html + _BLANK_LINE
    return zlib.compress(record, wbits=_GZIP_WBITS)


def _iter_records(archive: BinaryIO, compressed: bool) -> Iterator[tuple]:
    magic, skip_record = (
        (_GZIP_MAGIC, _skip_gzip_member)
        if compressed
        else (_WARC_MAGIC, _skip_uncompressed_record)
    )
    file_size, start = archive.seek(0, io.SEEK_END), 0
    while start < file_size:
        header = skip_record(archive, start)
        if header:
            end = archive.tell()
        else:
            candidate_offsets = _find_magic_offsets(archive, magic, start + 1)
            end = next(
                (
                    offset
                    for offset in candidate_offsets
                    if skip_record(archive, offset)
                ),
                file_size,
            )
        digest = hashlib.sha256()
        archive.seek(start)
        for offset in range(start, end, _CHUNK_BYTES):
            digest.update(archive.read(min(_CHUNK_BYTES, end - offset)))
        yield start, end - start, digest.digest(), bool(header), _get_header_field(
            header, "WARC-Target-URI"
        )
        start = end


def _skip_gzip_member(archive: BinaryIO, start: int) -> bytes:
    """Skip the gzip member at ``start`` and return its WARC header, or empty bytes if invalid."""
    archive.seek(start)
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    prefix = b""
    try:
        while not decompressor.eof and (chunk := archive.read(_CHUNK_BYTES)):
            prefix += decompressor.decompress(chunk)[: _MAX_HEADER_BYTES - len(prefix)]
    except zlib.error:
        return b""
    archive.seek(-len(decompressor.unused_data), io.SEEK_CUR)
    return (
        prefix.partition(_BLANK_LINE)[0]
        if decompressor.eof and prefix.startswith(_WARC_MAGIC)
        else b""
    )


def _skip_uncompressed_record(archive: BinaryIO, start: int) -> bytes:
    """Skip the record at ``start`` and return its WARC header, or empty bytes if invalid."""
    archive.seek(start)
    header = archive.read(len(_WARC_MAGIC))
    while header.startswith(_WARC_MAGIC) and not header.endswith(_BLANK_LINE):
        if not (line := archive.readline(_MAX_HEADER_BYTES - len(header))):
            return b""
        header += line
    if not re.fullmatch(
        "[0-9]{1,12}", length := _get_header_field(header, "Content-Length") or ""
    ):
        return b""
    try:
        archive.seek(int(length), io.SEEK_CUR)
    except OSError:
        # A corrupt Content-Length may point past EOF, and object stores reject such seeks.
        return b""
    return header if archive.read(len(_BLANK_LINE)) == _BLANK_LINE else b""


def _get_header_field(header: bytes, name: str) -> str | None:
    match = re.search(rb"(?i)\r\n%b:([^\r\n]*)" % name.encode(), header)
    return match[1].strip().decode(errors="replace") if match else None


def _find_magic_offsets(archive: BinaryIO, magic: bytes, start: int) -> Iterable[int]:
    for offset in count(start, _CHUNK_BYTES):
        archive.seek(offset)
        chunk = archive.read(_CHUNK_BYTES + len(magic) - 1)
        yield from (
            offset + match.start() for match in re.finditer(re.escape(magic), chunk)
        )
        if len(chunk) <= _CHUNK_BYTES:
            return
