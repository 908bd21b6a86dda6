"""Write web pages to WARC archives, and read archives record by record, recovering from corrupt data.

Tasks stream the files through Arrow's file systems (shared mounts, HDFS, S3, GCS, Azure), so memory use doesn't
depend on file or record size. Archives are either uncompressed or gzipped with one member per record.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime
from itertools import chain
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, substr

from tallyline.llm.frames import materialize
from tallyline.sources import files

_GZIP, _GZIP_FORMAT = b"\x1f\x8b\x08", 31
_RECORD_START = re.compile(re.escape(_GZIP) + rb"|WARC/1\.")
_CHUNK_BYTES = 1 << 20
_MAX_HEADER_LINES = 1000


class Segment(NamedTuple):
    """A byte range of an archive that holds either one stored record or unreadable data."""

    offset: int
    length: int
    digest: bytes
    readable: bool
    record_id: str | None
    target_uri: str | None


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Spark path to an Arrow file system and path."""
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe="/:@"))


def write_archives(
    pages: DataFrame,
    output_dir: str,
    fetched_at: datetime,
    archive_bytes: int = 1 << 30,
) -> DataFrame:
    """Write one response record per row into ``.warc.gz`` files of about ``archive_bytes``, without a shuffle.

    Returns each ``archive``'s name and number of ``records``. ``fetched_at`` is the UTC time written as ``WARC-Date``.
    A null URL or page is written as empty. Each file is written atomically, and ``output_dir`` must not already exist.
    ``pages`` must come from stored files, so that a retried task writes the same archives.
    """
    spark = pages.sparkSession
    if files.exists(spark, output_dir):
        raise FileExistsError(f"{output_dir} exists already")
    files.touch(spark, files.join(output_dir, "_STARTED"))
    output_uri = files.qualify_path(spark, output_dir)
    warc_date = fetched_at.strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = resolve_filesystem(output_uri)
        rows = (row for batch in batches for row in zip(*batch.columns))
        records = (
            _build_response_record(*(value.as_py() for value in row), warc_date)
            for row in rows
        )
        for file_index, first_record in enumerate(records):
            name = f"part-{TaskContext.get().partitionId():05}-{file_index:05}.warc.gz"
            record_count = 0
            temp_path = f"{root}/_{uuid.uuid4().hex}"
            with filesystem.open_output_stream(
                temp_path, compression=None, buffer_size=_CHUNK_BYTES
            ) as stream:
                for record in chain([first_record], records):
                    stream.write(record)
                    record_count += 1
                    if stream.tell() >= archive_bytes:
                        break
            filesystem.move(temp_path, f"{root}/{name}")
            yield pa.record_batch({"archive": [name], "records": [record_count]})

    binary_cols = (
        coalesce(name, lit("")).cast("binary").alias(name) for name in ("url", "html")
    )
    return materialize(
        pages.select("page_id", *binary_cols).mapInArrow(
            write_partition, "archive string, records long"
        ),
        "archives",
    )


def list_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return ``archive`` (the path relative to ``input_dir``), ``path`` and ``length`` of each non-empty WARC file."""
    listing = spark.read.load(
        input_dir,
        "binaryFile",
        recursiveFileLookup=True,
        pathGlobFilter="*.{warc,warc.gz}",
    )
    relative_path = substr("path", lit(len(files.qualify_path(spark, input_dir)) + 2))
    return listing.select(relative_path.alias("archive"), "path", "length")


def read_segments(path: str) -> Iterator[Segment]:
    """Split a file into segments that cover each byte exactly once. ``digest`` is the SHA-256 of the stored bytes.

    A record is readable if its framing is valid and its gzip checksum and block digest, where present, match.
    """
    filesystem, file_path = resolve_filesystem(path)
    with filesystem.open_input_file(file_path) as file:
        stream, file_size, offset = (
            io.BufferedReader(file, _CHUNK_BYTES),
            file.size(),
            0,
        )
        while offset < file_size:
            fields = _read_record_at(stream, offset)
            end = (
                stream.tell()
                if fields
                else _find_next_record_offset(stream, offset + 1, file_size)
            )
            stream.seek(offset)
            digest = _compute_digest(stream, end - offset, "sha256")
            yield Segment(
                offset,
                end - offset,
                digest,
                bool(fields),
                *map(fields.get, ("record-id", "target-uri")),
            )
            offset = end


def _build_response_record(
    page_id: int | None, url: bytes, html: bytes, warc_date: str
) -> bytes:
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n" + html
    digest = base64.b32encode(hashlib.sha1(block).digest()).decode()
    target_uri = quote(url, safe="%/:?#[]@!$&'()*+,;=")
    header = (
        "WARC/1.1\r\nWARC-Type: response\r\n"
        f"WARC-Record-ID: <{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {target_uri} {digest}').urn}>\r\n"
        f"WARC-Date: {warc_date}\r\nWARC-Target-URI: {target_uri}\r\nWARC-Block-Digest: sha1:{digest}\r\n"
        f"Content-Type: application/http; msgtype=response\r\nContent-Length: {len(block)}\r\n\r\n"
    )
    compressor = zlib.compressobj(level=4, wbits=_GZIP_FORMAT)
    return (
        compressor.compress(header.encode() + block + b"\r\n\r\n") + compressor.flush()
    )


class _GzipMemberReader(io.RawIOBase):
    """Decompresses the gzip member at the position of ``stream``. Reading to EOF leaves the stream just after it."""

    def __init__(self, stream: BinaryIO) -> None:
        self.stream = stream
        self.inflater = zlib.decompressobj(_GZIP_FORMAT)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        content = b""
        while not content and not self.inflater.eof:
            compressed = self.inflater.unconsumed_tail or self.stream.read(
                io.DEFAULT_BUFFER_SIZE
            )
            content = self.inflater.decompress(compressed, len(buffer))
            if not compressed and not content:
                raise EOFError("the member is cut off")
            self.stream.seek(-len(self.inflater.unused_data), io.SEEK_CUR)
        buffer[: len(content)] = content
        return len(content)


def _read_record_at(stream: BinaryIO, offset: int) -> dict[str, str]:
    """Return the header fields of the record at ``offset`` and leave the stream at its end; ``{}`` if it is corrupt."""
    stream.seek(offset)
    is_gzipped = stream.read(len(_GZIP)) == _GZIP
    stream.seek(offset)
    record_stream = (
        io.BufferedReader(_GzipMemberReader(stream)) if is_gzipped else stream
    )
    try:
        fields = _parse_and_validate_record(record_stream)
        while is_gzipped and record_stream.read(io.DEFAULT_BUFFER_SIZE):
            pass
    except (ValueError, EOFError, zlib.error):
        return {}
    return fields


def _parse_and_validate_record(stream: BinaryIO) -> dict[str, str]:
    if not stream.readline(16).startswith(b"WARC/1."):
        raise ValueError("no record starts here")
    fields = {}
    for _ in range(_MAX_HEADER_LINES):
        line = stream.readline(_CHUNK_BYTES)
        if line in (b"\r\n", b""):
            break
        name, _, value = line.decode(errors="replace").partition(":")
        fields[name.lower().removeprefix("warc-")] = value.strip()
    algorithm, _, expected = fields.get("block-digest", "").lower().partition(":")
    can_verify = algorithm in ("md5", "sha1", "sha256", "sha512")
    digest = _compute_digest(
        stream,
        int(fields.get("content-length", "")),
        algorithm if can_verify else "sha1",
    )
    if can_verify and expected.rstrip("=") not in (
        digest.hex(),
        base64.b32encode(digest).decode().lower().rstrip("="),
    ):
        raise ValueError("the block doesn't have its stated digest")
    if stream.read(4) != b"\r\n\r\n":
        raise ValueError("the record doesn't end where it says")
    return fields


def _compute_digest(stream: BinaryIO, length: int, algorithm: str) -> bytes:
    digest = hashlib.new(algorithm)
    while length > 0:
        chunk = stream.read(min(length, _CHUNK_BYTES))
        if not chunk:
            raise EOFError("the record is cut off")
        digest.update(chunk)
        length -= len(chunk)
    return digest.digest()


def _find_next_record_offset(stream: BinaryIO, start: int, file_size: int) -> int:
    """Return the offset of the first readable record at or after ``start``, or ``file_size`` if there is none."""
    for offset in range(start, file_size, io.DEFAULT_BUFFER_SIZE):
        stream.seek(offset)
        for match in _RECORD_START.finditer(
            stream.read(io.DEFAULT_BUFFER_SIZE + len("WARC/1."))
        ):
            if _read_record_at(stream, offset + match.start()):
                return offset + match.start()
    return file_size
