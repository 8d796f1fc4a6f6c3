"""Read and write folders of Zstandard-compressed web archives (``.warc.zst``)."""

from __future__ import annotations

import contextlib
import re
import urllib.parse
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from typing import BinaryIO

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from spendcast.functions.sql import literal, named_columns, with_columns
from spendcast.llm import warc_format
from spendcast.llm.batches import iter_text_slices
from spendcast.operators.joins import join_lookup
from spendcast.sources.filesystem import HadoopPath
from spendcast.sources.staging import materialize, materialize_with_metrics
from spendcast.sources.tables import scan_files

# Cap the record size to guard against decompression bombs in untrusted archives. Our own archives need no limit.
MAX_RECORD_BYTES = 1 << 30
UNLIMITED_RECORD_BYTES = 1 << 62
ARCHIVE_BYTES = 16 << 20
PART_BYTES = 64 << 20
DICTIONARY_PAGES = 500

_DICTIONARY_SIZE_BYTES = 1 << 16
_DICTIONARY_SAMPLE_BYTES = 1 << 14
_BATCH_BYTES = 8 << 20
_WRITTEN_ENDING, _ENDING = ".txt", ".warc.zst"
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")
_PART_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        **dict.fromkeys(("size", *warc_format.ArchivePart._fields), pa.int64()),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "offset": pa.int64(),
        "frame_bytes": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.string(),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)


def read_archives(
    spark: SparkSession, folder: str, largest_record: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Read every file under a folder into one row per record; see ``decode_archives``.

    Spark loads each file in a single task, with a 2 GB limit. For large files use ``read_archives_in_parts``.
    """
    return decode_archives(scan_files(spark, folder), largest_record)


def open_with_arrow(path: str) -> BinaryIO:
    """Open a path, as listed by Spark, on any filesystem that Arrow supports."""
    filesystem, fs_path = _resolve_arrow_path(path)
    return filesystem.open_input_file(fs_path)


def read_archives_in_parts(
    spark: SparkSession,
    folder: str,
    part_bytes: int = PART_BYTES,
    largest_record: int = MAX_RECORD_BYTES,
    open_file: Callable[[str], BinaryIO] = open_with_arrow,
) -> DataFrame:
    """Return the same rows as ``read_archives``, splitting files of any size across multiple tasks.

    A first pass scans each file's frame headers to find split points. Tasks then fetch and decode parts
    of about ``part_bytes``, one at a time, each with its dictionary. Spark's data sources cannot fetch a
    byte range, so the executors open the files directly with ``open_file``.
    """
    if part_bytes < 1:
        raise ValueError("a part must have at least one byte")

    def split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, size in _iter_row_tuples(batches):
            with open_file(path) as file:
                for part in warc_format.split_archive(
                    warc_format.WindowedFileReader(file, size), part_bytes
                ):
                    yield pa.record_batch(
                        [[value] for value in (path, size, *part)], _PART_SCHEMA
                    )

    def iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for path, size, *part in _iter_row_tuples(batches):
            with open_file(path) as file:
                archive = warc_format.WindowedFileReader(file, size)
                for record in warc_format.read_part(
                    archive, warc_format.ArchivePart(*part), largest_record
                ):
                    yield {"file_path": path, **record}

    files = spark.read.load(str(folder), "binaryFile", recursiveFileLookup=True).select(
        "path", "length"
    )
    parts, metrics = materialize_with_metrics(
        files.mapInArrow(split_files, from_arrow_schema(_PART_SCHEMA)),
        size="sum(stop - start)",
    )
    num_partitions = max(
        (metrics["size"] or 0) // max(part_bytes, PART_BYTES),
        spark.sparkContext.defaultParallelism,
    )
    return _map_to_records(parts.repartition(num_partitions), iter_records)


def decode_archives(
    files: DataFrame, largest_record: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Decode ``file_path`` and ``content`` rows into each record's location, ``headers``, ``http_head`` and ``payload``.

    Validates the version line, required headers, lengths, digests and frame checksums. A frame that fails
    validation, or decompresses to more than ``largest_record`` bytes, yields a row with only its location and
    an ``error``; subsequent records are still read. Null and empty files yield no rows, and duplicate files
    yield duplicate rows.
    """

    def iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for path, content in _iter_row_tuples(batches):
            for record in warc_format.read_records(content or b"", largest_record):
                yield {"file_path": path, **record}

    return _map_to_records(files.select("file_path", "content"), iter_records)


def require_valid_records(records: DataFrame) -> DataFrame:
    """Pass records through, failing the query with the file path and offset of any record that has an ``error``."""
    return records.where(
        "IF(error IS NULL, true, raise_error(concat(file_path, ' at ', offset, ': ', error)))"
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    revisit_from_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
    dictionary_pages: int = DICTIONARY_PAGES,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new folder.

    Identical payloads of at least ``revisit_from_bytes`` are deduplicated: the page with the largest id is the
    response and the others are revisits of it. Null html is written as empty and a null URL as ``about:blank``.
    Null ids sort lowest, and duplicate rows each get a record of the same type.

    The compression dictionary is trained on the leading bytes of ``dictionary_pages`` pages, which affects only
    file size. Spark commits the files, so a retried task leaves no partial or duplicate output. The executors
    then rename them to use the ``.warc.zst`` extension.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    pages = pages.selectExpr(
        "bigint(page_id) AS page_id", "url", "binary(coalesce(html, '')) AS payload"
    )
    sample_pages = with_columns(
        pages, payload=f"substr(payload, 1, {_DICTIONARY_SAMPLE_BYTES})"
    ).head(dictionary_pages)
    dictionary = _train_dictionary(
        [_build_page_record(date, *page, None) for page in sample_pages]
    )

    pages = with_columns(pages, digest="unhex(sha2(payload, 256))")
    pages_by_digest = pages.where(f"length(payload) >= {revisit_from_bytes}").groupBy(
        "digest"
    )
    responses = materialize(
        pages_by_digest.agg(
            *named_columns(response_id="max(page_id)", copies="count(*)")
        ).where("copies > 1")
    )
    pages_with_response_id = join_lookup(
        pages, responses, "digest", ["page_id"], "left"
    )

    def build_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_text_slices(batch["payload"])
        )
        records = (
            _build_page_record(date, *page.values())
            for chunk in chunks
            for page in chunk.to_pylist()
        )
        for content in _compress_to_archives(records, dictionary, archive_bytes):
            yield pa.record_batch({"content": [content]})

    archives = pages_with_response_id.select(
        "page_id", "url", "payload", "response_id"
    ).mapInArrow(build_archives, "content BINARY")
    # The text sink writes string bytes verbatim. Use an empty skippable frame as the line separator so readers ignore it.
    line_separator = warc_format.build_skippable_frame(
        warc_format.SKIPPABLE_MAGIC
    ).decode("ascii")
    writer = archives.selectExpr("string(content)").write.option("maxRecordsPerFile", 1)
    writer.text(str(folder), compression="none", lineSep=line_separator)
    _add_archive_extensions(pages.sparkSession, str(folder))


def index_pages(records: DataFrame) -> DataFrame:
    """Build an index of page id, record metadata and file location for records written by ``write_archives``."""

    def extract_page_id(header: str) -> str:
        return f"try_cast(regexp_extract(headers['{header}'], '^<urn:page:(-?[0-9]+):') AS BIGINT)"

    content_length = f"try_cast(regexp_extract(http_head, {literal(r'(?im)^content-length: *(\d+)')}) AS BIGINT)"
    metadata_columns = named_columns(
        page_id=extract_page_id("warc-record-id"),
        payload_bytes=f"IF(headers['warc-type'] = 'revisit', {content_length}, length(payload))",
        payload_digest="substring_index(headers['warc-payload-digest'], ':', -1)",
        record_type="headers['warc-type']",
        refers_to=extract_page_id("warc-refers-to"),
        url="headers['warc-target-uri']",
    )
    return records.select(
        *metadata_columns, "file_path", "offset", "frame_bytes", "error"
    )


def _resolve_arrow_path(path: str) -> tuple[FileSystem, str]:
    scheme, authority, uri_path = re.fullmatch(
        r"([^:]+):(?://([^/]*))?(.*)", path, re.DOTALL
    ).groups("")
    scheme = "s3" if scheme == "s3a" else scheme
    return FileSystem.from_uri(f"{scheme}://{authority}{urllib.parse.quote(uri_path)}")


def _add_archive_extensions(spark: SparkSession, folder: str) -> None:
    """Rename newly committed files to ``.warc.zst``, since the text sink's extension is not configurable.

    Tasks rename the files in parallel. Any that remain, on a filesystem that only Hadoop can access, are then
    renamed through the Spark session, which raises on failure.
    """

    def rename_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                _try_renaming(path)
            yield batch

    written_files = spark.read.load(
        folder, "binaryFile", pathGlobFilter=f"part-*{_WRITTEN_ENDING}"
    ).select("path")
    written_files.mapInArrow(rename_files, written_files.schema).write.save(
        format="noop", mode="append"
    )
    HadoopPath(spark, folder).change_endings(_WRITTEN_ENDING, _ENDING)


def _try_renaming(path: str) -> None:
    """Rename a file, skipping it if Arrow cannot access it or an earlier task attempt already renamed it."""
    with contextlib.suppress(OSError, pa.ArrowException):
        filesystem, fs_path = _resolve_arrow_path(path)
        parent, _, stem = fs_path.removesuffix(_WRITTEN_ENDING).rpartition("/")
        filesystem.move(fs_path, f"{parent}/{stem}{_ENDING}")
        if filesystem.type_name == "local":
            # On local or mounted filesystems, Hadoop stores each file's checksums in a sidecar file.
            filesystem.move(
                f"{parent}/.{stem}{_WRITTEN_ENDING}.crc",
                f"{parent}/.{stem}{_ENDING}.crc",
            )


def _iter_row_tuples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Convert rows to tuples lazily, since a single row may hold an entire file."""
    return (
        tuple(cell.as_py() for cell in row)
        for batch in batches
        for row in zip(*batch.columns)
    )


def _map_to_records(
    rows: DataFrame, iter_records: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]]
) -> DataFrame:
    def batch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for record in iter_records(batches):
            buffer.append(record)
            buffered_bytes += record["frame_bytes"] + len(record.get("payload", b""))
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
                buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)

    return rows.mapInArrow(batch_records, from_arrow_schema(_RECORD_SCHEMA))


def _build_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    response_id: int | None,
) -> bytes:
    digest = warc_format.sha1_base32(payload)
    is_revisit = response_id not in (None, page_id)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<urn:page:{page_id}:{digest}>",
        "WARC-Date": date,
        "WARC-Target-URI": _UNSAFE_IN_URI.sub(
            lambda match: urllib.parse.quote(match[0]), url or "about:blank"
        ),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        fields["WARC-Profile"] = (
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        )
        fields["WARC-Refers-To"] = f"<urn:page:{response_id}:{digest}>"
    http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return warc_format.format_record(
        fields, http_head.encode() + (b"" if is_revisit else payload)
    )


def _train_dictionary(samples: list[bytes]) -> bytes:
    """Train a Zstandard dictionary. Return empty bytes if there are too few samples, as the dictionary is optional."""
    try:
        return zstandard.train_dictionary(
            _DICTIONARY_SIZE_BYTES, samples, k=1024, d=8
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _compress_to_archives(
    records: Iterable[bytes], dictionary: bytes, archive_bytes: int
) -> Iterator[bytes]:
    """Yield complete archives of about ``archive_bytes``, each starting with the dictionary frame, if any."""
    dictionary_frame = b""
    compressor = zstandard.ZstdCompressor(write_checksum=True)
    if dictionary:
        dictionary_frame = warc_format.build_skippable_frame(
            warc_format.DICTIONARY_MAGIC, compressor.compress(dictionary)
        )
        compressor = zstandard.ZstdCompressor(
            dict_data=zstandard.ZstdCompressionDict(dictionary), write_checksum=True
        )
    frames = bytearray()
    for record in records:
        frames += compressor.compress(record)
        if len(frames) >= archive_bytes:
            yield dictionary_frame + frames
            frames.clear()
    if frames:
        yield dictionary_frame + frames
