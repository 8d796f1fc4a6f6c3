"""Parse and serialize the Zstandard-compressed WARC format, as specified by the IIPC.

A file may start with a skippable frame containing a dictionary, optionally compressed. Each record is
then stored in its own frame, so it can be read by offset and corruption is limited to that record. Other
skippable frames contain no records.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

import zstandard

# Magic numbers from RFC 8878. Of the sixteen skippable-frame values, DICTIONARY_MAGIC marks a dictionary.
FRAME_MAGIC = struct.pack("<I", 0xFD2FB528)
SKIPPABLE_MAGIC = 0x184D2A50
DICTIONARY_MAGIC = 0x184D2A5D

_REQUIRED_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_FIELD = re.compile(r"([!#-'*+\-.0-9A-Z^-z|~]+):(.*)", re.DOTALL)
_DATE = re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?")
_HEADER_TERMINATOR = b"\r\n\r\n"
_READ_BYTES = 1 << 16
_WINDOW_BYTES = 4 << 20


class CorruptArchiveError(ValueError):
    """Raised when a frame or record is malformed."""


class ArchivePart(NamedTuple):
    """Byte ranges of a sequence of complete frames and of the dictionary frame in effect at its start."""

    dictionary_start: int
    dictionary_stop: int
    start: int
    stop: int


class WindowedFileReader:
    """File wrapper that supports slicing and searching like ``bytes``, buffering only one window in memory."""

    def __init__(self, file: BinaryIO, size: int, window_bytes: int = _WINDOW_BYTES):
        self._file = file
        self._size = size
        self._window_bytes = window_bytes
        self._window, self._window_start = b"", 0

    def __len__(self) -> int:
        return self._size

    def __getitem__(self, wanted: slice) -> bytes:
        start, stop, _ = wanted.indices(self._size)
        if start >= stop:
            return b""
        if start < self._window_start or stop > self._window_start + len(self._window):
            self._file.seek(start)
            self._window, self._window_start = (
                self._file.read(max(stop - start, self._window_bytes)),
                start,
            )
        return self._window[start - self._window_start : stop - self._window_start]

    def find(self, needle: bytes, start: int) -> int:
        for chunk_start in range(start, self._size, _READ_BYTES):
            if (
                index := self[
                    chunk_start : chunk_start + _READ_BYTES + len(needle) - 1
                ].find(needle)
            ) >= 0:
                return chunk_start + index
        return -1


def build_skippable_frame(magic: int, content: bytes = b"") -> bytes:
    return struct.pack("<II", magic, len(content)) + content


def sha1_base32(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def format_record(fields: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a WARC/1.1 record, adding the block's digest and length to the given header fields."""
    fields = {
        **fields,
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return b"".join([header.encode(), _HEADER_TERMINATOR, block, _HEADER_TERMINATOR])


def read_records(archive: bytes, max_record_bytes: int) -> Iterator[dict]:
    """Yield each record frame's ``offset`` and ``frame_bytes``, with either the parsed record or an ``error``.

    If a frame cannot be decoded, reading resumes at the next one.
    """
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    while offset < len(archive):
        next_offset = None
        try:
            frame_end = _find_frame_end(archive, offset)
            if archive.startswith(FRAME_MAGIC, offset):
                record, next_offset = (
                    _decode(decompressor, archive[offset:frame_end], max_record_bytes),
                    frame_end,
                )
                yield {
                    "offset": offset,
                    "frame_bytes": next_offset - offset,
                    **parse_record(record),
                }
            elif _is_dictionary_frame(archive, offset):
                decompressor = _build_decompressor(
                    archive[offset + 8 : frame_end], max_record_bytes
                )
            offset = frame_end
        except (CorruptArchiveError, zstandard.ZstdError) as error:
            next_offset = next_offset or _find_next_frame(archive, offset)
            yield {
                "offset": offset,
                "frame_bytes": next_offset - offset,
                "error": str(error),
            }
            offset = next_offset


def split_archive(
    archive: bytes | WindowedFileReader, part_bytes: int
) -> Iterator[ArchivePart]:
    """Split an archive at frame boundaries into parts of about ``part_bytes``, without decompressing it.

    Frames are scanned sequentially from the start, since a record may contain bytes that look like a frame.
    """
    part_dictionary = latest_dictionary = (0, 0)
    part_start = offset = 0
    while offset < len(archive):
        try:
            frame_end = _find_frame_end(archive, offset)
        except (CorruptArchiveError, zstandard.ZstdError):
            offset = _find_next_frame(archive, offset)
            continue
        if offset - part_start >= part_bytes:
            yield ArchivePart(*part_dictionary, part_start, offset)
            part_dictionary = latest_dictionary
            part_start = offset
        if _is_dictionary_frame(archive, offset):
            latest_dictionary = (offset, frame_end)
        offset = frame_end
    if part_start < offset:
        yield ArchivePart(*part_dictionary, part_start, offset)


def read_part(
    archive: bytes | WindowedFileReader, part: ArchivePart, max_record_bytes: int
) -> Iterator[dict]:
    """Yield the ``read_records`` output for one part, with offsets relative to the whole archive."""
    dictionary = archive[part.dictionary_start : part.dictionary_stop]
    for record in read_records(
        dictionary + archive[part.start : part.stop], max_record_bytes
    ):
        # Report a corrupt dictionary only once, from the part that contains it.
        if record["offset"] >= len(dictionary):
            yield {**record, "offset": record["offset"] - len(dictionary) + part.start}


def parse_record(record: bytes) -> dict:
    """Validate a record and return its ``headers`` (with lowercase names), ``http_head`` and ``payload``."""
    raw_header, _, rest = record.partition(_HEADER_TERMINATOR)
    version, *lines = re.sub(
        r"\r\n[ \t]+", " ", raw_header.decode(errors="replace")
    ).split("\r\n")
    if version not in ("WARC/1.0", "WARC/1.1"):
        raise CorruptArchiveError("no WARC version line")
    fields = [_FIELD.fullmatch(line) for line in lines]
    if not all(fields):
        raise CorruptArchiveError("malformed header line")
    headers = {field[1].lower(): field[2].strip(" \t") for field in fields}
    if missing := [name for name in _REQUIRED_FIELDS if not headers.get(name)]:
        raise CorruptArchiveError(f"missing header {missing[0]}")
    if not _DATE.fullmatch(headers["warc-date"]):
        raise CorruptArchiveError("malformed date")
    block = rest.removesuffix(_HEADER_TERMINATOR)
    if len(block) == len(rest) or headers["content-length"].lstrip("0") != str(
        len(block)
    ).lstrip("0"):
        raise CorruptArchiveError("content length differs from the block")

    http_head, payload = None, block
    if headers.get("content-type", "").startswith("application/http"):
        http_head, _, payload = block.partition(_HEADER_TERMINATOR)
        http_head = http_head.decode("latin-1")
    _check_digest(headers, "warc-block-digest", block)
    # Revisit, truncated and segmented records lack the full payload, so their payload digest cannot be verified.
    if (
        headers["warc-type"] != "revisit"
        and not {"warc-truncated", "warc-segment-number"} & headers.keys()
    ):
        _check_digest(headers, "warc-payload-digest", payload)
    return {"headers": headers, "http_head": http_head, "payload": payload}


def _check_digest(headers: Mapping[str, str], header_name: str, content: bytes) -> None:
    algorithm, _, expected = headers.get(header_name, "").partition(":")
    if algorithm.lower() in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm.lower(), content).digest()
        if expected.lower().rstrip("=") not in (
            digest.hex(),
            base64.b32encode(digest).decode().lower().rstrip("="),
        ):
            raise CorruptArchiveError(f"{header_name} differs from the content")


def _is_dictionary_frame(archive: bytes | WindowedFileReader, offset: int) -> bool:
    return int.from_bytes(archive[offset : offset + 4], "little") == DICTIONARY_MAGIC


def _find_next_frame(archive: bytes | WindowedFileReader, offset: int) -> int:
    """Return the next possible frame start after the corrupt data at ``offset``, or the archive length if none."""
    next_offset = archive.find(FRAME_MAGIC, offset + 1)
    return next_offset if next_offset >= 0 else len(archive)


def _find_frame_end(archive: bytes | WindowedFileReader, offset: int) -> int:
    """Return the end offset of the frame at ``offset``, using its block headers without decompressing it."""
    if int.from_bytes(archive[offset : offset + 4], "little") & ~0xF == SKIPPABLE_MAGIC:
        end = offset + 8 + int.from_bytes(archive[offset + 4 : offset + 8], "little")
    elif archive[offset : offset + 4] == FRAME_MAGIC:
        frame_header = archive[offset : offset + 18]
        end = offset + zstandard.frame_header_size(frame_header)
        is_last_block = False
        while not is_last_block and end <= len(archive):
            block_header = int.from_bytes(archive[end : end + 3], "little")
            is_last_block = block_header & 1
            is_rle_block = block_header >> 1 & 3 == 1
            end += 3 + (1 if is_rle_block else block_header >> 3)
        end += 4 * zstandard.get_frame_parameters(frame_header).has_checksum
    else:
        raise CorruptArchiveError("not a Zstandard frame")
    if end > len(archive):
        raise CorruptArchiveError("frame is cut off")
    return end


def _decode(
    decompressor: zstandard.ZstdDecompressor, frame: bytes, max_bytes: int
) -> bytes:
    """Decompress a frame in chunks, since its declared content size may be missing or incorrect."""
    content = bytearray()
    for chunk in decompressor.read_to_iter(frame, write_size=_READ_BYTES):
        content += chunk
        if len(content) > max_bytes:
            raise CorruptArchiveError(f"record exceeds {max_bytes} bytes")
    return bytes(content)


def _build_decompressor(
    dictionary: bytes, max_bytes: int
) -> zstandard.ZstdDecompressor:
    if dictionary.startswith(FRAME_MAGIC):
        dictionary = _decode(zstandard.ZstdDecompressor(), dictionary, max_bytes)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
