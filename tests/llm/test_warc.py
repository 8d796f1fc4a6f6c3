"""Tests for WARC round trips and for reading hand-built archives. The corrupt files are synthetic test data."""

import base64
import hashlib
import io
import random
import struct
from collections import Counter

import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from spendcast.llm import jobs, warc
from spendcast.llm.warc import (
    decode_archives,
    index_pages,
    read_archives,
    read_archives_in_parts,
    write_archives,
)
from spendcast.llm.warc_format import (
    WindowedFileReader,
    split_archive,
    format_record,
    read_part,
    read_records,
)
from spendcast.sources.filesystem import HadoopPath
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_df,
    random_words,
    read_stored_rows,
    with_conflicting_columns,
)

PAGE_COLUMNS = {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
SAMPLE_RECORD = (
    b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID:\r\n <urn:x:1>\r\nWARC-Date: 2024-01-02T03:04:05Z\r\n"
    b"WARC-Block-Digest: sha1:VL2MMHO4YXUKFWV63YHTWSBM3GXKSQ2N\r\ncontent-length: 5\r\n\r\nhello\r\n\r\n"
)
ZSTD_DICTIONARY = zstandard.train_dictionary(
    2000,
    [SAMPLE_RECORD + " ".join(random_words(seed, 50)).encode() for seed in range(200)],
)
DICTIONARY_FRAME = (
    struct.pack("<II", 0x184D2A5D, len(ZSTD_DICTIONARY)) + ZSTD_DICTIONARY.as_bytes()
)
compress = zstandard.ZstdCompressor(
    dict_data=ZSTD_DICTIONARY, write_checksum=True, write_content_size=False
).compress


def reference_index(rows, revisit_from_bytes=0):
    for page_id, _, html in rows:
        payload = (html or "").encode()
        response_id = max(
            {other[0] for other in rows if (other[2] or "") == (html or "")} - {None},
            default=None,
        )
        refers_to = (
            response_id
            if response_id != page_id and len(payload) >= revisit_from_bytes
            else None
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        yield page_id, len(payload), digest, (
            "response" if refers_to is None else "revisit"
        ), refers_to


@pytest.mark.parametrize("revisit_from_bytes", [0, 10])
def test_edge_case_pages_round_trip_across_multiple_files(
    shuffling_spark, tmp_path, revisit_from_bytes
):
    bodies = [
        *EDGE_CASE_TEXTS,
        SAMPLE_RECORD.decode(),
        "y" * 500_000,
        *(" ".join(random_words(seed, 300)) for seed in range(120)),
    ]
    urls = [None, "http://a.example/ é\r\nWARC-Type: x"]
    rows = [(i - 5, urls[i % 2], html) for i, html in enumerate(bodies * 2)]
    rows += [rows[0], rows[-1], (None, "", "no id"), (None, "", bodies[-1])]
    pages_df = with_conflicting_columns(
        create_df(shuffling_spark, PAGE_COLUMNS, rows), "payload", "digest"
    )
    write_archives(
        pages_df,
        tmp_path / "archives",
        revisit_from_bytes=revisit_from_bytes,
        archive_bytes=5000,
    )
    files = list(tmp_path.glob("archives/*.warc.zst"))
    assert len(files) > 10 and {file.read_bytes()[:4] for file in files} == {
        DICTIONARY_FRAME[:4]
    }
    records_df = read_archives(shuffling_spark, tmp_path / "archives")
    index = Counter(tuple(row[:5]) for row in index_pages(records_df).collect())
    assert index == Counter(reference_index(rows, revisit_from_bytes))
    assert {row.payload.decode() for row in records_df.collect()} == {
        html or "" for _, _, html in rows
    }


def test_job_returns_every_page(spark, sample_dir):
    expected = reference_index(
        read_stored_rows(sample_dir, "pages", "page_id", "url", "html")
    )
    assert Counter(
        tuple(row[:5]) for row in jobs.archive_pages(spark, sample_dir).collect()
    ) == Counter(expected)


def test_empty_input_and_empty_files_return_no_records(spark, tmp_path):
    write_archives(create_df(spark, PAGE_COLUMNS, []), tmp_path / "archives")
    assert read_archives(spark, tmp_path / "archives").collect() == []
    assert read_archives_in_parts(spark, tmp_path / "archives").collect() == []
    files = [("a", None), ("b", b""), (None, zstandard.compress(SAMPLE_RECORD))]
    (record,) = decode_archives(
        create_df(spark, {"file_path": pa.string(), "content": pa.binary()}, files)
    ).collect()
    assert (record.payload, record.headers["warc-record-id"], record.error) == (
        b"hello",
        "<urn:x:1>",
        None,
    )


@pytest.mark.parametrize(
    ("damaged", "error"),
    [
        (compress(SAMPLE_RECORD.replace(b"WARC/1.0", b"HTTP/1.0")), "version"),
        (
            compress(SAMPLE_RECORD.replace(b"WARC-Type:", b"WARC Type")),
            "malformed header",
        ),
        (
            compress(SAMPLE_RECORD.replace(b"WARC-Date", b"Date")),
            "missing header warc-date",
        ),
        (compress(SAMPLE_RECORD.replace(b"2024-", b"May ")), "malformed date"),
        (compress(SAMPLE_RECORD.replace(b"length: 5", b"length: 6")), "content length"),
        (compress(SAMPLE_RECORD * 2), "content length"),
        (compress(SAMPLE_RECORD[:-2]), "content length"),
        (compress(SAMPLE_RECORD.replace(b"hello", b"jello")), "digest"),
        (compress(SAMPLE_RECORD)[:-1] + b"?", "checksum"),
        (compress(b"\0" * 1_000_000), "exceeds"),
        (b"stray bytes", "not a Zstandard frame"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reports_corrupt_record_and_continues_reading(damaged, error):
    first, second, third = read_records(
        DICTIONARY_FRAME + compress(SAMPLE_RECORD) + damaged + compress(SAMPLE_RECORD),
        100_000,
    )
    assert first["payload"] == third["payload"] == b"hello"
    assert error in second["error"]
    assert (second["offset"], second["frame_bytes"]) == (
        len(DICTIONARY_FRAME + compress(SAMPLE_RECORD)),
        len(damaged),
    )


def test_reports_missing_dictionary_and_truncated_frame():
    assert "ictionary" in next(read_records(compress(SAMPLE_RECORD), 1000))["error"]
    assert (
        next(read_records(DICTIONARY_FRAME + compress(SAMPLE_RECORD)[:-3], 10_000))[
            "error"
        ]
        == "frame is cut off"
    )


@settings(deadline=None, max_examples=500)
@given(st.data())
def test_corruption_never_crashes_reader_or_yields_invalid_payload(data):
    archive = DICTIONARY_FRAME + compress(SAMPLE_RECORD) * 3
    offset = data.draw(
        st.integers(0, 60) | st.integers(len(DICTIONARY_FRAME), len(archive))
    )
    corrupted = (
        archive[:offset]
        + data.draw(st.binary(max_size=4))
        + archive[offset + data.draw(st.integers(0, 300)) :]
    )
    assert all(
        "error" in record or record["payload"] == b"hello"
        for record in read_records(corrupted, 100_000)
    )


def read_in_splits(content, part_bytes):
    reader = WindowedFileReader(io.BytesIO(content), len(content), window_bytes=50)
    return [
        record
        for split in split_archive(reader, part_bytes)
        for record in read_part(reader, split, 100_000)
    ]


@pytest.mark.parametrize("part_bytes", [1, 300, 10**6])
def test_splits_retain_dictionary_and_align_with_record_boundaries(part_bytes):
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": "<urn:x:2>",
        "WARC-Date": "2024",
    }
    random_bytes = random.Random(0).randbytes(60_000)
    outer_frame = compress(
        format_record(
            headers,
            random_bytes[:30_000] + compress(SAMPLE_RECORD) + random_bytes[30_000:],
        )
    )
    assert compress(SAMPLE_RECORD) in outer_frame
    archive = (
        zstandard.compress(SAMPLE_RECORD) * 3
        + DICTIONARY_FRAME
        + compress(SAMPLE_RECORD) * 9
        + outer_frame
        + b"stray"
        + compress(SAMPLE_RECORD)
    )
    assert read_in_splits(archive, part_bytes) == list(read_records(archive, 100_000))


@settings(deadline=None, max_examples=500)
@given(st.data())
def test_split_and_whole_file_reads_recover_same_records_after_corruption(data):
    archive = DICTIONARY_FRAME + compress(SAMPLE_RECORD) * 9
    offset = data.draw(
        st.integers(0, 60) | st.integers(len(DICTIONARY_FRAME), len(archive))
    )
    corrupted = (
        archive[:offset]
        + data.draw(st.binary(max_size=4))
        + archive[offset + data.draw(st.integers(0, 300)) :]
    )
    whole_file_records = read_records(corrupted, 100_000)
    split_records = read_in_splits(corrupted, data.draw(st.integers(1, 500)))
    assert [record for record in split_records if "payload" in record] == [
        record for record in whole_file_records if "payload" in record
    ]


def test_split_read_matches_whole_file_read(spark, tmp_path):
    archive_dir = tmp_path / "a b%20é"
    write_archives(
        create_df(
            spark,
            PAGE_COLUMNS,
            [
                (seed, None, " ".join(random_words(seed % 150, 300)))
                for seed in range(200)
            ],
        ),
        archive_dir,
    )
    whole_file_df = read_archives(spark, archive_dir)
    split_df = read_archives_in_parts(spark, archive_dir, part_bytes=3000)
    assert (
        split_df.orderBy("file_path", "offset").collect()
        == whole_file_df.orderBy("file_path", "offset").collect()
    )
    assert split_df.filter("error IS NULL").count() == 200


def test_file_over_two_gigabytes_is_split_across_tasks(spark, tmp_path):
    # The file is sparse: most of it is holes inside skippable frames, which use no disk space.
    hole_bytes, offsets = 60 << 20, []
    with open(tmp_path / "large.warc.zst", "wb") as file:
        file.write(DICTIONARY_FRAME)
        for _ in range(36):
            file.write(struct.pack("<II", 0x184D2A50, hole_bytes))
            offsets.append(file.seek(hole_bytes, io.SEEK_CUR))
            file.write(compress(SAMPLE_RECORD))
    records = (
        read_archives_in_parts(spark, tmp_path)
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )
    assert sorted((row.offset, row.payload) for row in records) == [
        (offset, b"hello") for offset in offsets
    ]
    assert offsets[-1] > 2**31 and len({row.task for row in records}) > 10


def test_job_can_rerun_into_same_directory_and_fails_on_corruption(
    spark, small_dir, tmp_path
):
    first_df, second_df = (
        jobs.archive_pages(spark, small_dir, tmp_path) for _ in range(2)
    )
    assert sorted(first_df.select("page_id").collect()) == sorted(
        second_df.select("page_id").collect()
    )
    # Deliberately corrupt the largest archive from the second run.
    archive = max(
        max(tmp_path.iterdir()).glob("*.warc.zst"), key=lambda file: file.stat().st_size
    )
    archive.write_bytes(archive.read_bytes()[:-40] + bytes(40))
    archive.with_name(f".{archive.name}.crc").unlink()
    with pytest.raises(PySparkException, match=f"{archive.name} at"):
        second_df.select("page_id").collect()


@pytest.mark.parametrize(
    "idle",
    [(HadoopPath, "change_endings"), (warc, "_try_renaming")],
    ids=["tasks", "session"],
)
def test_either_tasks_or_session_alone_renames_all_archives(
    spark, tmp_path, monkeypatch, idle
):
    monkeypatch.setattr(*idle, lambda *args: None)
    archive_dir = tmp_path / "a b%20é"
    write_archives(
        create_df(
            spark, PAGE_COLUMNS, [(seed, None, f"page {seed}") for seed in range(20)]
        ),
        archive_dir,
        archive_bytes=1,
    )
    assert len(list(archive_dir.glob("part-*.warc.zst"))) == 20 and not list(
        archive_dir.glob("*.txt*")
    )
    assert read_archives(spark, archive_dir).filter("error IS NULL").count() == 20


def test_archive_rename_is_idempotent_on_task_retry(tmp_path):
    (tmp_path / "part-0.txt").write_bytes(SAMPLE_RECORD)
    for path in [f"file:{tmp_path}/part-0.txt"] * 2 + ["unknown://host/part-0.txt"]:
        warc._try_renaming(path)
    assert {file.name: file.read_bytes() for file in tmp_path.iterdir()} == {
        "part-0.warc.zst": SAMPLE_RECORD
    }
