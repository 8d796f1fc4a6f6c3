"""Tests that every file in an input directory is either read or reported as unread."""

from pathlib import Path

import pyarrow.parquet as pq

from spendcast import schema
from spendcast.plans.ingestion import curate_purchases
from spendcast.sources.filesystem import HadoopPath
from spendcast.sources.tables import read_table
from tests.support import (
    to_csv_bytes,
    make_purchase_line,
    make_mapping_row,
    write_parquet,
    write_purchases,
)

EXPORT_CSV = to_csv_bytes(schema.PURCHASE_LINES, [make_purchase_line("2024-01-01")])
INPUT_FILES = {
    "Zoë +100%.csv": EXPORT_CSV,
    "march/week.csv": EXPORT_CSV,
    "nothing.csv": b"",
    "_draft.csv": EXPORT_CSV,
    ".old/copy.csv": EXPORT_CSV,
    "_SUCCESS": b"",
}
EXPECTED_REJECTIONS = {
    "nothing.csv": "empty",
    "_draft.csv": "skipped",
    "copy.csv": "skipped",
}


def write_input_files(input_dir, files):
    for name, content in files.items():
        (input_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (input_dir / name).write_bytes(content)


def read_rejection_reasons(report_path):
    return {
        Path(row["file_path"]).name: row["reason"]
        for row in pq.read_table(report_path).to_pylist()
    }


def test_listing_returns_all_files_with_sizes(spark, tmp_path):
    write_input_files(tmp_path, INPUT_FILES)
    (tmp_path / "vacant").mkdir()
    sizes_by_path = {
        row["file_path"]: row["bytes"]
        for row in HadoopPath(spark, tmp_path).files().to_pylist()
    }
    assert sizes_by_path == {
        f"file:{tmp_path}/{name}": len(content) for name, content in INPUT_FILES.items()
    }


def test_ingestion_reports_unread_files(spark, tmp_path):
    data_dir = write_purchases(tmp_path / "in", None, item_mapping=None)
    write_input_files(tmp_path / "in" / "purchase_lines", INPUT_FILES)
    for name in ("part.parquet", "forgotten/nested.parquet"):
        write_parquet(
            tmp_path / "in" / "item_mapping" / name,
            schema.ITEM_MAPPING,
            [make_mapping_row("rice", name)],
        )
    assert curate_purchases(spark, data_dir, tmp_path / "out").count() == 2
    assert read_rejection_reasons(tmp_path / "out" / "unread_files") == {
        **EXPECTED_REJECTIONS,
        "nested.parquet": "skipped",
    }

    curate_purchases(
        spark,
        write_purchases(tmp_path / "sound", [make_purchase_line("2024-01-01")]),
        tmp_path / "out",
    )
    assert read_rejection_reasons(tmp_path / "out" / "unread_files") == {}


def test_read_table_warns_about_unread_files(spark, tmp_path, caplog):
    for name in ("read.parquet", "_hidden.parquet"):
        write_parquet(tmp_path / name, schema.ITEM_MAPPING, [make_mapping_row("rice")])
    read_table(spark, tmp_path, schema.ITEM_MAPPING)
    assert (
        "1 empty or skipped file(s)" in caplog.text and "_hidden.parquet" in caplog.text
    )
