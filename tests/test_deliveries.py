"""Test the jobs that ingest delivered files against a file-by-file Python reference implementation."""

import contextlib
import csv
import io
import os
import re
import zipfile
from collections import defaultdict
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from html import unescape

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from spendcast import schema
from spendcast.functions.text import MISSING_MARKERS
from spendcast.plans import features, forecasting, mapping_upkeep, planning
from spendcast.plans.features_sql import FEATURE_VECTORS_SQL
from spendcast.plans.ingestion_sql import CORRECTED_LINES_SQL, CURATED_LINES_SQL
from spendcast.plans.inputs_sql import KEYS, SERIES_CTES
from tests.support import (
    TABLES,
    assert_same_table,
    to_csv_bytes,
    make_file_row,
    make_purchase_line,
    make_mapping_row,
    read_rows,
    collect_rows,
    run_sql,
    write_tables,
)
from tests.workbook_files import build_workbook

DECIMAL_PATTERN = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)")


def parse_csv_file(file, encoding):
    """Parse a CSV file into its header and records."""
    rows = [
        cells
        for cells in csv.reader(
            io.StringIO(file["content"].decode(encoding), newline="")
        )
        if cells
    ]
    return (rows[0], rows[1:]) if rows else ([], [])


def get_cell(header, record, name):
    index = header.index(name) if name in header else len(record)
    return (
        record[index]
        if index < len(record) and record[index] not in MISSING_MARKERS
        else None
    )


def strip_text(text):
    return text and text.strip()


def normalize_id(text):
    return text and text.strip().removesuffix(".0")


def number(text):
    return (
        Decimal(text.strip())
        if text and DECIMAL_PATTERN.fullmatch(text.strip())
        else None
    )


def parse_amount(text):
    amount = (
        None
        if number(text) is None
        else number(text).quantize(Decimal("0.01"), ROUND_HALF_UP)
    )
    return amount if amount is not None and abs(amount) < 10**16 else None


def iter_file_records(
    data_dir, files_table, table, encoding="latin-1", required_columns=None
):
    for file in read_rows(data_dir, files_table):
        header, records = parse_csv_file(file, encoding)
        if all(
            table.header(column) in header
            for column in required_columns or table.required
        ):
            for record in records:
                yield file, {
                    column: get_cell(header, record, table.header(column))
                    for column in table.required
                }


def reference_exported_lines(data_dir):
    return [
        {
            "file_path": file["file_path"],
            **row,
            "gross_amount": parse_amount(row["gross_amount"]),
        }
        for file, row in iter_file_records(
            data_dir, "purchase_files", schema.PURCHASE_LINES
        )
    ]


def clean_mapping_row(row):
    name, standard_name, category, flag, category_id = (
        strip_text(row[column]) for column in schema.MAPPING_COLUMNS
    )
    return (
        name and name.lower(),
        standard_name and standard_name.lower(),
        category,
        normalize_id(flag),
        normalize_id(category_id),
    )


def revisions(data_dir):
    rows = iter_file_records(data_dir, "mapping_files", schema.ITEM_MAPPING)
    return {
        (file["file_path"], file["modified_at"], *clean_mapping_row(row))
        for file, row in rows
    }


def reference_revised_mapping(data_dir):
    """Upsert each revision file into the item mapping by item name, oldest file first."""
    rows = {
        (*clean_mapping_row(row), None) for row in read_rows(data_dir, "item_mapping")
    }
    rows_by_file = defaultdict(set)
    for path, modified_at, *row in revisions(data_dir):
        rows_by_file[modified_at, path].add((*row, path))
    for _, new_rows in sorted(rows_by_file.items()):
        updated_names = {row[0] for row in new_rows}
        rows = {row for row in rows if row[0] not in updated_names} | new_rows
    return rows


def reference_workbook_rows(data_dir):
    """Yield the category rows of each workbook, using regular expressions instead of an XML parser."""

    def extract_text(xml):
        return unescape("".join(re.findall(r"<t(?: [^>]*)?>(.*?)</t>", xml, re.S)))

    for file in read_rows(data_dir, "category_workbooks"):
        if not zipfile.is_zipfile(io.BytesIO(file["content"])):
            continue
        archive = zipfile.ZipFile(io.BytesIO(file["content"]))
        parts = {name: archive.read(name).decode() for name in archive.namelist()}
        sheet_match = re.search(
            r'name="category"[^>]*r:id="(\w+)"', parts["xl/workbook.xml"]
        )
        if not sheet_match:
            continue
        sheet_path = re.search(
            rf'Id="{sheet_match[1]}"[^>]*Target="(?:/xl/)?([^"]+)"',
            parts["xl/_rels/workbook.xml.rels"],
        )[1]
        shared_strings = list(
            map(
                extract_text,
                re.findall(
                    r"<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", ""), re.S
                ),
            )
        )
        sheet = defaultdict(dict)
        for column, row, attrs, body in re.findall(
            r'<c r="(\D+)(\d+)"([^>/]*)>(.*?)</c>', parts[f"xl/{sheet_path}"], re.S
        ):
            value = (
                extract_text(body)
                if "inlineStr" in attrs
                else re.search("<v>(.*)</v>", body, re.S)[1]
            )
            sheet[int(row)][column] = (
                shared_strings[int(value)] if '"s"' in attrs else value
            )
        columns = {name: column for column, name in sheet.pop(min(sheet)).items()}
        if "Category" in columns and "CategoryID" in columns:
            for row, cells in sheet.items():
                name, category_id = cells.get(columns["Category"]), cells.get(
                    columns["CategoryID"]
                )
                if (name, category_id) != (None, None):
                    yield file["file_path"], row, strip_text(name), normalize_id(
                        category_id
                    )


def assert_rows(df, expected):
    actual = df.toArrow()
    rows = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(actual.column_names, row, strict=True))
        )
        for row in expected
    ]
    assert rows
    assert_same_table(actual, pa.Table.from_pylist(rows, actual.schema))


def copy_tables_with_overrides(data_dir, target_dir, **overrides):
    return write_tables(
        target_dir,
        **{**{name: read_rows(data_dir, name) for name in TABLES}, **overrides},
    )


def compute_totals_by(data_dir, keys):
    sql = f"{SERIES_CTES} SELECT {keys}, CAST(sum(line_count) AS BIGINT), sum(gross_amount) FROM daily GROUP BY ALL"
    rows = [tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()]
    return defaultdict(lambda: (0, 0), {row[:-2]: row[-2:] for row in rows})


def test_mapping_upsert(spark, data_dir):
    assert_rows(
        mapping_upkeep.upsert_item_mapping(spark, data_dir),
        reference_revised_mapping(data_dir),
    )


def test_upsert_ignores_late_arriving_older_revision(spark, tmp_path):
    for run, day in enumerate((5, 2, 5)):
        files = [
            make_file_row(
                f"day{day}.csv",
                to_csv_bytes(
                    schema.ITEM_MAPPING, [make_mapping_row("rice", f"of day {day}")]
                ),
                day,
            )
        ]
        data_dir = write_tables(
            tmp_path / f"in{run}",
            item_mapping=[make_mapping_row("rice")],
            mapping_files=files,
        )
        rows = collect_rows(
            mapping_upkeep.upsert_item_mapping(spark, data_dir, tmp_path / "out")
        )
        assert [(row["item_name_standard"], row["file_path"]) for row in rows] == [
            ("of day 5", "day5.csv")
        ]


def test_mapping_change_impact(spark, data_dir, tmp_path):
    mapping = [
        dict(zip(schema.MAPPING_COLUMNS, row))
        for row in reference_revised_mapping(data_dir)
    ]
    old_totals = compute_totals_by(data_dir, KEYS)
    new_totals = compute_totals_by(
        copy_tables_with_overrides(data_dir, tmp_path, item_mapping=mapping), KEYS
    )
    expected = []
    for key in {*old_totals, *new_totals}:
        (old_lines, old_amount), (new_lines, new_amount) = (
            old_totals[key],
            new_totals[key],
        )
        if old_totals[key] != new_totals[key]:
            change_type = (
                "added" if not old_lines else "removed" if not new_lines else "restated"
            )
            expected.append(
                (*key, change_type, old_lines, new_lines, old_amount, new_amount)
            )
    assert_rows(mapping_upkeep.mapping_change_impact(spark, data_dir), expected)


def test_exam_file_features_match_equivalent_table_rows(spark, data_dir, tmp_path):
    required_columns = (*schema.EXAM_NUMERIC_COLUMNS, *schema.EXAM_CATEGORICAL_COLUMNS)
    paths, records = [], []
    for file, row in iter_file_records(
        data_dir, "exam_files", schema.EXAM_TEST, "utf-8-sig", required_columns
    ):
        scores = {
            name: number(row[name])
            for name in (*schema.EXAM_NUMERIC_COLUMNS, schema.EXAM_TARGET)
        }
        scores = {
            name: None if score is None else float(score)
            for name, score in scores.items()
        }
        records.append({**row, **scores, "row_id": len(paths)})
        paths.append(file["file_path"])
    vectors = run_sql(
        FEATURE_VECTORS_SQL,
        copy_tables_with_overrides(data_dir, tmp_path / "in", exam_test=records),
    ).to_pylist()
    expected = [
        {**row, "file_path": paths[row["row_id"]]}
        for row in vectors
        if row["split_name"] == "test"
    ]

    def normalize_rows(rows):
        return sorted(
            (
                row["file_path"],
                np.round(row["features"], 8).tolist(),
                str(row["math_score"]),
            )
            for row in rows
        )

    assert normalize_rows(
        collect_rows(features.apply_saved_preprocessor(spark, data_dir, tmp_path))
    ) == normalize_rows(expected)
    assert pq.read_table(tmp_path / "rejected_rows").num_rows == len(records) - len(
        expected
    )


def test_forecast_from_deliveries_matches_forecast_spend_on_merged_tables(
    spark, sample_dir, tmp_path
):
    def normalize_date(text):
        for date_format in ("%m/%d/%Y", "%d/%m/%Y"):
            with contextlib.suppress(TypeError, ValueError):
                return datetime.strptime(text, date_format).date().isoformat()
        return text

    lines = read_rows(sample_dir, "purchase_lines") + reference_exported_lines(
        sample_dir
    )
    all_lines_dir = copy_tables_with_overrides(
        sample_dir, tmp_path / "all", purchase_lines=lines
    )
    corrected_lines = run_sql(CORRECTED_LINES_SQL, all_lines_dir).to_pylist()
    merged_dir = write_tables(
        tmp_path / "merged",
        purchase_lines=[
            {**row, "booking_date": normalize_date(row["booking_date"])}
            for row in corrected_lines
        ],
        item_mapping=[
            dict(zip(schema.MAPPING_COLUMNS, row))
            for row in reference_revised_mapping(sample_dir)
        ],
        approved_categories=[
            {"category_id": row[-1]} for row in reference_workbook_rows(sample_dir)
        ],
    )
    result = planning.forecast_from_deliveries(
        spark, sample_dir, tmp_path / "out"
    ).toArrow()
    expected = forecasting.forecast_spend(spark, merged_dir).drop("unique_id").toArrow()
    assert expected.num_rows > 0
    assert_same_table(result.select(expected.column_names), expected)
    totals_sql = f"{SERIES_CTES} SELECT {KEYS}, count(*), sum(gross_amount) FROM daily GROUP BY ALL"
    actual_totals = result.select([*schema.SERIES_KEYS, "no_of_days", "history_amount"])
    assert {tuple(row.values()) for row in actual_totals.to_pylist()} <= {
        tuple(row.values()) for row in run_sql(totals_sql, merged_dir).to_pylist()
    }
    for name in ("rejected_files", "undated_lines", "actuals"):
        assert pq.read_table(tmp_path / "out" / name).num_rows
