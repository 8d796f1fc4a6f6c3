"""Test the split-based CSV reader against Python's csv module, which reads each file sequentially."""

import csv
import gzip
import io
import os
import random
import subprocess
import sys
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spendcast import schema
from spendcast.plans.ingestion import active_item_mapping, read_history_export
from spendcast.schema import InputError
from spendcast.sources.csv_scan import read_csv
from spendcast.sources.csv_splits import (
    LineBlock,
    SplitParser,
    parse_columns,
    parse_records,
)
from spendcast.sources.tables import read_table
from tests.support import (
    to_csv_bytes,
    make_purchase_line,
    make_mapping_row,
    collect_rows,
    write_purchases,
)

CSV_FRAGMENTS = [
    '"',
    '"',
    '""',
    ",",
    ",",
    "\n",
    "\n",
    "\r\n",
    "\r",
    "a",
    " ",
    "\\",
    "é",
    "\0",
    "\ufeff",
    "a long stretch",
]
csv_text_strategy = st.lists(st.sampled_from(CSV_FRAGMENTS), max_size=40).map("".join)


def reference_records(text):
    return list(filter(None, csv.reader(io.StringIO(text, newline=""))))


def ends_quoted(text):
    return reference_records(f"{text}\nend")[-1] != ["end"]


def to_line_block(data):
    return LineBlock(
        data, np.flatnonzero(np.frombuffer(data, np.uint8) == ord("\n")) + 1
    )


def exported(cells):
    """Format a CSV record, quoting cells only where required so that inch marks stay unescaped."""
    quote_flags = (cell.startswith('"') or set(cell) & set(",\r\n") for cell in cells)
    return ",".join(
        f'"{cell.replace('"', '""')}"' if needs_quotes else cell
        for cell, needs_quotes in zip(cells, quote_flags)
    )


def session_with_split_size(spark, split_bytes):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    session.conf.set("spark.sql.files.openCostInBytes", split_bytes)
    # Cap the partition count so that several splits share a task. This also keeps tests with hundreds of splits fast.
    session.conf.set("spark.sql.files.maxPartitionNum", 6)
    return session


def count_nonempty_partitions(df):
    return df.selectExpr("spark_partition_id()").distinct().count()


@settings(deadline=None, max_examples=500)
@given(csv_text_strategy, st.booleans())
def test_quote_state_matches_reference_at_every_line_end(text, starts_quoted):
    block = to_line_block(f"{text}\n".encode())
    prefixes = [
        ('"x' if starts_quoted else "") + block.data[:end].decode()
        for end in block.ends
    ]
    assert block.end_quoted(starts_quoted).tolist() == list(map(ends_quoted, prefixes))


@settings(deadline=None, max_examples=300)
@given(st.lists(csv_text_strategy, min_size=1, max_size=4))
def test_head_records_and_tail_reconstruct_split(blocks):
    parser, blocks = SplitParser(False), [f"{text}\n".encode() for text in blocks]
    records = [parser.advance(to_line_block(block)) for block in blocks]
    assert b"".join([parser.head or b"", *records, parser.tail]) == b"".join(blocks)
    assert not any(
        ends_quoted(part.decode()) for part in (parser.head or b"", *records)
    )
    assert parser.head is None or parse_records(parser.head, "UTF-8")


@settings(deadline=None, max_examples=1000)
@given(csv_text_strategy.filter(lambda text: not ends_quoted(text)))
def test_parse_columns_matches_reference(text):
    records = reference_records(text)
    num_columns = len(records[0]) if records else 1
    column_indices = [num_columns - 1, -1, 0]
    columns = parse_columns(
        f"{text}\n".encode() * 20, "UTF-8", column_indices, num_columns
    )
    expected = [
        tuple(map(dict(enumerate(record)).get, column_indices)) for record in records
    ] * 20
    assert list(zip(*(column.to_pylist() for column in columns))) == expected


@pytest.mark.parametrize(
    ("split_bytes", "edge_bytes"), [(23, 1 << 20), (101, 8), (1 << 20, 1 << 20)]
)
def test_records_are_independent_of_split_boundaries(
    spark, tmp_path, split_bytes, edge_bytes
):
    rng = random.Random(split_bytes)
    expected = Counter()
    headers = {
        "a.csv": ["x", "y", "z"],
        "b c%.csv": ["two\nlines", "z", "x", "x"],
        "d.csv.gz": ["x"],
    }
    for name, header in headers.items():
        lengths = [len(header) + rng.choice([-1, 1, *[0] * 30]) for _ in range(80)]
        records = [
            [
                "".join(rng.choices(CSV_FRAGMENTS, k=rng.randrange(6)))
                for _ in range(size)
            ]
            for size in lengths
        ]
        records[40] = ["many\nlines\n" * 60] * len(header)
        text = "\r\n" * 30 + rng.choice(["\n", "\r\n", "\n\n"]).join(
            map(exported, [header, *records])
        )
        (tmp_path / name).write_bytes(
            gzip.compress(text.encode()) if name.endswith(".gz") else text.encode()
        )
        column_indices = [
            header.index(column) if column in header else -1 for column in "xz"
        ]
        expected.update(
            tuple(map(dict(enumerate(record)).get, column_indices))
            for record in reference_records(text)[1:]
        )
    df = read_csv(
        session_with_split_size(spark, split_bytes),
        tmp_path,
        ["x"],
        ["absent", "z"],
        edge_bytes=edge_bytes,
    )
    assert df.columns == ["x", "z"]
    assert Counter(map(tuple, df.collect())) == expected


def test_large_history_with_line_breaks_and_inch_marks_is_read_in_parallel(
    spark, tmp_path
):
    record = '2024-01-01,1,12" pans,1,Zoë,"a\nb",12" pan,C,NA\n'.encode("latin-1")
    (tmp_path / "history_export.csv").write_bytes(
        to_csv_bytes(schema.PURCHASE_LINES, []) + record * 5000
    )
    history_df = read_history_export(session_with_split_size(spark, 10_000), tmp_path)
    expected_row = (
        "2024-01-01",
        1,
        '12" pans',
        "1",
        "Zoë",
        "a\nb",
        '12" pan',
        "C",
        None,
    )
    assert Counter(map(tuple, history_df.collect())) == {expected_row: 5000}
    assert count_nonempty_partitions(history_df) >= 6


def test_files_in_same_directory_are_parsed_independently(spark, tmp_path):
    record = b'2024-01-01,1,12" pans,1,P,"a\nb",12" pan,C,1\n'
    (tmp_path / "a.csv").write_bytes(to_csv_bytes(schema.PURCHASE_LINES, []) + record)
    (single_file_row,) = collect_rows(
        read_table(spark, tmp_path, schema.PURCHASE_LINES)
    )
    (tmp_path / "b.csv").write_bytes(
        to_csv_bytes(
            schema.PURCHASE_LINES, [make_purchase_line("2024-02-02", item="two\nlines")]
        )
    )
    all_rows = collect_rows(read_table(spark, tmp_path, schema.PURCHASE_LINES))
    assert (
        single_file_row["item_name"] == "a\nb"
        and single_file_row in all_rows
        and len(all_rows) == 2
    )


def test_large_mapping_is_read_in_parallel_with_same_parsing_rules(spark, tmp_path):
    mapping = [
        make_mapping_row(f'{size}" crêpe pan', f'pan,\r\n{size}"')
        for size in range(3000)
    ]
    records = [
        list(map(schema.ITEM_MAPPING.header, schema.MAPPING_COLUMNS)),
        *(list(row.values()) for row in mapping),
    ]
    data_dir = write_purchases(tmp_path, None, item_mapping=None)
    path = tmp_path / "item_mapping.csv"
    path.write_bytes(
        "\r\n".join(exported(cells[::-1]) for cells in records).encode("latin-1")
    )
    session = session_with_split_size(spark, 10_000)
    assert (
        count_nonempty_partitions(read_table(session, path, schema.ITEM_MAPPING)) >= 6
    )
    active_rows = (
        active_item_mapping(session, data_dir)
        .select("item_name", "item_name_standard", "approved")
        .collect()
    )
    assert sorted(active_rows) == sorted(
        (row["item_name"], row["item_name_standard"], True) for row in mapping
    )


def test_splits_are_unaffected_by_later_config_changes(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x\n" + '"a\nb\nc"\n' * 1000)
    session = session_with_split_size(spark, 999)
    df = read_csv(session, tmp_path, ["x"])
    session.conf.set("spark.sql.files.maxPartitionBytes", 500)
    assert df.sparkSession is session and df.groupBy("x").count().collect() == [
        ("a\nb\nc", 1000)
    ]


def test_workers_do_not_need_package_installed(tmp_path):
    (tmp_path / "a.csv").write_text('x\n"a\nb"\nc\n')
    script = f"""
import sys
sys.path.insert(0, {str(Path(schema.__file__).parents[1])!r})
from spendcast.session import local_session
from spendcast.sources.csv_scan import read_csv
spark = local_session(1, memory="1g", settings={{"spark.checkpoint.dir": "shared"}})
print(sorted(row.x for row in read_csv(spark, "a.csv", ["x"], edge_bytes=1).collect()))
"""
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    stdout = subprocess.check_output(
        [sys.executable, "-c", script], cwd=tmp_path, env=env, text=True
    )
    assert stdout.splitlines()[-1] == str(["a\nb", "c"])


def test_unterminated_quote_raises_error_with_file_name(spark, tmp_path):
    # The file is corrupted on purpose.
    (tmp_path / "cut.csv").write_text('x\nwhole\n"cut\noff')
    with pytest.raises(InputError, match=r"cut\.csv ends within a quoted cell"):
        read_csv(spark, tmp_path, ["x"])
