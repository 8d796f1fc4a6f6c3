"""Tests for curation rules, CSV reading and writing, and the salted join."""

import csv
import itertools
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from spendcast import schema
from spendcast.operators.curation import ingest
from spendcast.operators.joins import (
    _find_hot_keys,
    fits_broadcast,
    join_lookup,
    join_null_safe,
)
from spendcast.plans.audits import repeated_lines
from spendcast.plans.features import prepare_features
from spendcast.plans.ingestion import (
    curate_purchases,
    quarantine_bad_lines,
    run_ingestion,
)
from spendcast.plans.inputs import Purchases, get_purchase_paths
from spendcast.schema import InputError
from spendcast.sources.sinks import read_written_csv, write_csv
from spendcast.sources.sizes import get_plan_size_bytes
from spendcast.sources.staging import materialize
from spendcast.sources.tables import read_table, scan_csv
from tests.support import (
    assert_same_table,
    to_csv_bytes,
    create_df,
    make_purchase_line,
    make_mapping_row,
    read_rows,
    collect_rows,
    write_purchases,
)


@pytest.mark.parametrize(
    ("item", "mapping", "copies"),
    [
        (" RICE\xa0", [make_mapping_row("Rice")], 1),
        (
            "rice",
            [make_mapping_row("rice"), make_mapping_row(" Rice", "RICE", "0.0", "1.0")],
            1,
        ),
        ("rice", [make_mapping_row("rice"), make_mapping_row("rice", "basmati")], 2),
        (
            "rice",
            [
                make_mapping_row("rice", flag="1"),
                make_mapping_row("rice", category_id="2"),
                make_mapping_row("ric"),
            ],
            0,
        ),
        (
            "rice",
            [
                make_mapping_row("rice"),
                make_mapping_row("other", flag=None, category_id=None),
            ],
            1,
        ),
        (None, [make_mapping_row(None), make_mapping_row("")], 1),
    ],
)
def test_curated_row_count_per_purchase_line(spark, tmp_path, item, mapping, copies):
    data_dir = write_purchases(
        tmp_path,
        [make_purchase_line(None, None, item, category_id="unlisted")],
        item_mapping=mapping,
    )
    assert Purchases.in_folder(spark, data_dir).curated().count() == copies


def test_name_fixes_apply_case_insensitively(spark, tmp_path):
    raw = Purchases.in_folder(
        spark, write_purchases(tmp_path, [make_purchase_line("2024-01-01", item="Ice")])
    )
    fixes_df = create_df(spark, wrong_name=["ICE "], right_name=["Rice"])
    assert raw.curated().count() == 0
    assert [
        row["item_name"]
        for row in collect_rows(
            ingest(raw.lines, raw.mapping, raw.categories, fixes_df)
        )
    ] == ["rice"]


def test_csv_and_parquet_inputs_give_same_result(spark, small_dir, tmp_path):
    tables = (schema.PURCHASE_LINES, schema.ITEM_MAPPING, schema.APPROVED_CATEGORIES)
    rows_by_table = {table.name: read_rows(small_dir, table.name) for table in tables}
    for table in tables:
        # Empty strings in CSV are read as null, so replace them with null in both inputs.
        for row in rows_by_table[table.name]:
            row.update({column: None for column, value in row.items() if value == ""})
        (tmp_path / f"{table.name}.csv").write_bytes(
            to_csv_bytes(table, rows_by_table[table.name])
        )
    parquet_dir = write_purchases(
        tmp_path / "tables", rows_by_table.pop("purchase_lines"), **rows_by_table
    )
    assert_same_table(
        curate_purchases(spark, tmp_path).toArrow(),
        curate_purchases(spark, parquet_dir).toArrow(),
    )


def test_csv_columns_are_resolved_by_name(spark, tmp_path):
    path = tmp_path / "categories.csv"
    path.write_bytes(
        '\N{BYTE ORDER MARK}"CategoryID",Note,Category\r\n007,x,"Thé, ""vert"""\r\n\r\nNA,y\r\n'.encode()
    )
    assert collect_rows(read_table(spark, path, schema.APPROVED_CATEGORIES)) == [
        {"category": 'Thé, "vert"', "category_id": "007"},
        {"category": None, "category_id": None},
    ]


def test_reads_csv_directory_with_mixed_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Category,CategoryID\nFish,1\n")
    (tmp_path / "b.csv").write_text("Note,CategoryID,Category\nx,2,Fowl\n")
    rows = read_table(spark, tmp_path, schema.APPROVED_CATEGORIES).collect()
    assert sorted(map(tuple, rows)) == [("Fish", "1"), ("Fowl", "2")]
    (tmp_path / "c.csv").write_text("Category\nFruit\n")
    with pytest.raises(InputError, match=r"c\.csv.*CategoryID"):
        read_table(spark, tmp_path, schema.APPROVED_CATEGORIES)


def test_reads_mixed_headers_regardless_of_file_size(spark, tmp_path):
    (tmp_path / "large.csv").write_text(
        '\n"Two\nlines",CategoryID,Category\n' + '"x\ny",2,Fowl\n' * 20_000
    )
    (tmp_path / "small.csv").write_text(
        "Category,CategoryID,Category\nFish,1,ignored\n"
    )
    (tmp_path / "empty.csv").touch()
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    rows = read_table(session, tmp_path, schema.APPROVED_CATEGORIES).collect()
    assert Counter(map(tuple, rows)) == {("Fish", "1"): 1, ("Fowl", "2"): 20_000}


def test_csv_without_multiline_fields_is_split_across_partitions(spark, tmp_path):
    path = tmp_path / "lines.csv"
    path.write_bytes(
        to_csv_bytes(
            schema.PURCHASE_LINES, [make_purchase_line(None, 1, 'Crème, 9"')] * 2000
        )
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    lines_df = read_table(session, path, schema.PURCHASE_LINES)
    assert lines_df.groupBy("item_name").count().collect() == [('Crème, 9"', 2000)]
    assert lines_df.selectExpr("spark_partition_id()").distinct().count() > 2


def test_scan_csv_infers_types(spark, tmp_path):
    (tmp_path / "a.csv").write_text('n,x,t\n1,1.5,"a,b"\n')
    assert scan_csv(spark, tmp_path / "a.csv").dtypes == [
        ("n", "int"),
        ("x", "double"),
        ("t", "string"),
    ]


def test_input_error_names_missing_file_or_column(spark, small_dir, tmp_path):
    lines_path, mapping_path, categories_path = get_purchase_paths(spark, small_dir)
    with pytest.raises(InputError, match="item_mapping.*nowhere.csv"):
        run_ingestion(
            spark,
            lines_path,
            tmp_path / "nowhere.csv",
            categories_path,
            tmp_path / "out",
        )
    (tmp_path / "short.csv").write_text("Category\nFish\n")
    with pytest.raises(InputError, match="CategoryID"):
        run_ingestion(
            spark, lines_path, mapping_path, tmp_path / "short.csv", tmp_path / "out"
        )
    pq.write_table(
        pq.read_table(lines_path).drop_columns("gross_amount"),
        tmp_path / "short.parquet",
    )
    with pytest.raises(InputError, match="gross_amount"):
        run_ingestion(
            spark,
            tmp_path / "short.parquet",
            mapping_path,
            categories_path,
            tmp_path / "out",
        )


def test_rerun_overwrites_curated_output(spark, tmp_path):
    output_dir = tmp_path / "new" / "curated"
    for count in (3, 1):
        data_dir = write_purchases(
            tmp_path / f"in{count}",
            [make_purchase_line("2024-01-01", hotel='Zoë, "B"\nInn')] * count,
        )
        assert run_ingestion(
            spark, *get_purchase_paths(spark, data_dir), output_dir.parent
        ) == str(output_dir)
    written_rows = [
        row
        for part in output_dir.glob("*.csv")
        for row in csv.DictReader(part.open(encoding="utf-8", newline=""))
    ]
    assert [row["property_name"] for row in written_rows] == ['Zoë, "B"\nInn']


def test_refuses_to_overwrite_directory_not_written_by_a_job(
    spark, small_dir, tmp_path
):
    (tmp_path / "curated").mkdir()
    (tmp_path / "curated" / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        curate_purchases(spark, small_dir, tmp_path)
    assert (tmp_path / "curated" / "notes.txt").exists()


def test_trimmed_strings_round_trip_through_csv(spark, tmp_path):
    tokens = ["", '"', ",", "\n", "\r\n", "\r", "\\", "é", "#", " ", "NA", "null"]
    values = [
        None,
        *sorted(
            {"".join(parts).strip() for parts in itertools.product(tokens, repeat=3)}
        ),
    ]
    table = pa.table({"a": values, "b": values[::-1], "c": values})
    df = spark.createDataFrame(table)
    assert_same_table(
        read_written_csv(spark, write_csv(df, str(tmp_path)), df.schema).toArrow(),
        table,
    )


def test_union_of_quarantined_and_accepted_lines_equals_input(
    spark, awkward_dir, tmp_path
):
    quarantined_count = quarantine_bad_lines(spark, awkward_dir, tmp_path).count()
    partitions = [
        pq.read_table(tmp_path / "lines" / f"verdict={verdict}")
        for verdict in ("quarantined", "accepted")
    ]
    assert partitions[0].num_rows == quarantined_count
    combined = pa.concat_tables(partitions).drop_columns("faults")
    assert_same_table(combined, pq.read_table(f"{awkward_dir}/purchase_lines.parquet"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(shuffling_spark, how):
    key_expr = "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id) END AS key"
    df = shuffling_spark.range(9000).selectExpr("id", key_expr)
    lookup_df = create_df(
        shuffling_spark, key=["hot", "hot", None, "1", "absent"], value=[1, 2, 3, 4, 5]
    )
    salted_df = join_lookup(df, lookup_df, "key", ["id"], how)
    assert_same_table(
        salted_df.toArrow(), join_null_safe(df, lookup_df, "key", how).toArrow()
    )


@pytest.mark.parametrize(
    ("day", "input_partitions"),
    [("id % 1500", 1), ("7", 60)],
    ids=["many days", "exact copies"],
)
def test_hot_key_is_spread_across_partitions(spark, day, input_partitions):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    df = session.range(0, 6000, 1, input_partitions).selectExpr(
        "IF(id < 0, '', 'hot') AS key", f"{day} AS day"
    )
    joined_df = join_lookup(df, create_df(session, key=["hot", "cold"]), "key", ["day"])
    partition_sizes = Counter(joined_df.selectExpr("spark_partition_id()").collect())
    assert sum(partition_sizes.values()) == 6000
    assert max(partition_sizes.values()) < 6000 / 3


def test_hundreds_of_hot_keys_are_all_salted(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 2000)
    df = session.range(2_000_000).selectExpr("id % 200 AS key")
    salt_counts = [row["_salts"] for row in _find_hot_keys(df, "key").collect()]
    assert len(salt_counts) == 200 and min(salt_counts) >= 40


def test_join_skewed_on_both_sides_emits_each_pair_once(shuffling_spark):
    df = shuffling_spark.range(600).selectExpr(
        "IF(id % 3 = 0, NULL, id) AS key", "id AS row_no"
    )
    lookup_df = shuffling_spark.range(60_000).selectExpr(
        "IF(id % 2 = 0, NULL, id) AS key", "id AS match_no"
    )
    joined_df = join_lookup(df, lookup_df, "key", ["row_no"], many=True)
    checksum_exprs = ("count(*)", "sum(hash(key, row_no, match_no))")
    assert (
        joined_df.selectExpr(*checksum_exprs).first()
        == join_null_safe(df, lookup_df, "key").selectExpr(*checksum_exprs).first()
    )
    assert joined_df.columns == ["key", "row_no", "match_no"]


def test_one_to_many_fan_out_is_spread_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    single_row_df = session.range(1).toDF("key")
    lookup_df = session.range(400_000).selectExpr("0L AS key", "id")
    joined_df = join_lookup(single_row_df, lookup_df, "key", ["key"], many=True)
    partition_sizes = [
        count
        for _, count in joined_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 400_000 and max(partition_sizes) < 400_000 / 3


def test_lookup_is_not_broadcast_when_uncompressed_size_exceeds_threshold(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")
    keys_df = session.range(5000).selectExpr("xxhash64(id) AS key")
    small_df, large_df = (
        materialize(keys_df.selectExpr("key", f"repeat('x', {width}) AS note"))
        for width in (1, 1000)
    )
    assert (
        get_plan_size_bytes(large_df) < 100_000
        and fits_broadcast(small_df)
        and not fits_broadcast(large_df)
    )
    joined_df = join_lookup(keys_df, large_df, "key", ["key"], "left")
    assert (
        "ShuffledHashJoin" in joined_df._jdf.queryExecution().executedPlan().toString()
    )
    assert joined_df.filter("note IS NOT NULL").count() == 5000
