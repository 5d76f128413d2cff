"""Tests for file sources (patterns and formats) and namespace table storage."""

from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarnworks.films.load import catalogue_source
from tarnworks.lake.feeds import build_feed_source
from tarnworks.operators.constants import constant_table
from tarnworks.session import get_shared_folder
from tarnworks.sources import storage
from tarnworks.sources.csv_files import parse_by_header
from tarnworks.sources.dated_folders import read_days
from tarnworks.sources.files import Source, read_by_suffix, read_source
from tarnworks.sources.incremental import append_new_rows
from tarnworks.sources.namespace import Namespace
from tests.compare import assert_same_rows
from tests.files import write_rows, write_text


@pytest.fixture
def note_schema(spark):
    return StructType.fromDDL("id bigint, note string")


def test_join_path_treats_leading_slash_as_relative():
    assert (
        storage.join_path("gs://lake/raw/", "/films.csv") == "gs://lake/raw/films.csv"
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "gs://work"}, sparkContext=context
    )
    assert get_shared_folder(session) == "gs://work"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_csv_preserves_nulls_empty_strings_and_quoted_text(
    spark, tmp_path, note_schema, ending
):
    lines = ["id,note", "1,", '2,""', '3," a,""b""\\"', '4,"two\nlines"', "5,null", ""]
    write_text(tmp_path / "notes.csv", ending.join(lines))
    df = read_source(spark, Source("notes", str(tmp_path), "notes.csv", note_schema))
    expected = [(1, None), (2, ""), (3, ' a,"b"\\'), (4, "two\nlines"), (5, "null")]
    assert_same_rows(df.collect(), expected)


def test_format_is_inferred_from_file_extension(spark, tmp_path, note_schema):
    root = tmp_path / "odd [name]"
    write_text(root / "a.csv", "id,note\n1,x\n")
    write_text(root / "a.json", '{"id": 2, "note": ""}\n')
    df = read_by_suffix(spark, str(root), ["*.csv", "*.json", "*.parquet"], note_schema)
    assert_same_rows(df.collect(), [("csv", 1, "x"), ("json", 2, "")])
    with pytest.raises(ValueError, match="cannot tell the format of 'a.xml'"):
        read_by_suffix(spark, str(root), ["a.xml"], note_schema)


def test_missing_root_or_required_file_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no films.csv"):
        read_source(spark, catalogue_source(str(tmp_path), "films"))
    with pytest.raises(FileNotFoundError, match="read_sales_stores"):
        read_source(spark, build_feed_source(str(tmp_path), "sales_stores"))


def test_reads_only_files_matching_pattern(spark, tmp_path):
    folder = tmp_path / "sales_stores/year=2026/month=01/day=5"
    unmatched = [
        "a.parquet.tmp",
        "old/a.parquet",
        "hour=3/a.parquet",
        "old.parquet/a.parquet",
    ]
    for row_id, name in enumerate(["a.parquet", *unmatched, "../a.parquet"]):
        write_rows(folder / name, "sales_stores", [{"id": row_id}])
    df = read_source(spark, build_feed_source(str(tmp_path), "sales_stores"))
    assert_same_rows(
        df.select("id", "year", "month", "day").collect(), [(0, 2026, 1, 5)]
    )


def test_read_days_prunes_partitions_outside_date_range(spark, tmp_path):
    days = [
        ("2025", "12", "28"),
        ("2025", "12", "29"),
        ("2026", "01", "01"),
        ("2026", "1", "4"),
    ]
    for row_id, (year, month, day) in enumerate(
        [*days, ("2026", "1", "5"), ("2025", "1", "1")]
    ):
        path = tmp_path / f"sales_website/year={year}/month={month}/day={day}/a.parquet"
        write_rows(path, "sales_website", [{"id": row_id}])
    feed = build_feed_source(str(tmp_path), "sales_website")
    week_df = read_days(spark, feed, date(2025, 12, 29), date(2026, 1, 4))
    expected = [(1, date(2025, 12, 29)), (2, date(2026, 1, 1)), (3, date(2026, 1, 4))]
    assert_same_rows(week_df.select("id", "landed_day").collect(), expected)
    assert len(week_df.inputFiles()) == 3
    assert read_days(spark, feed, date(2026, 1, 5), date(2026, 3, 1)).count() == 1
    assert read_days(spark, feed, date(2030, 1, 1), date(2030, 1, 2)).isEmpty()


def test_malformed_csv_gets_partition_values_from_path(spark, tmp_path):
    for folder in ("store=007", "store=a b", "store=007/old", "copy/store=007"):
        write_text(tmp_path / folder / "a.csv", 'whatever\n1,x\nseven,""\n1,2,3\n')
    schema = StructType.fromDDL("id int, note string, store string")
    df = read_source(
        spark, Source("notes", str(tmp_path), "store=*/*.csv", schema, untidy=True)
    )
    expected = [
        (*row, store) for store in ("007", "a b") for row in [(1, "x"), (None, None)]
    ]
    assert_same_rows(df.collect(), expected)


def test_header_names_are_made_unique(spark):
    body = "Route ID,routeID,,a.b\n007,2,3,4"
    files_df = constant_table(spark, [("r.csv", body)], "file_path string, body string")
    expected = {"route_id": "007", "route_id_2": "2", "column_3": "3", "a.b": "4"}
    assert parse_by_header(files_df, "r.csv").first().asDict() == expected


def test_replaced_table_is_visible_to_sql_and_later_sessions(
    spark, target, open_namespace
):
    target.replace("numbers", spark.range(3))
    previous_df = target.table("numbers")
    target.replace("numbers", spark.range(5))
    target.stage("numbers", spark.range(7))
    assert spark.sql(f"SELECT * FROM {target.name}.numbers").count() == 5
    assert open_namespace().table("numbers").count() == 5
    assert previous_df.count() == 3
    assert len(target.superseded_folders("numbers")) == 1
    target.replace("numbers", spark.range(1).toDF("renamed"))
    assert target.table("numbers").columns == ["renamed"]


@pytest.mark.parametrize("slice_by", [[], ["day"]], ids=str)
def test_reader_with_separate_catalog_sees_each_table_version(
    spark, open_namespace, slice_by
):
    writer = open_namespace()
    reader = open_namespace()
    for size in (3, 9):
        writer.replace(
            "numbers", spark.range(size).withColumn("day", F.col("id") % 2), slice_by
        )
        assert reader.table("numbers").count() == size
    writer.append("numbers", spark.range(1).withColumn("day", F.lit(7)))
    assert reader.table("numbers").count() == 10


def test_partitioned_table_is_complete_at_each_publish_step(spark, target, monkeypatch):
    def make_df(size):
        return spark.range(size).withColumn("day", F.col("id") % 2)

    def sql_spy(statement, original_sql=spark.sql):
        original_sql(statement)
        row_counts.append(spark.table(target.qualified("days")).count())

    row_counts = []
    target.replace("days", make_df(10), ["day"])
    monkeypatch.setattr(spark, "sql", sql_spy)
    target.replace("days", make_df(4), ["day"])
    assert row_counts == [10, 4]


def test_namespace_modifies_only_its_own_tables(spark, target):
    spark.range(2).write.saveAsTable(target.qualified("managed"))
    with pytest.raises(ValueError, match="left alone"):
        target.replace("managed", spark.range(9))
    assert spark.table(target.qualified("managed")).count() == 2
    with pytest.raises(ValueError, match="already exists at"):
        Namespace(spark, target.name, f"{target.root}_elsewhere")
    with pytest.raises(ValueError, match="no valid name"):
        target.replace("../outside", spark.range(1))
    target.replace("whole", spark.range(2).withColumn("day", F.lit(1)))
    with pytest.raises(ValueError, match="not stored in slices"):
        target.replace_slices("whole", target.table("whole"), ["day"])


def test_partition_from_interrupted_write_is_not_duplicated(spark, target):
    batch_df = constant_table(spark, [("a", date(2026, 1, 1))], "note string, day date")
    empty_version = target.stage("notes", batch_df.limit(0), ["day"])
    target.publish(empty_version)
    batch_df.write.mode("append").partitionBy("day").parquet(empty_version.folder)
    restarted = Namespace(spark, target.name, target.root)
    assert append_new_rows(restarted, "notes", batch_df, "day") == 0
    assert restarted.table("notes").count() == 1


@pytest.mark.parametrize(
    "limits", [{}, {"SMALL_BATCH_ROWS": 0}, {"MAX_LISTED_SLICES": 1}], ids=str
)
def test_append_new_rows_skips_duplicates(
    spark, target, open_namespace, monkeypatch, limits
):
    for name, value in limits.items():
        monkeypatch.setattr(f"tarnworks.sources.incremental.{name}", value)

    def make_batch(*rows):
        return constant_table(spark, rows, "note string, day date")

    initial_rows = [("a", date(2026, 1, 1)), (None, date(2026, 1, 1)), (None, None)]
    assert (
        append_new_rows(
            target, "notes", make_batch(*initial_rows, *initial_rows), "day"
        )
        == 3
    )
    reopened = open_namespace()
    assert (
        append_new_rows(
            reopened, "notes", make_batch(*initial_rows, ("a", None)), "day"
        )
        == 1
    )
    assert append_new_rows(reopened, "notes", make_batch(), "day") == 0
    assert_same_rows(reopened.table("notes").collect(), [*initial_rows, ("a", None)])
