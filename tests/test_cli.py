"""Test the CLI end to end, from source files to tables queryable with SQL."""

import uuid
from datetime import date, datetime

import pytest

from tarnworks.cli import main
from tests.files import make_empty_lake, write_rows, write_text

# Synthetic catalogue. The second film has no original title, so it fails a not-null data test.
CATALOGUE = {
    "films.csv": (
        "id,title,original_title,original_language,overview,release_date,genre_ids,popularity\n"
        '1,Crag,Crag,en,"A rope,\nand a ""summit"".",1994-2-3,"[1, 2]",3.5\n'
        "2,Scree,,en,Loose stones.,2014,[1],\n"
    ),
    "genres.csv": "id,name\n1,Drama\n",
    "languages.csv": "alpha2,English\nen,English\n",
}


@pytest.fixture
def prefix():
    return f"cli_{uuid.uuid4().hex}"


@pytest.fixture
def run(spark, tmp_path, prefix):
    for name, text in CATALOGUE.items():
        write_text(tmp_path / name, text)
    common_args = ["--warehouse", str(tmp_path / "warehouse"), "--prefix", prefix]
    return lambda *args: main([*common_args, *map(str, args)])


def test_film_chain_builds_dashboard_from_source_files(spark, run, tmp_path, prefix):
    run("film-chain", "--source-root", tmp_path)
    film = spark.table(f"{prefix}_film_transform.map_genres").first()
    assert (film.overview, film.genre_name) == (
        'A rope,\nand a "summit".',
        ["Drama", None],
    )
    cards = spark.table(f"{prefix}_film_transform.dashboard_headline_cards").first()
    assert (cards.dated_films, cards.peak_month, cards.language_count) == (
        1,
        "February",
        1,
    )


def test_strict_run_exits_and_reports_failed_data_test(run, tmp_path):
    with pytest.raises(
        SystemExit, match=r"read_films failed not_null\(original_title\)"
    ):
        run("film-load", "--source-root", tmp_path, "--strict")


def test_report_table_is_named_after_its_job(spark, run, odd_dir, prefix):
    run("report", "films.dashboard.release_seasonality", "--tables", odd_dir)
    assert spark.table(f"{prefix}_reports.release_seasonality").count() == 12
    with pytest.raises(SystemExit, match="there is no job films.nothing"):
        run("report", "films.nothing", "--tables", odd_dir)


def test_hourly_load_requires_valid_feed_for_source(spark, run, tmp_path, prefix):
    partition_dir = tmp_path / "social_posts/feed=photos/year=2026/month=1/day=5"
    write_rows(partition_dir / "a.parquet", "social_posts", [{"id": 1}])
    args = (
        "hourly-load",
        "--source-root",
        tmp_path,
        "--source",
        "social_posts",
        "--run-number",
        7,
    )
    with pytest.raises(SystemExit, match="--feed must be one of careers, friends"):
        run(*args)
    run(*args, "--feed", "photos")
    assert (
        spark.table(f"{prefix}_hourly_load.read_social_posts_photos").first().run_number
        == 7
    )
    write_rows(partition_dir / "b.parquet", "social_posts", [{"id": 2}])
    run(*args, "--feed", "photos")
    run("hourly-compact", "--table", "read_social_posts_photos")
    compacted_df = spark.table(f"{prefix}_hourly_load.read_social_posts_photos")
    assert (compacted_df.count(), len(compacted_df.inputFiles())) == (2, 1)


def test_hourly_chain_runs_end_to_end(spark, run, tmp_path, prefix):
    make_empty_lake(tmp_path)
    sale = {"id": 1, "timestamp": datetime(2026, 1, 5)}
    partition_dir = tmp_path / "sales_stores/year=2026/month=1/day=5"
    write_rows(partition_dir / "a.parquet", "sales_stores", [sale] * 2)
    run(
        "hourly-chain",
        "--source-root",
        tmp_path,
        "--run-number",
        1,
        "--granularity",
        "month",
    )
    [row] = spark.table(f"{prefix}_hourly_sales.sales_all_channels").collect()
    assert (row.id, row.sale_day) == (1, date(2026, 1, 1))
