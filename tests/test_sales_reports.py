"""Test that period totals count distinct climbers and keep task size bounded as sales grow."""

import re
from datetime import date, datetime

import pytest

from tarnworks.sales import reports
from tarnworks.sales.channels import CHANNELS
from tarnworks.sales.duckdb_sql import SALES_PERIOD_TOTALS
from tests.compare import assert_matches_sql
from tests.files import write_rows
from tests.odd_tables import write_tables


@pytest.mark.parametrize("tasks_per_core", [3, 12])
def test_shuffle_partitions_scale_with_sales_volume(spark, capsys, tasks_per_core):
    num_tasks = tasks_per_core * spark.sparkContext.defaultParallelism
    sales_df = spark.range(num_tasks * 500_000 // len(CHANNELS)).selectExpr(
        "id",
        *(
            f"string(id) AS {name}_id"
            for name in ("climber", "store", "vendor", "route")
        ),
        *(
            f"timestamp_seconds(id)::timestamp_ntz AS {name}"
            for name in ("timestamp", "landed_at")
        ),
        "1 AS quantity",
        "id AS amount_cents",
    )
    reports.sales_period_totals(
        spark, {f"sales_{name}": sales_df for name in CHANNELS}
    ).explain()

    shuffles = re.findall(
        r"Exchange \w+\((.*), (\d+)\), (\w+)", capsys.readouterr().out
    )
    large_shuffles = [
        (int(partitions), origin)
        for keys, partitions, origin in shuffles
        if re.search("climber|part#", keys)
    ]
    assert large_shuffles == [(num_tasks, "REPARTITION_BY_NUM")] * 2


def test_counts_climber_once_in_week_spanning_two_months(spark, tmp_path):
    days = [datetime(2025, 12, 28), datetime(2025, 12, 31), datetime(2026, 1, 1)]
    sales = [
        {"id": sale_id, "timestamp": day, "climber_id": climber_id, "landed_at": day}
        for day in days
        for climber_id, count in (("guest", 50), (None, 50), (f"c{day.day}", 1))
        for sale_id in range(count)
    ]
    write_tables(tmp_path, {})
    for table in ("sales_stores", "sales_website"):
        write_rows(tmp_path / f"{table}.parquet", table, sales * 2)

    totals_df = reports.sales_period_totals(spark, str(tmp_path))
    assert_matches_sql(totals_df, SALES_PERIOD_TOTALS, str(tmp_path))
    assert ("stores", "week", date(2025, 12, 29), 202, 0, 3, 2.0) in totals_df.collect()
