"""Test that approximate results stay within their error bounds of the exact results."""

import pytest

from tarnworks.films.duckdb_sql import EXACT_TITLES_BY_PERIOD
from tarnworks.films.reports import approx_genres_by_decade
from tarnworks.sales.duckdb_sql import EXACT_CLIMBER_REACH
from tarnworks.sales.reports import approx_climber_reach
from tarnworks.themes.duckdb_sql import EXACT_TERM_COUNTS
from tarnworks.themes.words import approx_frequent_terms
from tests.compare import query_duckdb

pytestmark = pytest.mark.parametrize(
    "data_dir", ["sf0.1", "odd_rows", "no_rows"], indirect=True
)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (approx_genres_by_decade, EXACT_TITLES_BY_PERIOD),
        (approx_climber_reach, EXACT_CLIMBER_REACH),
    ],
    ids=["titles", "climbers"],
)
def test_distinct_counts_are_within_five_percent(spark, data_dir, job, sql):
    exact = {
        (key, period): count
        for key, period, count in query_duckdb(sql, data_dir).fetchall()
    }
    rows = job(spark, data_dir).collect()
    assert len(rows) == len(exact)
    estimates = {(key, period): estimate for key, period, estimate in rows}
    assert estimates == pytest.approx(exact, rel=0.05, abs=2)


def test_finds_all_frequent_terms_and_excludes_rare_terms(spark, data_dir):
    exact = dict(query_duckdb(EXACT_TERM_COUNTS, data_dir).fetchall())
    total = sum(exact.values())
    estimates = dict(approx_frequent_terms(spark, data_dir).collect())
    assert {
        term for term, count in exact.items() if count >= 0.005 * total
    } <= estimates.keys()
    for term, estimate in estimates.items():
        assert exact[term] >= 0.004 * total
        assert abs(estimate - exact[term]) <= 0.001 * total
