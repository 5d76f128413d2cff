"""Test column functions on edge cases and boundary values."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tarnworks.functions import csv_text, dates, lists, names, numbers, paths, text
from tarnworks.functions.json_text import extract_json_fields
from tarnworks.operators.constants import constant_table


@pytest.fixture
def check(spark):
    """Return a helper asserting that a column function maps each key of `cases` to its value."""

    def check_cases(column_func, cases, column_type="string"):
        df = constant_table(
            spark, [(value,) for value in cases], f"value {column_type}"
        )
        results = [row[0] for row in df.select(column_func(F.col("value"))).collect()]
        assert dict(zip(cases, results, strict=True)) == cases

    return check_cases


def test_strict_date_parses_only_valid_dates(check):
    invalid = [
        "2014",
        "2014-02-30",
        "0999-01-01",
        " 2014-1-1",
        "2014-1-1\n",
        "2014-1-1T0",
        "",
    ]
    valid = {"2026-2-20": date(2026, 2, 20), "2000-02-29": date(2000, 2, 29)}
    check(dates.strict_date, valid | dict.fromkeys([*invalid, None]))


def test_timestamp_in_daylight_saving_gap_is_preserved(check):
    cases = {
        "2026-03-08 02:30:00": datetime(2026, 3, 8, 2),
        "2026-03-08 24:00:00": None,
    }
    check(
        lambda value: dates.from_epoch_hour(
            dates.to_epoch_hour(dates.strict_timestamp(value))
        ),
        cases,
    )


def test_decades_round_down_and_weeks_start_on_monday(check):
    decades = {"1999-12-31": "1990s", "2000-01-01": "2000s"}
    check(lambda day: dates.format_decade(dates.decade_of(day)), decades, "date")
    weeks = {"2026-01-04": date(2025, 12, 29), "2026-01-05": date(2026, 1, 5)}
    check(lambda day: dates.period_start(day, "week"), weeks, "date")
    with pytest.raises(ValueError, match="fortnight"):
        dates.period_start("day", "fortnight")


def test_ratios_use_exact_half_up_rounding(check):
    check(
        lambda n: numbers.rounded_ratio(n, F.lit(100)),
        {115: 1.2, 114: 1.1, 5: 0.1},
        "bigint",
    )
    check(
        lambda total: numbers.percentage(F.lit(1), total),
        {16: 6.3, 0: None, None: None},
        "bigint",
    )


def test_parse_digits_rejects_non_digits_and_overlong_values(check):
    cases = {"007": 7, "9" * 9: 999_999_999} | dict.fromkeys(
        ["1" * 10, "-1", "1 ", "1.0", ""]
    )
    check(lambda value: numbers.parse_digits(value, "int"), cases)


def test_parse_id_list_distinguishes_null_from_empty(check):
    cases = {
        None: None,
        "": None,
        " ": [],
        "[]": [],
        "[18, 35, 18,]": [18, 35, 18],
        "[-5, 1.5]": [5, 15],
        "[99999999999999999999, 0000000000000000000000004]": [4],
    }
    check(lists.parse_id_list, cases)


def test_sorted_list_keeps_null_values_and_sorts_null_keys_last(spark):
    rows = [(2, "b"), (None, "a"), (1, None), (1, "c")]
    df = constant_table(spark, rows, "at int, value string")
    assert df.agg(lists.collect_sorted_list("value", ["at"])).first()[0] == [
        "c",
        None,
        "b",
        "a",
    ]


def test_splits_text_into_terms_and_sentences(check):
    check(
        text.terms, {"It's ÉTÉS, abc1defg; the Rope": ["étés", "defg", "rope"], "": []}
    )
    check(
        text.sentences,
        {"One. Two!  3.5?\n\n Four ": ["One.", "Two!", "3.5?", "Four"], " ": []},
    )


def test_keywords_prefer_frequent_terms_and_fall_back_to_stop_words(check):
    cases = {
        "with rope with summit with rope axe crag": ["rope", "summit"],
        "with crag": ["crag", "with"],
        "a b": [],
    }
    check(lambda value: text.extract_keywords(value, 2, F.lit(["with"])), cases)


def test_csv_fields_follow_the_quoting_rules(check):
    long_field = 'x"' * 50_000
    cases = {
        ' a ,,"b,""c"""': [" a ", "", 'b,"c"'],
        '"",x\\': ["", "x\\"],
        '"' + long_field.replace('"', '""') + '"': [long_field],
        **{line: [] for line in ('a"b', '"open', '"shut"x', ' "a"')},
    }
    check(csv_text.record_fields, cases)


def test_first_line_is_header_even_if_empty(check):
    text_with_bom = csv_text.BYTE_ORDER_MARK + "h\r\na\r\n\r\n \nb"
    check(csv_text.header_line, {text_with_bom: "h", "\nh": "", "": ""})
    check(csv_text.record_lines, {text_with_bom: ["a", " ", "b"], "\nh": ["h"], "": []})


def test_extracts_json_fields_only_from_valid_documents(check):
    valid = '{"data": {"flow": "a\\u002db"}, "flow": "x"}'
    # Synthetic documents, intentionally malformed.
    invalid = [
        valid[:-1],
        valid + "}",
        valid + "]",
        f"[{valid}]",
        valid.replace('"', "'"),
        "",
    ]
    invalid += [valid + ",null]", valid + ",{}]"]
    cases = {valid: "a-b", '{"data": {"flow": null}}': None} | dict.fromkeys(
        [*invalid, None]
    )
    check(lambda value: extract_json_fields(value, {"flow": "data.flow"}).flow, cases)


def test_snake_case_is_consistent_between_python_and_spark(check):
    cases = {
        "homeRouteID": "home_route_id",
        "GPSTrack2Url": "gps_track2_url",
        " Years  active ": "years_active",
        "Opened-On": "opened_on",
        "Length (km)": "length_(km)",
        "salesArea Name": "salesarea_name",
    }
    check(names.snake_case_column, cases)
    assert {name: names.snake_case(name) for name in cases} == cases


def test_glob_wildcard_does_not_match_across_directories(check):
    cases = {
        "day=1/a.csv": True,
        "day=/.csv": True,
        "day=1/old/a.csv": False,
        "day=1/a_csv": False,
    }
    check(lambda path: paths.matches_pattern(path, "day=*/*.csv"), cases)
    check(
        lambda uri: paths.path_tail(uri, 2),
        {"gs://lake/k=a%20b+c/x.csv": "k=a b+c/x.csv"},
    )
