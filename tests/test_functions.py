"""Column functions on small literal inputs."""

from __future__ import annotations

import datetime as dt

import pytest

from filmtally.functions import (
    integer_items,
    is_integer_item,
    normalise_tag,
    on_scale,
    parse_score,
    path_safe,
    release_year,
    round_half_away,
)
from filmtally.sources.sinks import result_folder_name


def one_col(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {kind}")


def test_parse_score(spark):
    # Made-up rating texts, malformed on purpose.
    values = ["4.0", "4", "+3.5", "-1", "5.5", "0.0", "oops", "4,5", "n/a", "?", "four", "", " 4.0", "4.0\n", None]
    got = [r[0] for r in one_col(spark, values).select(parse_score("v")).collect()]
    assert got == [4.0, 4.0, 3.5, -1.0, 5.5, 0.0] + [None] * 9


def test_on_scale(spark):
    values = [0.5, 1.0, 4.5, 5.0, 0.0, 5.5, 10.0, -1.0, 2.25]
    got = [r[0] for r in one_col(spark, values, "double").select(on_scale("v")).collect()]
    assert got == [True, True, True, True, False, False, False, False, False]


def test_round_half_away(spark):
    values = [2.175, -2.175, 2.665, 8 / 3, 3.0]
    got = [r[0] for r in one_col(spark, values, "double").select(round_half_away("v")).collect()]
    assert got == [2.18, -2.18, 2.67, 2.67, 3.0]


def test_release_year(spark):
    titles = [
        "Heat (1995)",
        "Heat (1995) ",
        "1995 Reasons (2010)",
        "Foo (a.k.a. Bar) (1999)",
        "Range (1995-1998)",
        "No year",
        "Two (1990) and (2001) years",
    ]
    got = [r[0] for r in one_col(spark, titles).select(release_year("v")).collect()]
    assert got == [1995, 1995, 2010, 1999, None, None, 2001]


def test_normalise_tag(spark):
    # Composed and decomposed forms of the same accented word.
    values = ["Slow", " slow", "SLOW ", "café", "café", "   ", "", None]
    got = [r[0] for r in one_col(spark, values).select(normalise_tag("v")).collect()]
    assert got == ["slow", "slow", "slow", "café", "café", None, None, None]


@pytest.mark.parametrize(
    "item, ok",
    [("1", True), ("01", True), (" 10 ", True), ("-3", True), ("+2", True), ("x", False), ("", False), ("1.5", False),
     ("7\n", False)],
)
def test_integer_item(item, ok):
    assert is_integer_item(item) is ok


def test_integer_items():
    assert integer_items("1, 2,03") == [1, 2, 3]
    assert integer_items("7,x") is None
    assert integer_items("") is None


def test_path_safe_keeps_values_apart():
    assert path_safe("1995") == "1995"
    assert path_safe("r_ng") == "r_ng"
    assert path_safe("r?ng") != path_safe("r_ng")
    assert "/" not in path_safe("a/b")
    assert len(path_safe("x" * 500)) < 80


def test_result_folder_name_sorts_by_time():
    a = result_folder_name(dt.datetime(2025, 1, 3, 1, 22, 7, tzinfo=dt.timezone.utc), "-list-rating", "10")
    b = result_folder_name(dt.datetime(2025, 1, 12, 0, 0, 0, tzinfo=dt.timezone.utc), "-list-rating", "10")
    assert a == "20250103T012207Z-list-rating-10"
    assert a < b


def test_label_split_keeps_case_and_repeats(spark):
    from filmtally.functions import explode_labels

    df = one_col(spark, ["Drama|Comedy|Drama", "comedy", None])
    got = [r[0] for r in df.select(explode_labels("v")).collect()]
    assert got == ["Drama", "Comedy", "Drama", "comedy"]


def test_integer_items_col(spark):
    from filmtally.functions import integer_items_col

    got = [r[0] for r in one_col(spark, ["1,2", "01, 3", "7,x", ""]).select(integer_items_col("v")).collect()]
    assert got == [[1, 2], [1, 3], None, None]


def test_no_python_in_score_parsing(spark):
    plan = one_col(spark, ["4.0"]).select(parse_score("v"))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
