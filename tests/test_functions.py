"""Tests of column expressions against hand-computed values and the Python standard library."""

from __future__ import annotations

import re
import sys
from datetime import date, datetime, timedelta
from fnmatch import fnmatchcase
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, size

from varitide.functions import dates, lineages, origin, substitutions
from varitide.functions.globs import matches_any_glob, matches_glob
from varitide.functions.measures import rounded_percent
from varitide.functions.text import collapse_whitespace, strip_whitespace

few_large_examples = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)


def evaluate(spark, expression, values: list) -> list:
    df = spark.createDataFrame(pa.table({"value": values}))
    return [result for (result,) in df.select(expression(col("value"))).collect()]


def assert_maps(spark, expression, cases: dict) -> None:
    assert dict(zip(cases, evaluate(spark, expression, list(cases)))) == cases


def test_full_date_accepts_only_valid_yyyy_mm_dd(spark):
    invalid_dates = [
        "2022-02-30",
        "2022-02",
        "2022-2-03",
        "2022-02-03\n",
        "0000-01-01",
        "20220203",
    ]
    cases = {"2020-02-29": date(2020, 2, 29), "0001-01-01": date.min, None: None}
    assert_maps(spark, dates.full_date, {**cases, **dict.fromkeys(invalid_dates)})


def test_week_labels_follow_iso_calendar(spark):
    days = [date(2019, 12, 1) + timedelta(n) for n in range(3000)] + [
        date.min,
        date.max,
    ]
    labels = ["{:04d}-W{:02d}".format(*day.isocalendar()) for day in days]
    assert evaluate(spark, dates.week_label, days) == labels
    assert evaluate(spark, dates.week_label, [datetime(2021, 1, 3, 12)]) == ["2020-W53"]


def test_spreadsheet_dates_are_repaired_once(spark):
    unchanged = [
        "1901-01-01",
        "1985",
        "5000",
        "50000",
        "44927.0",
        "1900-02-29",
        "01.02.2022",
        "",
    ]
    cases = {
        "1900-03-05": "65",
        "1900-01-01": "2",
        "1905-06-07": "1985",
        "5001": "1913-09-09",
        "+044927": "2023-01-01",
        "49999": "2036-11-20",
    }
    assert_maps(
        spark, dates.repair_sheet_date, {**cases, **dict(zip(unchanged, unchanged))}
    )


def test_whitespace_handling_matches_python(spark):
    candidates = [chr(code) for code in range(min(sys.maxunicode, 0x3100))]
    texts = [f"{char}a{char}{char}b{char}" for char in candidates]
    assert evaluate(spark, collapse_whitespace, texts) == [
        " ".join(t.split()) for t in texts
    ]
    assert evaluate(spark, strip_whitespace, texts) == [text.strip() for text in texts]


@few_large_examples
@given(st.lists(st.text("ab.*?[]!^-&\\", max_size=7), min_size=25, max_size=25))
@example(
    [
        "[]]",
        "[!]]",
        "[!]",
        "[a-]",
        "[b-a]",
        "[!b-a]",
        "[a&&b]",
        "[^a]",
        "*a*b*",
        "[[]",
        "",
    ]
)
def test_globs_agree_with_fnmatch(spark, globs):
    texts = [
        "".join(chars) for n in range(4) for chars in product("ab.[]!^-&\\\n", repeat=n)
    ]
    actual = evaluate(
        spark, lambda text: array(*[matches_glob(text, g) for g in globs]), texts
    )
    assert actual == [[fnmatchcase(text, glob) for glob in globs] for text in texts]


def test_many_wildcards_avoid_catastrophic_backtracking(spark):
    assert_maps(
        spark, lambda text: matches_glob(text, "*a" * 30 + "*b"), {"a" * 500: False}
    )


def test_matches_any_glob_rejects_bare_string(spark):
    with pytest.raises(TypeError, match="list of globs"):
        matches_any_glob(col("value"), "BA.1*")


@few_large_examples
@given(
    st.lists(
        st.lists(
            st.sampled_from(
                ["Spike_", "NS7a_", "D614G", "_", ",", " ", "7", "a", "(", ")"]
            )
        ),
        min_size=100,
        max_size=100,
    )
)
def test_substitution_list_matches_re_findall(spark, token_lists):
    texts = ["".join(tokens) for tokens in token_lists] + [
        "X_NS7a_A1B",
        "N_A1BSpike_D614G",
        "()",
    ]
    matches_per_text = [
        re.findall("[A-Za-z0-9]+_[A-Za-z]+[0-9]+[A-Za-z]+", text) for text in texts
    ]
    for gene, prefix in ((None, ""), ("Spike", "Spike_"), ("NS7a", "NS7a_")):
        actual = evaluate(
            spark, lambda text: substitutions.substitution_list(text, gene), texts
        )
        assert actual == [
            [m for m in matches if m.startswith(prefix)] for matches in matches_per_text
        ]


def test_long_substitution_list_is_fully_parsed(spark):
    text = "(" + ",".join(f"Spike_A{position}B" for position in range(50_000)) + ")"
    assert evaluate(spark, substitutions.is_well_formed, [text, text[:-1]]) == [
        True,
        False,
    ]
    assert evaluate(
        spark, lambda t: size(substitutions.substitution_set(t)), [text]
    ) == [50_000]


def test_percentages_are_rounded_half_to_even(spark):
    cases = [(part, total) for total in range(1, 201) for part in range(total + 1)]
    actual = evaluate(
        spark, lambda pair: rounded_percent(pair[0], pair[1]), [*cases, (0, 0)]
    )
    assert actual == [*(round(100 * part / total) for part, total in cases), None]


def test_lineage_name_parsing(spark):
    assert_maps(
        spark,
        lineages.lineage_cut,
        {"B.1.617.2": "B.1.617", "Unassigned": "U", "ba": None},
    )
    assert_maps(spark, lineages.parent_name, {"B.1.7": "B.1", "B": None, "B.": "B"})
    assert_maps(spark, lineages.ancestry, {"B.1.7": ["B", "B.1", "B.1.7"], None: None})
    assert_maps(
        spark,
        lineages.lineage_class,
        {"XBB.1": "XBB.*", "B": "Другое", "Unassigned": None},
    )
    assert_maps(
        spark,
        lineages.variant_cut,
        {"Вариант неясен": "неясен", " VOC x": "VOC", "A": None},
    )


def test_location_parsing(spark):
    assert_maps(
        spark,
        origin.country,
        {"Asia/ Peru /x": "Peru", "Asia / / x": None, "Asia": None},
    )
    cases = {"a / b/c/d": ["a", "b", "c"], "a / / c": ["a"], "/a": [], None: []}
    assert_maps(spark, lambda location: origin.place_levels(location, 3), cases)
