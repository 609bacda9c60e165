"""Single-expression rules: concept relevance, dates, licences, groups, names."""

import datetime

import pytest
from pyspark.sql import functions as F

from impactlens.functions import columns as C


def _one(spark, expr, schema, values):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


CONCEPTS = "c array<struct<concept:string,relevance:double>>"


def test_concept_relevance_matches_exact_terms_only(spark):
    rows = [
        [("ML", 0.5), ("AI", 0.25), ("virus", 1.0)],
        [("ML", 0.5), ("AI", None)],
        [("ML", 0.0)],
        [("ML", None)],
        [("ml", 1.0)],
        [("artificial intelligence", 1.0)],
        [],
        None,
    ]
    got = _one(spark, C.concept_relevance("c"), CONCEPTS, rows)
    assert got == [0.375, 0.5, 0.0, None, None, None, None, None]
    flags = _one(spark, C.has_vocabulary_concept("c"), CONCEPTS, rows)
    assert flags == [True, True, True, True, False, False, False, False]


def test_partial_date(spark):
    values = ["2020-03", "2020-02-29", "2020", "2020-3-1", None, "2020-13", "2019-02-29", " 2020-03"]
    got = _one(spark, C.partial_date("s"), "s string", values)
    assert got == [datetime.date(2020, 3, 1), datetime.date(2020, 2, 29), None, None, None, None, None, None]


def test_partial_date_strict_raises_on_impossible_month(spark):
    df = spark.createDataFrame([("2020-13",)], "s string")
    with pytest.raises(Exception):
        df.select(C.partial_date("s", strict=True)).collect()


def test_lenient_date(spark):
    values = [" 2017 ", "2019-02", "2019-02-29", "2020-02-29", "n.d.", "20200506", None]
    got = _one(spark, C.lenient_date("s"), "s string", values)
    assert got == [
        datetime.date(2017, 1, 1),
        datetime.date(2019, 2, 1),
        None,
        datetime.date(2020, 2, 29),
        None,
        None,
        None,
    ]


def test_date_form(spark):
    values = ["2020-01-02", "2020-01", "2020", None, " 2020", "2019-13", "2019-02-30"]
    got = _one(spark, C.date_form("s"), "s string", values)
    assert got == ["day", "month", "year", "null", "malformed", "malformed", "malformed"]


def test_licence_severity(spark):
    cases = {
        "ODC-By": 1,
        "CC0 1.0": 1,
        "GPL-3.0": 2,
        "cc-by-4.0": 2,
        "MIT": 2,
        "CC BY-SA 4.0": 3,
        "Attribution (CC BY-NC)": 4,
        "CC BY-NC-SA 4.0": 5,
        "CC BY-ND 4.0": 6,
        "CC BY-NC-ND 4.0": 7,
        "CC BY-SA": 8,
        "CC BY 2.5": 8,
        "MIT License": 8,
        "LGPL": 8,
        " CC BY 4.0": 8,
        "": 8,
        None: None,
    }
    got = _one(spark, C.licence_severity("s"), "s string", list(cases))
    assert got == list(cases.values())
    acc = _one(spark, C.accessibility("n"), "n bigint", [1, 2, 3, 4, 5, 6, 7, 8, None])
    assert acc == [4, 4, 3, 3, 2, 2, 1, 1, None]


def test_groups(spark):
    assert _one(spark, C.jurisdiction_group("s"), "s string", ["EP", "DE", None, "ep", "WO"]) == [
        "Europe",
        "Other",
        "Other",
        "Other",
        "Worldwide",
    ]
    assert _one(spark, C.status_group("s"), "s string", ["Granted", "Published Application", "active", None]) == [
        "Active",
        "Pending",
        "Patent unknown",
        "Patent unknown",
    ]
    assert _one(spark, C.cpc_section_name("s"), "s string", ["A", "Y", "Z", "a"]) == [
        "Human Necessities",
        "Cross-sectional",
        None,
        None,
    ]


def test_year_diff_counts_calendar_boundaries(spark):
    df = spark.createDataFrame(
        [(datetime.date(2020, 12, 31), datetime.date(2021, 1, 1)), (datetime.date(2020, 1, 1), datetime.date(2020, 12, 31))],
        "a date, b date",
    )
    assert [r[0] for r in df.select(C.year_diff("b", "a")).collect()] == [1, 0]


def test_join_names(spark):
    got = _one(spark, C.join_names("a"), "a array<string>", [["a", None, "b"], [], [None], None, [""]])
    assert got == ["a, b", None, None, None, ""]


def test_array_sizes(spark):
    assert _one(spark, C.array_length("a"), "a array<string>", [[], None, ["x", "x"]]) == [0, None, 2]
    assert _one(spark, C.size_or_zero("a"), "a array<string>", [[], None]) == [0, 0]
    assert _one(spark, C.zero_to_null("a"), "a array<string>", [[], None, ["x"]]) == [None, None, 1]


def test_majority_letter(spark):
    got = _one(
        spark,
        C.majority_letter("c"),
        "c array<string>",
        [["A61", "A62", "G06"], ["G06", "A61"], ["Z99"], [], None, [None, "a1", "A1", "a2"], [""]],
    )
    pairs = [None if r is None else (r["type_code"], r["n_codes"]) for r in got]
    assert pairs == [("A", 2), ("A", 1), ("Z", 1), None, None, ("a", 2), ("", 1)]


def test_scores_and_segments(spark):
    df = spark.createDataFrame([(1, 4), (2, 3), (1, 2), (2, 2)], "r int, i int")
    assert [r[0] for r in df.select(C.combined_score("r", "i")).collect()] == [3, 3, 2, 2]
    q = spark.createDataFrame([(v,) for v in [10.0, 20.0, 39.9, 60.0, None]], "x double")
    got = [r[0] for r in q.select(C.quartile_score("x", F.lit(20.0), F.lit(40.0), F.lit(60.0))).collect()]
    assert got == [1, 2, 2, 4, None]
    no_cuts = [r[0] for r in q.select(C.quartile_score("x", F.lit(None), F.lit(None), F.lit(None))).collect()]
    assert no_cuts == [None] * 5
    labels = spark.createDataFrame(
        [(4, 4), (4, 3), (3, 3), (4, 2), (3, 1), (2, 3), (1, 2), (2, 1), (None, 4)], "c int, a int"
    )
    assert [r[0] for r in labels.select(C.segment_label("c", "a")).collect()] == [
        "Gold star",
        "Gold star",
        "Silver star",
        "Difficult to access",
        "Difficult to access",
        "Accessible but irrelavent",
        "Not very promising",
        "Not worthwhile",
        None,
    ]


def test_url_host(spark):
    got = _one(
        spark,
        C.url_host("u"),
        "u string",
        ["https://Data.Example.org/x", "http://host:8080/a", "ftp://h?q", "no-scheme/path", None, "https://h#frag"],
    )
    assert got == ["data.example.org", "host", "h", None, None, "h"]
