import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderlake.functions.cleaning import (
    MISSING_TOKENS,
    ntz_literal,
    null_missing_tokens,
    parse_timestamp,
    parse_zip_prefix,
    title_case,
)
from orderlake.functions.money import ms_between


def _one(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    rows = df.select("i", fn(F.col("v")).alias("out")).orderBy("i").collect()
    return [r["out"] for r in rows]


def test_timestamps_accept_only_the_documented_forms(spark):
    values = [
        "2022-01-01 10:00:00",
        "2022-01-01T10:00:00",
        "2022-01-01",
        "2022-01-01 10:00:00.25",
        "0000-00-00 00:00:00",
        "31/12/2022 10:00",
        "pending",
        "not-a-date",
        "2022-02-30 10:00:00",
        "2022-01-01 10:00",
        " 2022-01-01 10:00:00",
        "2022",
        "2022-01-01 10:00:00+02:00",
        None,
    ]
    out = _one(spark, values, parse_timestamp)
    assert out[:4] == [
        dt.datetime(2022, 1, 1, 10),
        dt.datetime(2022, 1, 1, 10),
        dt.datetime(2022, 1, 1),
        dt.datetime(2022, 1, 1, 10, 0, 0, 250000),
    ]
    assert out[4:] == [None] * 10


def test_timestamps_do_not_depend_on_session_zone(spark):
    values = ["2022-03-27 02:30:00", "2022-10-30 02:30:00"]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for zone in ("UTC", "Europe/Berlin", "America/Sao_Paulo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append(_one(spark, values, parse_timestamp))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == results[1] == results[2]
    assert results[0][0] == dt.datetime(2022, 3, 27, 2, 30)


def test_missing_tokens_are_exact(spark):
    values = list(MISSING_TOKENS) + [" NA", "na", "NA ", "value"]
    out = _one(spark, values, null_missing_tokens)
    assert out[: len(MISSING_TOKENS)] == [None] * len(MISSING_TOKENS)
    assert out[len(MISSING_TOKENS):] == [" NA", "na", "NA ", "value"]


def test_zip_prefix_digits_only(spark):
    values = ["01037", "0000-", "n/d", "12.345", "123456789", "1234567890", "", None, " 123"]
    assert _one(spark, values, parse_zip_prefix) == [1037, None, None, None, 123456789, None, None, None, None]


def test_title_case_examples(spark):
    values = ["pedra alta d'oeste", "zeba-sifa", "SÃO JOÃO DEL-REI", "sao paulo ", "x2y", None]
    assert _one(spark, values, title_case) == [
        "Pedra Alta D'Oeste",
        "Zeba-Sifa",
        "São João Del-Rei",
        "Sao Paulo ",
        "X2Y",
        None,
    ]


_alphabet = st.sampled_from(list("abcxyzABCXYZ '-.2çãéÁÉÇ\tº"))


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet=_alphabet, min_size=0, max_size=20), min_size=1, max_size=30))
def test_title_case_equals_python_title(spark, texts):
    out = _one(spark, texts, title_case)
    assert out == [t.title() for t in texts]
    again = _one(spark, out, title_case)
    assert again == out
    upper = _one(spark, [t.upper() for t in texts], title_case)
    assert upper == out


def test_time_arithmetic_ignores_the_session_zone(spark):
    # made-up times around a daylight-saving gap of the session zone (clocks
    # jumped from 00:00 to 01:00 there that night)
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        times = spark.createDataFrame(
            [("2018-11-03 23:30:00", "2018-11-04 00:30:00")], "a string, b string"
        ).select(parse_timestamp(F.col("a")).alias("a"), parse_timestamp(F.col("b")).alias("b"))
        row = times.select(
            ms_between(F.col("a"), F.col("b")).alias("ms"),
            (F.col("b") >= ntz_literal(dt.datetime(2018, 11, 4, 0, 30))).alias("at_or_after"),
            (F.col("a") < ntz_literal(dt.datetime(2018, 11, 4))).alias("before"),
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert (row["ms"], row["at_or_after"], row["before"]) == (3_600_000, True, True)


def test_a_trailing_newline_makes_text_unreadable(spark):
    row = spark.range(1).select(
        parse_timestamp(F.lit("2022-01-01 10:00:00\n")).alias("time"), parse_zip_prefix(F.lit("123\n")).alias("zip")
    ).first()
    assert row.time is None and row.zip is None
