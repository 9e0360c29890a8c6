"""Column functions on hand-made values, nulls and bad input included."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from cardflow import functions as cf


def one(spark, expr, schema, *rows):
    df = spark.createDataFrame(list(rows), schema)
    return [r[0] for r in df.select(expr).collect()]


def test_title_case_splits_on_spaces_only(spark):
    got = one(spark, cf.title_case("s"), "s string", ("mary jo",), ("SMITH-JONES",), (None,), ("éLODIE  o'neil",))
    assert got == ["Mary Jo", "Smith-jones", None, "Élodie  O'neil"]


def test_street_address_is_null_when_a_part_is_missing(spark):
    got = one(spark, cf.street_address("a", "b"), "a string, b string", ("Oak Road", "12"), ("Oak Road", None))
    assert got == ["Oak Road,12", None]


def test_zip5_pads_cuts_and_keeps_null(spark):
    got = one(spark, cf.zip5("z"), "z string", ("501",), ("123456789",), ("",), (None,))
    assert got == ["00501", "12345", "00000", None]


def test_phone_masks(spark):
    assert one(spark, cf.phone_mask("p"), "p string", ("5550100123",), (None,), ("555-010-0123",)) == [
        "(555)010-0123", None, "(555)-01-0-01"]
    assert one(spark, cf.phone_with_area_code("p", "555"), "p long", (1234567,), (None,)) == ["(555)123-4567", None]


def test_time_id_has_no_calendar_check(spark):
    got = one(spark, cf.time_id("y", "m", "d"), "y long, m long, d long",
              (2018, 2, 3), (2018, 2, 31), (2018, None, 3), (2019, 6, 0))
    assert got == ["20180203", "20180231", None, "20190600"]


def test_date_parts_rebuild_the_day_key(spark):
    df = spark.createDataFrame([("20180203",), ("20191231",), (None,)], "t string")
    rows = df.select(cf.time_id(cf.time_id_year("t"), cf.time_id_month("t"), cf.time_id_day("t")), "t").collect()
    assert all(r[0] == r[1] for r in rows)


def test_calendar_date_matches_python_calendar(spark):
    rows = [(y, m, d) for y in (1900, 2000, 2019, 2020) for m in range(-1, 14) for d in range(-1, 33)]
    rows += [(None, 1, 1), (2020, None, 1), (2020, 1, None), (0, 1, 1), (10000, 1, 1)]
    df = spark.createDataFrame(rows, "y long, m long, d long")
    for r in df.select("y", "m", "d", cf.calendar_date("y", "m", "d").alias("c")).collect():
        try:
            expected = datetime.date(r.y, r.m, r.d)
        except (TypeError, ValueError):
            expected = None
        assert r.c == expected, (r.y, r.m, r.d, r.c)


def test_parse_instant_reads_offsets_and_defaults_to_utc(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame(
            [("2020-03-15T21:30:00.000-04:00",), ("2018-10-22 00:29:52",), ("garbage",), (None,),
             ("2020-03-15T21:30:00Z",), ("2020-03-15",)], "s string")
        got = [r[0] for r in df.select(F.unix_micros(cf.parse_instant("s"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)

    def micros(*args):
        return int(datetime.datetime(*args, tzinfo=datetime.timezone.utc).timestamp() * 1_000_000)

    assert got == [micros(2020, 3, 16, 1, 30), micros(2018, 10, 22, 0, 29, 52), None, None,
                   micros(2020, 3, 15, 21, 30), micros(2020, 3, 15)]


def test_to_int_nulls_out_of_range(spark):
    assert one(spark, cf.to_int("v"), "v long", (3000000000,), (150000000,), (None,)) == [None, 150000000, None]


def test_cents_round_half_up_on_the_written_value(spark):
    got = one(spark, cf.cents("v"), "v double", (1.005,), (2.675,), (0.125,), (-0.125,), (146.59,), (None,))
    assert got == [101, 268, 13, -13, 14659, None]


def test_money_sum_is_exact_and_null_when_empty(spark):
    df = spark.createDataFrame([(0.1,)] * 10 + [(None,)], "v double")
    assert df.agg(cf.money_sum("v")).first()[0] == 1.0
    assert df.where("v is null").agg(cf.money_sum("v")).first()[0] is None


def test_percent_of_zero_is_null(spark):
    assert one(spark, cf.percent("a", "b"), "a long, b long", (1, 4), (0, 0)) == [25.0, None]


def test_money_takes_nan_and_very_large_amounts(spark):
    df = spark.createDataFrame([(1.005,), (float("nan"),), (2e16,), (None,)], "v double")
    from cardflow.functions import money_sum
    assert df.agg(money_sum("v")).first()[0] == 2e16 + 1.01
