"""Staging load: parsing rules, re-runs and run logging."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from contrail.functions.parsing import decode_hhmm, dirty_int, first_char_flag, parse_date
from contrail.plans import staging as S
from contrail.sources.tables import read_table
from tests.compare import assert_same

NOW = dt.datetime(2025, 1, 1, 6, 0, 0)


def test_staging_matches_sql(spark, sf001, tmp_dir):
    df = S.raw_staging_load(spark, sf001, out_dir=tmp_dir, now=NOW, run_id="r1")
    assert_same(df, sf001, S.RAW_STAGING_LOAD_SQL, ignore=("LoadedAt",))
    assert df.select("FlightID").distinct().count() == df.count()


def test_staging_matches_sql_on_odd_rows(spark, odd, tmp_dir):
    df = S.raw_staging_load(spark, odd, out_dir=tmp_dir, now=NOW, run_id="r1")
    assert_same(df, odd, S.RAW_STAGING_LOAD_SQL, ignore=("LoadedAt",))


def test_rerun_skips_staged_files_and_logs(spark, sf001, tmp_dir):
    rows = read_table(spark, sf001, "flight_rows")
    files = read_table(spark, sf001, "landed_files")
    first = S.stage_files(spark, rows, files, tmp_dir, NOW, "run-1")
    again = S.stage_files(spark, rows, files, tmp_dir, NOW, "run-2")
    assert first["rows_in"] > 0 and first["rows_out"] + first["rows_rejected"] == first["rows_in"]
    assert again == {"rows_in": 0, "rows_out": 0, "rows_rejected": 0}
    assert S.staging_table(spark, tmp_dir).count() == first["rows_out"]
    log = spark.read.parquet(f"{tmp_dir}/run_log").orderBy("RunId").collect()
    assert [r.RunId for r in log] == ["run-1", "run-2"]
    assert log[0].RowsRejected == first["rows_rejected"]


def test_value_parsers(spark):
    df = spark.createDataFrame(
        [("-5.00", " 1", "0945", "2024-07-04"), ("+7", "1.00", "2400", "7/4/2024 12:00:00 AM"),
         ("NA", "Y", "1260", ""), ("", "true", "-5", None), ("1,200", None, "5", "2024-13-01"),
         ("1-2", "2", None, "x"), ("1e2", "0", "12:50", None)],
        "n string, f string, t string, d string")
    out = df.select(dirty_int("n").alias("n"), first_char_flag("f").alias("f"),
                    decode_hhmm(dirty_int("t", ":")).alias("t"), parse_date("d").alias("d")).collect()
    assert [r.n for r in out] == [-5, 7, None, None, None, None, None]
    assert [r.f for r in out] == [1, 1, 0, 0, 0, 0, 0]
    assert [r.t for r in out] == ["09:45:00", None, None, None, "00:05:00", None, "12:50:00"]
    assert [r.d for r in out][:2] == [dt.date(2024, 7, 4), dt.date(2024, 7, 4)]
    assert all(r.d is None for r in out[2:])


def test_hhmm_edges(spark):
    vals = [0, 5, 945, 2359, 2400, 1260, -5, None]
    df = spark.createDataFrame([(v,) for v in vals], "c int")
    got = [r[0] for r in df.select(decode_hhmm("c")).collect()]
    assert got == ["00:00:00", "00:05:00", "09:45:00", "23:59:00", None, None, None, None]


def test_over_long_lines_are_rejected(spark, tmp_dir):
    long_city = "X" * 101
    cols = ["landing_id", "source_file", "line_no", "year", "month", "fl_date", "op_unique_carrier",
            "carrier", "origin_airport_id", "origin", "origin_city_name", "dest_airport_id", "dest",
            "dest_city_name", "dep_time", "dep_delay", "arr_time", "arr_delay", "cancelled",
            "cancellation_code", "diverted", "distance"]
    base = [1, "ontime_2024_01_000_00.csv", 1, "2024", "1", "2024-01-05", "aa ", None, "10001", "jfk",
            "New York, NY", "10002", "LAX", "Los Angeles, CA", "0945", "-5.00", "1250", "14.00",
            "1.00", "b", "0", "2475"]
    long_row = list(base)
    long_row[2] = 2
    long_row[10] = long_city
    rows = spark.createDataFrame([tuple(base), tuple(long_row)], ", ".join(
        f"{c} {'bigint' if c == 'landing_id' else 'int' if c == 'line_no' else 'string'}" for c in cols))
    files = spark.createDataFrame([(1, "ontime_2024_01_000_00.csv", dt.datetime(2024, 2, 1))],
                                  "landing_id bigint, file_name string, landed_at timestamp")
    stats = S.stage_files(spark, rows, files, tmp_dir, NOW, "r")
    assert stats == {"rows_in": 2, "rows_out": 1, "rows_rejected": 1}
    r = S.staging_table(spark, tmp_dir).collect()[0]
    assert (r.CarrierCode, r.OriginCode, r.Cancelled, r.ArrTime, r.ArrDelay, r.CancellationCode) == \
        ("AA", "JFK", 1, None, None, "B")
    assert r.FlightID == 1 * S.LINES_PER_LANDING + 1
