"""Hash keys, type 2 history, the role-playing airport dimension and keyed writers."""

from __future__ import annotations

import os

import datetime as dt
import itertools
from pathlib import Path

from pyspark import TaskContext
from pyspark.sql import functions as F

from contrail.functions.hashing import code_key, composite_key
from contrail.operators.dimensions import conform_role_dimension, scd2_apply, seed_carriers
from contrail.sources import sinks

# Known digests of the carrier code AA: SHA-256 of UTF-8 and of UTF-16LE text.
AA_UTF8 = "58bb119c35513a451d24dc20ef0e9031ec85b35bfc919d263e7e5d9868909cb5"
AA_UTF16LE = "f34907bdee7c67576c789740b145ed1a1a001219e15f6f90d5f5f933f16e7b9e"


def test_code_keys_in_both_encodings(spark):
    df = spark.createDataFrame([("AA",), (" aa ",), (None,)], "c string")
    got = df.select(code_key("c").alias("h"), code_key("c", "utf-16le").alias("w"),
                    code_key("c", output="binary").alias("b")).collect()
    assert [r.h for r in got] == [AA_UTF8, AA_UTF8, None]
    assert [r.w for r in got] == [AA_UTF16LE, AA_UTF16LE, None]
    assert bytes(got[0].b).hex() == AA_UTF8


def test_composite_key_skips_nulls(spark):
    df = spark.createDataFrame([("a", None, "c"), ("a", "c", None)], "x string, y string, z string")
    keys = [r[0] for r in df.select(composite_key(["x", "y", "z"])).collect()]
    assert keys[0] == keys[1]


SNAP = "snapshot_date date, carrier_code string, carrier_name string, carrier_type string, " \
       "country string, extracted_at timestamp"


def _snap(d, code, name, typ="Major", country="USA"):
    return (d, code, name, typ, country, dt.datetime.combine(d, dt.time(1)))


def test_type2_versions_open_close_and_reapply(spark):
    jan, feb, mar, apr = (dt.date(2024, m, 1) for m in (1, 2, 3, 4))
    # Made-up snapshots: a rename, a skipped month, a rename back, a duplicate row.
    rows = [_snap(jan, "AA", "Alpha"), _snap(feb, "AA", "Alpha"), _snap(feb, " aa", "Alpha"),
            _snap(mar, "AA", "Beta"), _snap(apr, "AA", "Alpha"), _snap(jan, "ZZ", "Zed"),
            _snap(mar, "ZZ", "Zed")]
    snaps = spark.createDataFrame(rows, SNAP)
    dim = scd2_apply(None, snaps)
    aa = sorted((r.ValidFrom, r.ValidTo, r.CarrierName, r.IsCurrent) for r in dim.where("CarrierCode = 'AA'").collect())
    midnight = lambda d: dt.datetime.combine(d, dt.time())
    assert aa == [(midnight(jan), midnight(mar), "Alpha", False), (midnight(mar), midnight(apr), "Beta", False),
                  (midnight(apr), None, "Alpha", True)]
    assert dim.where("CarrierCode = 'ZZ'").count() == 1
    again = scd2_apply(dim, snaps)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, dim.collect()))
    assert dim.where("IsCurrent").groupBy("CarrierCode").count().where("count > 1").count() == 0


def test_every_order_of_snapshots_gives_the_same_history(spark):
    jan, feb, mar = (dt.date(2024, m, 1) for m in (1, 2, 3))
    # A keeps one record throughout; B changes in February and back, and ZZ is missing then.
    snaps = {jan: [_snap(jan, "A", "A"), _snap(jan, "B", "Old"), _snap(jan, "ZZ", "Z")],
             feb: [_snap(feb, "A", "A"), _snap(feb, "B", "New")],
             mar: [_snap(mar, "A", "A"), _snap(mar, "B", "Old"), _snap(mar, "ZZ", "Z")]}
    history = lambda dim: sorted(map(tuple, dim.collect()), key=str)
    at_once = history(scd2_apply(None, spark.createDataFrame([r for s in snaps.values() for r in s], SNAP)))
    assert [r[1] for r in at_once].count("B") == 3
    for order in itertools.permutations(snaps):
        dim = None
        for date in [*order, order[0]]:  # the first arrives again
            dim = scd2_apply(dim, spark.createDataFrame(snaps[date], SNAP))
            dim = spark.createDataFrame(dim.collect(), dim.schema)
        assert history(dim) == at_once


def test_seed_takes_latest_snapshot_only(spark):
    jan, feb = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    snaps = spark.createDataFrame([_snap(jan, "AA", "Old"), _snap(jan, "QQ", "Gone"), _snap(feb, "aa ", "New")], SNAP)
    rows = seed_carriers(snaps, dt.datetime(2025, 1, 1)).collect()
    assert [(r.CarrierCode, r.CarrierName, r.IsCurrent, r.ValidFrom) for r in rows] == \
        [("AA", "New", True, dt.datetime(2020, 1, 1))]


def test_role_dimension_picks_city_independent_of_order(spark):
    rows = [("JFK", None, "LAX", "Los Angeles, CA"), ("LAX", "LA, CA", "JFK", "New York, NY"),
            ("jfk ", "Queens, NY", "BOS", None)]
    df = spark.createDataFrame(rows, "o string, oc string, d string, dc string")
    roles = [("origin", "o", "oc"), ("destination", "d", "dc")]
    a = {r.AirportCode: r.CityName for r in conform_role_dimension(df, roles).collect()}
    b = {r.AirportCode: r.CityName for r in conform_role_dimension(df.orderBy(F.desc("o")), roles).collect()}
    assert a == b == {"JFK": "Queens, NY", "LAX": "LA, CA", "BOS": None}


def test_merge_updates_inserts_and_moves_rows(spark, tmp_dir):
    path = f"{tmp_dir}/t"
    base = spark.createDataFrame([(1, "a", 10), (2, "b", 10), (3, "c", 20)], "k int, v string, p int")
    sinks.merge_upsert(spark, base, path, ["k"], ["p"])
    change = spark.createDataFrame([(1, "A", 10), (3, "C", 30), (4, "d", 30)], "k int, v string, p int")
    sinks.merge_upsert(spark, change, path, ["k"], ["p"])
    got = sorted(tuple(r) for r in spark.read.parquet(path).select("k", "v", "p").collect())
    assert got == [(1, "A", 10), (2, "b", 10), (3, "C", 30), (4, "d", 30)]
    dup = spark.createDataFrame([(5, "x", 10), (5, "y", 10)], "k int, v string, p int")
    try:
        sinks.merge_upsert(spark, dup, path, ["k"], ["p"])
        raised = False
    except ValueError:
        raised = True
    assert raised
    assert spark.read.parquet(path).count() == 4


def test_range_delete_keeps_null_keys_and_other_partitions(spark, tmp_dir):
    path = f"{tmp_dir}/r"
    df = spark.createDataFrame([(1, 1), (2, 1), (3, 2), (None, 2), (5, 3)], "k int, p int")
    df.write.partitionBy("p").parquet(path)
    sinks.delete_key_range(spark, path, "k", 1, 3, ["p"])
    assert sorted((r.k, r.p) for r in spark.read.parquet(path).collect() if r.k is not None) == [(5, 3)]
    assert spark.read.parquet(path).where("k IS NULL").count() == 1


def test_insert_if_absent_is_idempotent(spark, tmp_dir):
    path = f"{tmp_dir}/i"
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    sinks.insert_if_absent(spark, df, path, ["k"])
    sinks.insert_if_absent(spark, df, path, ["k"])
    assert spark.read.parquet(path).count() == 2


def _files(path):
    return {os.path.join(d, f) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def test_emptied_partitions_leave_other_files_in_place(spark, tmp_dir):
    path = f"{tmp_dir}/e"
    df = spark.createDataFrame([(1, 1), (2, 1), (3, 2), (4, 3)], "k int, p int")
    df.write.partitionBy("p").parquet(path)
    before = _files(f"{path}/p=2") | _files(f"{path}/p=3")
    sinks.delete_key_range(spark, path, "k", 1, 2, ["p"])
    assert before <= _files(path)
    assert sorted(r.k for r in spark.read.parquet(path).collect()) == [3, 4]


def test_range_replacement_adds_columns_and_keeps_other_files(spark, tmp_dir):
    path = f"{tmp_dir}/w"
    spark.createDataFrame([(1, "a", 10), (2, "b", 20), (3, "c", 21)], "k int, old string, p int").write.partitionBy("p").parquet(path)
    before = _files(f"{path}/p=10")
    for _ in range(2):  # a repeated run gives the same table
        rows = spark.createDataFrame([(5, 1.5, 20)], "k int, new double, p int")
        got = sinks.replace_partition_range(spark, rows, path, "p", 20, 29)
        assert {(r.k, r.old, r.new, r.p) for r in got.collect()} == {(1, "a", None, 10), (5, None, 1.5, 20)}
    assert before <= _files(path)


def test_a_repeated_key_is_found_and_hashed_keys_are_packed(spark, tmp_dir):
    rows = spark.createDataFrame([("a", 1), ("b", 1), (None, 1), ("a", 2)], "k string, v int")
    assert sinks.repeated_key(rows, ["k", "v"]) is None
    assert tuple(sinks.repeated_key(rows, ["k"])) == ("a", 2)
    assert tuple(sinks.repeated_key(rows.unionByName(rows).where("k IS NULL"), ["k"])) == (None, 2)
    keys = spark.range(20000).select(F.sha2(F.col("id").cast("string"), 256).alias("k")).coalesce(1)
    sinks.append_batch(keys, f"{tmp_dir}/keys")
    assert sum(p.stat().st_size for p in Path(f"{tmp_dir}/keys").glob("*.parquet")) < 20000 * 48


def test_tables_are_written_with_methods_short_enough_to_be_compiled(spark, tmp_dir):
    name = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(name)

    @F.udf("int")
    def limit(_):
        return int(TaskContext.get().getLocalProperty(name) or before)

    rows = spark.range(3).select(limit("id").alias("longest"))
    sinks.append_batch(rows, f"{tmp_dir}/appended")
    sinks.overwrite_partitioned(rows, f"{tmp_dir}/overwritten")
    for table in ("appended", "overwritten"):
        assert {r.longest for r in spark.read.parquet(f"{tmp_dir}/{table}").collect()} == {8000}
    assert spark.conf.get(name) == before
