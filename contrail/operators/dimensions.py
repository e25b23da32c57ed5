"""Dimension builders: calendar, carriers (type 1 seed and type 2 history),
the role-playing airport dimension, and attribute lookups.

Dimensions are small next to the fact: one row per day, carrier or airport.
They are built with ordinary aggregates and joins; none needs a window over
an unbounded group.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.hashing import code_key, composite_key

# Calendar range of the warehouse and the month its fiscal year starts.
CALENDAR_START = dt.date(2020, 1, 1)
CALENDAR_END = dt.date(2030, 12, 31)
FISCAL_START_MONTH = 7

# Start of validity for seeded carrier rows.
SEED_VALID_FROM = dt.datetime(2020, 1, 1)


def normalized_code(c: str | Column) -> Column:
    """Codes compare after trimming and upper-casing."""
    c = F.col(c) if isinstance(c, str) else c
    return F.upper(F.trim(c))


def generate_date_dim(spark: SparkSession, start=CALENDAR_START, end=CALENDAR_END,
                      fiscal_start: int = FISCAL_START_MONTH, now=None) -> DataFrame:
    """Daily calendar from ``start`` to ``end`` inclusive.

    Weekday numbering is 1 = Sunday to 7 = Saturday.  The fiscal year starting
    in ``fiscal_start`` is named after the calendar year it ends in, so July 2024
    is fiscal 2025 Q1.  ``IsHoliday`` is false until a holiday list is joined.
    The rows come from one ``range`` spread over the cluster, not from a loop.
    """
    days = (end - start).days + 1
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    fiscal_month = ((F.month("DateValue") - fiscal_start + 12) % 12)
    df = spark.range(0, days).select(d.alias("DateValue"))
    return df.select(
        (F.year("DateValue") * 10000 + F.month("DateValue") * 100 + F.dayofmonth("DateValue"))
        .cast("int").alias("DateKey"),
        "DateValue",
        F.year("DateValue").alias("Year"),
        F.quarter("DateValue").alias("Quarter"),
        F.month("DateValue").alias("Month"),
        F.date_format("DateValue", "MMMM").alias("MonthName"),
        F.dayofmonth("DateValue").alias("Day"),
        F.dayofweek("DateValue").alias("DayOfWeek"),
        F.date_format("DateValue", "EEEE").alias("DayName"),
        F.dayofweek("DateValue").isin(1, 7).alias("IsWeekend"),
        F.lit(False).alias("IsHoliday"),
        (F.year("DateValue") + F.when(F.month("DateValue") >= fiscal_start, 1).otherwise(0)
         if fiscal_start > 1 else F.year("DateValue")).cast("int").alias("FiscalYear"),
        ((fiscal_month / 3).cast("int") + 1).alias("FiscalQuarter"),
        F.lit(now).cast("timestamp").alias("LoadedAt"),
    )


def observed_date_dim(df: DataFrame, col: str = "FlightDate") -> DataFrame:
    """Calendar rows for only the dates present in ``df``."""
    dates = df.where(F.col(col).isNotNull()).select(F.col(col).alias("DateValue")).distinct()
    return dates.select(
        (F.year("DateValue") * 10000 + F.month("DateValue") * 100 + F.dayofmonth("DateValue"))
        .cast("int").alias("DateKey"),
        "DateValue", F.year("DateValue").alias("Year"), F.quarter("DateValue").alias("Quarter"),
        F.month("DateValue").alias("Month"), F.dayofmonth("DateValue").alias("Day"),
        F.dayofweek("DateValue").alias("DayOfWeek"))


def observed_code_dim(df: DataFrame, col: str, name_col: str) -> DataFrame:
    """Distinct non-NULL codes of ``col`` with a NULL name column."""
    return (df.where(F.col(col).isNotNull()).select(F.col(col)).distinct()
            .withColumn(name_col, F.lit(None).cast("string")))


def latest_airport_attributes(lookup: DataFrame) -> DataFrame:
    """One lookup row per normalized airport code: the latest ``updated_at``,
    then the smallest ``airport_name``.  Columns keep the lookup's names, with
    the normalized code in ``airport_code``.

    One aggregate: ``min`` over (negated update time, name, the other
    attributes), so the pick combines map-side and is the same on every
    recomputation even when two rows tie on time and name.
    """
    attrs = ["airport_name", "city_name", "state", "country", "latitude", "longitude", "time_zone"]
    rows = lookup.select(normalized_code("airport_code").alias("airport_code"), "updated_at", *attrs)
    best = F.min(F.struct((-F.unix_micros("updated_at")).alias("_u"),
                          F.col("airport_name").isNull().alias("_nn"), *[F.col(a) for a in attrs]))
    pick = rows.groupBy("airport_code").agg(best.alias("_a"))
    return pick.select("airport_code", *[F.col("_a." + a).alias(a) for a in attrs])


def latest_carrier_attributes(snapshots: DataFrame) -> DataFrame:
    """Per normalized carrier code, its row in the latest snapshot listing it
    (ties: greater ``extracted_at``, then greater name).  Attributes are kept
    exactly as given."""
    attrs = ["carrier_name", "carrier_type", "country"]
    rows = snapshots.select(normalized_code("carrier_code").alias("carrier_code"),
                            "snapshot_date", "extracted_at", *attrs)
    pick = rows.groupBy("carrier_code").agg(
        F.max_by(F.struct(*attrs),
                 F.struct("snapshot_date", "extracted_at", "carrier_name", "carrier_type",
                          "country")).alias("_a"))
    return pick.select("carrier_code", *[F.col("_a." + a).alias(a) for a in attrs])


def record_hash(code: str | Column, attrs: list[str | Column]) -> Column:
    """Change-detection hash of a member: its code and attributes joined by '|',
    NULLs skipped, with no further normalization."""
    return composite_key([code, *attrs], sep="|")


def seed_carriers(snapshots: DataFrame, now, valid_from=SEED_VALID_FROM) -> DataFrame:
    """Carrier dimension seed: one current row per carrier of the latest snapshot.

    The latest ``snapshot_date`` is found with a single aggregate and kept with a
    semi-join on that date; within it a code listed twice keeps the row with the
    greater ``extracted_at``, then the greater name.
    """
    attrs = ["carrier_name", "carrier_type", "country"]
    last_date = snapshots.agg(F.max("snapshot_date").alias("snapshot_date"))
    latest = snapshots.join(last_date, "snapshot_date", "left_semi")
    rows = latest.select(normalized_code("carrier_code").alias("CarrierCode"), "extracted_at", *attrs)
    pick = rows.groupBy("CarrierCode").agg(
        F.max_by(F.struct(*attrs), F.struct("extracted_at", "carrier_name", "carrier_type",
                                            "country")).alias("_a"))
    return pick.select(
        code_key("CarrierCode").alias("CarrierHK"),
        "CarrierCode",
        F.col("_a.carrier_name").alias("CarrierName"),
        F.col("_a.carrier_type").alias("CarrierType"),
        F.col("_a.country").alias("Country"),
        F.lit(valid_from).cast("timestamp").alias("ValidFrom"),
        F.lit(None).cast("timestamp").alias("ValidTo"),
        F.lit(True).alias("IsCurrent"),
        record_hash("CarrierCode", ["_a.carrier_name", "_a.carrier_type", "_a.country"])
        .alias("RecordHash"),
        F.lit(now).cast("timestamp").alias("LoadedAt"),
    )


def conform_role_dimension(df: DataFrame, roles: list[tuple[str, str, str]],
                           key: str = "AirportCode", attr: str = "CityName") -> DataFrame:
    """One row per code over several roles of a flight, e.g. origin and destination.

    ``roles`` lists ``(role_name, code_col, attr_col)`` in preference order.  The
    attribute chosen for a code is a non-NULL one first, then the earliest role,
    then the smallest text, so the result does not depend on input order.  Codes
    are trimmed and upper-cased; NULL codes are ignored.
    """
    parts = None
    for rank, (_, code_col, attr_col) in enumerate(roles):
        part = df.select(normalized_code(code_col).alias(key), F.col(attr_col).alias(attr),
                         F.lit(rank).alias("_role"))
        parts = part if parts is None else parts.unionByName(part)
    parts = parts.where(F.col(key).isNotNull())
    best = parts.groupBy(key).agg(
        F.min(F.struct(F.col(attr).isNull().alias("_null"), F.col("_role"), F.col(attr))).alias("_b"))
    return best.select(code_key(key).alias("AirportHK"), key, F.col("_b." + attr).alias(attr))


def flag_members(dim: DataFrame, col: str, values: list[str], flag: str,
                 now, updated_col: str = "UpdatedAt") -> DataFrame:
    """Set ``flag`` true for members whose ``col`` is in ``values`` and stamp them."""
    hit = F.col(col).isin(*values)
    out = dim.withColumn(flag, F.coalesce(hit, F.lit(False)))
    prior = F.col(updated_col) if updated_col in dim.columns else F.lit(None).cast("timestamp")
    return out.withColumn(updated_col, F.when(hit, F.lit(now).cast("timestamp")).otherwise(prior))


def scd1_enrich(dim: DataFrame, source: DataFrame, key: str, source_key: str,
                attrs: dict[str, str]) -> DataFrame:
    """Overwrite attributes of ``dim`` from ``source`` (type 1); members the source
    lacks get NULL attributes.  ``attrs`` maps dimension column -> source column.
    The source holds one row per key, so the left join never multiplies rows."""
    src = source.select(F.col(source_key).alias("_sk"),
                        *[F.col(s).alias("_s_" + d) for d, s in attrs.items()])
    joined = dim.join(src, dim[key] == src["_sk"], "left")
    cols = [c for c in dim.columns if c not in attrs]
    return joined.select(*cols, *[F.col("_s_" + d).alias(d) for d in attrs])


def current_rows(dim: DataFrame, flag: str = "IsCurrent") -> DataFrame:
    """Current version of each member of a type 2 dimension."""
    return dim.where(F.col(flag))


def scd2_history(snapshots: DataFrame, code: str = "carrier_code", date: str = "snapshot_date",
                 attrs: tuple[str, ...] = ("carrier_name", "carrier_type", "country"),
                 tiebreak: str = "extracted_at") -> DataFrame:
    """Type 2 history from dated full snapshots.

    Per snapshot a code keeps one row (greater ``tiebreak``, then greater record
    hash).  Walking a code's snapshots in date order, a version opens at the
    first snapshot and whenever the record hash differs from the previous
    listing's hash; an equal hash or a missing snapshot changes nothing, and a
    return to an old record opens a new version.  A version ends where the next
    opens.  ``Listings`` holds the date and ``tiebreak`` of every snapshot that lists
    the version, and ``LastListed`` its last date.  Windows are partitioned by code,
    one partition per carrier and its dated listings, which stays small however many
    flights there are.
    """
    from pyspark.sql import Window

    rows = snapshots.dropDuplicates().select(
        normalized_code(code).alias("CarrierCode"), F.col(date).alias("_d"),
        F.col(tiebreak).alias("_t"), *[F.col(a) for a in attrs])
    rows = rows.withColumn("RecordHash", record_hash("CarrierCode", list(attrs)))
    per_day = rows.groupBy("CarrierCode", "_d").agg(
        F.max(F.struct("_t", "RecordHash", *attrs)).alias("_r"))
    by_code = Window.partitionBy("CarrierCode").orderBy("_d")
    opens = ~F.col("_r.RecordHash").eqNullSafe(F.lag("_r.RecordHash").over(by_code))
    versions = (per_day.withColumn("_opens", opens.cast("int")).withColumn("_version", F.sum("_opens").over(by_code))
                .groupBy("CarrierCode", "_version").agg(
                    F.min_by("_r", "_d").alias("_r"), F.min("_d").alias("_d"), F.max("_d").alias("LastListed"),
                    F.sort_array(F.collect_list(F.struct("_d", "_r._t"))).alias("_listings")))
    versions = versions.withColumn("_next", F.lead("_d").over(by_code))
    return versions.select(
        code_key("CarrierCode").alias("CarrierHK"), "CarrierCode",
        F.col("_r.carrier_name").alias("CarrierName"),
        F.col("_r.carrier_type").alias("CarrierType"),
        F.col("_r.country").alias("Country"),
        F.col("_d").cast("timestamp").alias("ValidFrom"),
        F.col("_next").cast("timestamp").alias("ValidTo"),
        F.col("_next").isNull().alias("IsCurrent"),
        F.col("_r.RecordHash").alias("RecordHash"), "LastListed",
        F.col("_listings").cast("array<struct<ListedOn: date, ExtractedAt: timestamp>>").alias("Listings"))


def scd2_apply(dim: DataFrame | None, snapshots: DataFrame) -> DataFrame:
    """Apply snapshots to an existing type 2 dimension, in any order of arrival.

    The stored versions tell every earlier listing, so they are folded together with
    the new ones as if all snapshots had come at once: a late snapshot can open a
    version between others, split one in two or move a start back, and applying a
    snapshot again changes nothing.
    """
    if dim is None:
        return scd2_history(snapshots)
    earlier = dim.select(
        F.col("CarrierCode").alias("carrier_code"), F.explode("Listings").alias("_l"),
        F.col("CarrierName").alias("carrier_name"), F.col("CarrierType").alias("carrier_type"),
        F.col("Country").alias("country")).select(
        "carrier_code", F.col("_l.ListedOn").alias("snapshot_date"), F.col("_l.ExtractedAt").alias("extracted_at"),
        "carrier_name", "carrier_type", "country")
    return scd2_history(earlier.unionByName(snapshots.select(earlier.columns)))
