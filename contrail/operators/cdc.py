"""Change capture: decoding, windows, net changes, snapshots and apply.

A change feed holds one row per change image, ordered by the log position of its
transaction and its sequence within it, ``(start_lsn, seq_val)``.  Positions are
binary and Spark compares binary values as unsigned bytes, which is the order of
the log.  Operations: 1 delete, 2 insert, 3 update before-image, 4 update
after-image.

Every reduction here is an aggregate keyed by the row id (the greatest or least
struct that starts with the position), so it combines map-side and a flight with
many changes never needs all of them in one task; no window over a key is used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Row image of the flights change feed, in source order.
FLIGHT_IMAGE = [
    "year", "month", "flight_date", "carrier_code", "origin_airport_id", "origin_code",
    "origin_city", "dest_airport_id", "dest_code", "dest_city", "dep_time", "dep_delay",
    "arr_time", "arr_delay", "cancelled", "cancellation_code", "diverted", "distance",
]

# The same image under the staging table's names.
STAGING_NAMES = {
    "year": "Year", "month": "Month", "flight_date": "FlightDate", "carrier_code": "CarrierCode",
    "origin_airport_id": "OriginAirportID", "origin_code": "OriginCode", "origin_city": "OriginCity",
    "dest_airport_id": "DestAirportID", "dest_code": "DestCode", "dest_city": "DestCity",
    "dep_time": "DepTime", "dep_delay": "DepDelay", "arr_time": "ArrTime", "arr_delay": "ArrDelay",
    "cancelled": "Cancelled", "cancellation_code": "CancellationCode", "diverted": "Diverted",
    "distance": "Distance",
}

# Operation codes and their names.
OPERATION_NAMES = {1: "DELETE", 2: "INSERT", 3: "UPDATE_BEFORE", 4: "UPDATE_AFTER"}
DELIVERED_OPS = (1, 2, 4)

CHANGE_ID = ["start_lsn", "seq_val", "operation", "flight_id"]


def operation_name(c: str | Column) -> Column:
    """Operation code to its name."""
    c = F.col(c) if isinstance(c, str) else c
    expr = None
    for code, name in OPERATION_NAMES.items():
        expr = F.when(c == code, name) if expr is None else expr.when(c == code, name)
    return expr


def distinct_changes(feed: DataFrame, ops: tuple[int, ...] = DELIVERED_OPS,
                     change_id: list[str] = CHANGE_ID) -> DataFrame:
    """One row per distinct change among ``ops``; re-delivered copies count once."""
    return feed.where(F.col("operation").isin(*ops)).dropDuplicates(change_id)


def latest_change(feed: DataFrame, key: str = "flight_id", image: list[str] | None = None,
                  ops: tuple[int, ...] = DELIVERED_OPS,
                  position: tuple[str, ...] = ("start_lsn", "seq_val"),
                  tiebreak: tuple[str, ...] = ("extracted_at",)) -> DataFrame:
    """Per key, the change with the greatest position among ``ops``.

    Returns ``key``, ``operation``, the position columns and the ``image`` columns
    of that change.  Re-delivered copies are identical, so they never change the
    result, and neither does the order rows arrive in.  Two different images at
    one position (a corrupt capture) are settled by the later delivery
    (``tiebreak``), then by the operation and image themselves, so the pick is
    deterministic.  It is one ``max`` over a struct, which combines map-side.
    """
    image = list(FLIGHT_IMAGE if image is None else image)
    tiebreak = tuple(t for t in tiebreak if t in feed.columns)
    carried = ["operation", *position, *[c for c in image if c not in position]]
    best = F.max(F.struct(*[F.col(c).alias("_o_" + c) for c in (*position, *tiebreak)],
                          *[F.col(c) for c in carried])).alias("_c")
    latest = feed.where(F.col("operation").isin(*ops)).groupBy(key).agg(best)
    return latest.select(key, *[F.col("_c." + c).alias(c) for c in carried])


def current_state(feed: DataFrame, key: str = "flight_id", image: list[str] | None = None,
                  position: tuple[str, ...] = ("start_lsn", "seq_val")) -> DataFrame:
    """The table the feed describes: each key's latest image unless it was deleted.

    Only the ``image`` columns requested are carried through the shuffle, so a
    report that needs four columns reads and moves four columns.
    """
    latest = latest_change(feed, key, image, DELIVERED_OPS, position)
    return latest.where(F.col("operation") != 1).drop("operation")


def to_staging_names(df: DataFrame) -> DataFrame:
    """Rename feed image columns to staging names; other columns are kept."""
    return df.select(*[F.col(c).alias(STAGING_NAMES.get(c, c)) for c in df.columns])


def decode_changes(df: DataFrame) -> DataFrame:
    """Decoded change rows: Operation name, StartLSN, SeqVal, FlightID, staging image."""
    return df.select(
        operation_name("operation").alias("Operation"),
        F.col("start_lsn").alias("StartLSN"),
        F.col("seq_val").alias("SeqVal"),
        F.col("flight_id").alias("FlightID"),
        *[F.col(c).alias(STAGING_NAMES[c]) for c in FLIGHT_IMAGE],
    )


def changes_between(feed: DataFrame, from_lsn, to_lsn, lower_inclusive: bool = True) -> DataFrame:
    """Decoded changes with ``from_lsn <= start_lsn <= to_lsn``, without before-images.

    With ``lower_inclusive=False`` the lower bound is exclusive, which is how an
    incremental pull reads after its stored watermark.  A ``None`` lower bound
    means the start of the feed.
    """
    lsn = F.col("start_lsn")
    cond = lsn <= F.lit(to_lsn)
    if from_lsn is not None:
        cond = cond & ((lsn >= F.lit(from_lsn)) if lower_inclusive else (lsn > F.lit(from_lsn)))
    return decode_changes(distinct_changes(feed.where(cond)))


def net_changes(feed: DataFrame, from_lsn=None, to_lsn=None, key: str = "flight_id") -> DataFrame:
    """One net change per key over a log range.

    The first and last change of each key are found in one aggregate.  Insert
    then delete cancels out; a final delete is ``DELETE`` with the deleted image;
    otherwise a range that starts with an insert is ``INSERT`` and any other is
    ``UPDATE``, carrying the last image and position.
    """
    cond = F.col("operation").isin(*DELIVERED_OPS)
    if from_lsn is not None:
        cond = cond & (F.col("start_lsn") >= F.lit(from_lsn))
    if to_lsn is not None:
        cond = cond & (F.col("start_lsn") <= F.lit(to_lsn))
    carried = ["operation", "start_lsn", "seq_val", *FLIGHT_IMAGE]
    tiebreak = [F.col(t).alias("_o_" + t) for t in ("extracted_at",) if t in feed.columns]
    last = F.max(F.struct(F.col("start_lsn").alias("_o_lsn"), F.col("seq_val").alias("_o_seq"),
                          *tiebreak, *[F.col(c) for c in carried]))
    first = F.min(F.struct(F.col("start_lsn").alias("_o_lsn"), F.col("seq_val").alias("_o_seq"),
                           F.col("operation")))
    agg = (feed.where(cond).groupBy(key).agg(first.operation.alias("_first_op"), last.alias("_last")))
    last_op = F.col("_last.operation")
    op = (F.when(last_op == 1, "DELETE")
          .when(F.col("_first_op") == 2, "INSERT")
          .otherwise("UPDATE"))
    return (agg.where(~((F.col("_first_op") == 2) & (last_op == 1)))
            .select(F.col(key).alias("FlightID"), op.alias("Operation"),
                    F.col("_last.start_lsn").alias("StartLSN"),
                    F.col("_last.seq_val").alias("SeqVal"),
                    *[F.col("_last." + c).alias(STAGING_NAMES[c]) for c in FLIGHT_IMAGE]))


def capture_changes(before: DataFrame, after: DataFrame, key: str = "FlightID",
                    image: list[str] | None = None) -> DataFrame:
    """Diff two snapshots into INSERT, DELETE and UPDATE_BEFORE/UPDATE_AFTER rows.

    One full outer join on the key; a row is updated when any image column
    differs, NULL equal to NULL.  An update emits its two images with one
    ``explode`` instead of a second pass over the data.
    """
    image = list(image if image is not None else [c for c in before.columns if c != key])
    b = before.select(F.col(key).alias("_k"), F.struct(*image).alias("_b"))
    a = after.select(F.col(key).alias("_k2"), F.struct(*image).alias("_a"))
    j = b.join(a, F.col("_k") == F.col("_k2"), "full_outer")
    only_after = F.col("_k").isNull()
    only_before = F.col("_k2").isNull()
    differs = ~F.col("_b").eqNullSafe(F.col("_a"))
    rows = F.when(only_after, F.array(F.struct(F.lit("INSERT").alias("op"), F.col("_a").alias("img")))) \
        .when(only_before, F.array(F.struct(F.lit("DELETE").alias("op"), F.col("_b").alias("img")))) \
        .when(differs, F.array(F.struct(F.lit("UPDATE_BEFORE").alias("op"), F.col("_b").alias("img")),
                               F.struct(F.lit("UPDATE_AFTER").alias("op"), F.col("_a").alias("img"))))
    out = (j.select(F.coalesce("_k", "_k2").alias(key), F.explode(rows).alias("_r")))
    return out.select(key, F.col("_r.op").alias("Operation"),
                      *[F.col("_r.img." + c).alias(c) for c in image])


def apply_changes(target: DataFrame | None, changes: DataFrame, key: str = "FlightID",
                  position: tuple[str, str] = ("StartLSN", "SeqVal"),
                  op_col: str = "Operation") -> DataFrame:
    """Merge decoded changes into a target that keeps delete markers.

    The target has one row per key with its last applied position, an
    ``IsDeleted`` marker and the image.  Target rows and changes are reduced
    together by key to the greatest position, so the result does not depend on
    batching, order or re-delivery, and a late insert of a deleted key stays
    deleted as its position is older than the delete's.  Filter ``IsDeleted`` to
    get the visible table.
    """
    image = [c for c in changes.columns if c not in (key, op_col, *position)]
    incoming = changes.where(F.col(op_col) != "UPDATE_BEFORE").select(
        key, *position, (F.col(op_col) == "DELETE").alias("IsDeleted"), *image)
    both = incoming if target is None else target.select(incoming.columns).unionByName(incoming)
    carried = [*position, "IsDeleted", *image]
    # One total order (position, then marker and image), so ties at one
    # position resolve the same way on every run and recomputation.
    merged = both.groupBy(key).agg(F.max(F.struct(*carried)).alias("_c"))
    return merged.select(key, *[F.col("_c." + c).alias(c) for c in carried])


def read_position(watermarks: DataFrame, table_name: str) -> tuple[int, bytes | None]:
    """The number of the log that ``table_name`` is pulled from, and the last position
    pulled (``None`` before the first pull and after a reset).

    Every pull and every reset appends a row.  Positions only grow within one log, and
    a log that restarts gets the next number, so the greatest of both counts.  Tables
    without ``log_no`` have known a single log.
    """
    log_no = F.coalesce(F.col("log_no"), F.lit(1)) if "log_no" in watermarks.columns else F.lit(1)
    last = (watermarks.where(F.col("table_name") == table_name)
            .agg(F.max(F.struct(log_no.alias("log_no"), "last_lsn")).alias("p")).first().p)
    return (1, None) if last is None else (last.log_no, None if last.last_lsn is None else bytes(last.last_lsn))


def read_watermark(watermarks: DataFrame, table_name: str) -> bytes | None:
    """The last position pulled for ``table_name`` (see ``read_position``)."""
    return read_position(watermarks, table_name)[1]


def expire_changes(feed: DataFrame, last_lsn, table_name: str, now,
                   minutes: int = 10080) -> tuple[DataFrame, DataFrame]:
    """Split the feed by retention and report the pull watermark against it.

    Returns ``(retained_feed, status)``.  ``status`` is one row: the watermark,
    the retained position range, retained and expired distinct change counts and
    ``NEW`` (no watermark), ``BEHIND`` (an expired change lies after the
    watermark, so it was lost before being pulled), ``AHEAD`` (the watermark is
    past every change) or ``OK``.  All figures come from one aggregate.
    """
    cutoff = F.lit(now).cast("timestamp") - F.make_interval(mins=F.lit(int(minutes)))
    expired = F.coalesce(F.col("commit_at") < cutoff, F.lit(False))
    changes = feed.select(*CHANGE_ID, expired.alias("_expired")).dropDuplicates(CHANGE_ID)
    lsn = F.col("start_lsn")
    wm = F.lit(last_lsn).cast("binary")
    stats = changes.agg(
        F.min(F.when(~F.col("_expired"), lsn)).alias("RetainedMinLSN"),
        F.max(F.when(~F.col("_expired"), lsn)).alias("RetainedMaxLSN"),
        F.count_if(~F.col("_expired")).alias("RetainedRows"),
        F.count_if(F.col("_expired")).alias("ExpiredRows"),
        F.max(F.when(F.col("_expired"), lsn)).alias("_max_expired"),
        F.max(lsn).alias("_max_all"))
    status = (F.when(wm.isNull(), "NEW")
              .when(F.coalesce(F.col("_max_expired") > wm, F.lit(False)), "BEHIND")
              .when(F.coalesce(wm > F.col("_max_all"), F.col("_max_all").isNull()), "AHEAD")
              .otherwise("OK"))
    report = stats.select(F.lit(table_name).alias("TableName"), wm.alias("LastLSN"),
                          "RetainedMinLSN", "RetainedMaxLSN", "RetainedRows", "ExpiredRows",
                          status.alias("Status"))
    retained = feed.where(~expired)
    return retained, report
