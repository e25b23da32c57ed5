"""Business measures of the semantic model, as Spark aggregates.

Measures are evaluated over a flat flights frame with the staging names
(``FlightDate``, ``CarrierCode``, ``OriginCode``, ``DestCode``, ``DepTime``,
``DepDelay``, ``ArrDelay``, ``Cancelled``, ``Distance``).  ``Cancelled`` may be
an int flag (0/1, rarely 2) or a boolean; only 1/true counts as cancelled.

Every measure is built from additive parts (counts and sums), so a report is
two cheap aggregates: a first one by fine keys (flight columns and the codes a
dimension is joined on), then, after joining dimension attributes to that small
result, a second one by the requested grouping.  Dimensions are never joined to
the raw flights, and the first aggregate combines map-side, so a hot airport or
carrier costs no more than any other.

Empty-set rules: counts are 0 in a non-empty group, a share over no flights is
NULL, and a NULL on-time share scores -1.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# On-time threshold in minutes and the KPI bands of the on-time share.
ON_TIME_THRESHOLD = 15
KPI_TARGET = 0.80
KPI_WARNING = 0.70


def is_cancelled(c: str = "Cancelled") -> Column:
    """True only for a cancelled flag of 1 (or true); NULL and 2 are not cancelled."""
    return F.coalesce(F.col(c).cast("int") == 1, F.lit(False))


def is_on_time(cancelled: str = "Cancelled", arr_delay: str = "ArrDelay",
               threshold: int = ON_TIME_THRESHOLD, null_is_on_time: bool = False) -> Column:
    """Not cancelled and arrival delay under ``threshold``.

    A NULL arrival delay on a flight that was not cancelled (a diversion) is late
    unless ``null_is_on_time`` is set.
    """
    return ~is_cancelled(cancelled) & F.coalesce(F.col(arr_delay) < threshold,
                                                 F.lit(bool(null_is_on_time)))


def kpi_status(rate: str | Column, target: float = KPI_TARGET, warn: float = KPI_WARNING) -> Column:
    """1 at ``target`` or more, 0 at ``warn`` or more, else -1 (NULL included)."""
    rate = F.col(rate) if isinstance(rate, str) else rate
    return F.when(rate >= target, 1).when(rate >= warn, 0).otherwise(-1).cast("int")


# Additive parts every measure is derived from: name -> aggregate over flights.
PARTS: dict[str, Callable[[], Column]] = {
    "_n": lambda: F.count(F.lit(1)),
    "_cancelled": lambda: F.count_if(is_cancelled()),
    "_on_time": lambda: F.count_if(is_on_time()),
    "_dep_sum": lambda: F.sum(F.col("DepDelay").cast("bigint")),
    "_dep_n": lambda: F.count("DepDelay"),
    "_arr_sum": lambda: F.sum(F.col("ArrDelay").cast("bigint")),
    "_arr_n": lambda: F.count("ArrDelay"),
    "_dist_sum": lambda: F.sum(F.col("Distance").cast("bigint")),
    "_dist_n": lambda: F.count("Distance"),
}


def _ratio(num: str, den: str) -> Column:
    return F.try_divide(F.col(num).cast("double"), F.col(den).cast("double"))


# Named measures over the combined parts.  Names follow the semantic model.
MEASURES: dict[str, Callable[[], Column]] = {
    "Flights": lambda: F.col("_n"),
    "TotalFlights": lambda: F.col("_n"),
    "CancelledFlights": lambda: F.col("_cancelled"),
    "CancelledPct": lambda: _ratio("_cancelled", "_n"),
    "OnTimeFlights": lambda: F.col("_on_time"),
    "OnTimePct": lambda: _ratio("_on_time", "_n"),
    "AvgDepDelay": lambda: _ratio("_dep_sum", "_dep_n"),
    "AvgArrDelay": lambda: _ratio("_arr_sum", "_arr_n"),
    "DepDelayed": lambda: F.col("_dep_n"),
    "ArrDelayed": lambda: F.col("_arr_n"),
    "TotalDistance": lambda: F.col("_dist_sum"),
    "AvgDistance": lambda: _ratio("_dist_sum", "_dist_n"),
    "KpiStatus": lambda: kpi_status(_ratio("_on_time", "_n")),
}

# Which parts each measure needs, so a report computes only those.
_NEEDS = {
    "Flights": ["_n"], "TotalFlights": ["_n"], "CancelledFlights": ["_cancelled"],
    "CancelledPct": ["_cancelled", "_n"], "OnTimeFlights": ["_on_time"],
    "OnTimePct": ["_on_time", "_n"], "AvgDepDelay": ["_dep_sum", "_dep_n"],
    "AvgArrDelay": ["_arr_sum", "_arr_n"], "DepDelayed": ["_dep_n"], "ArrDelayed": ["_arr_n"],
    "TotalDistance": ["_dist_sum"], "AvgDistance": ["_dist_sum", "_dist_n"],
    "KpiStatus": ["_on_time", "_n"],
}


def parts_for(measures: list[str]) -> list[str]:
    """The additive parts the measures need, in a stable order."""
    unknown = [m for m in measures if m not in MEASURES]
    if unknown:
        raise ValueError(f"unknown measures: {unknown}; known: {sorted(MEASURES)}")
    need = {p for m in measures for p in _NEEDS[m]} | {"_n"}
    return [p for p in PARTS if p in need]


def partial_aggregate(flights: DataFrame, keys: list[str | Column], measures: list[str]) -> DataFrame:
    """First stage: the additive parts by ``keys`` (columns or named expressions)."""
    return flights.groupBy(*keys).agg(*[PARTS[p]().alias(p) for p in parts_for(measures)])


def combine(parts: DataFrame, by: list[str | Column], measures: list[str]) -> DataFrame:
    """Second stage: sum the parts by ``by`` and derive the named measures."""
    sums = [F.sum(p).alias(p) for p in parts_for(measures)]
    grouped = parts.groupBy(*by).agg(*sums) if by else parts.agg(*sums)
    return finish(grouped, measures)


def finish(grouped: DataFrame, measures: list[str]) -> DataFrame:
    """Derive the named measures from summed parts and drop the parts."""
    keep = [c for c in grouped.columns if not c.startswith("_")]
    return grouped.select(*keep, *[MEASURES[m]().alias(m) for m in measures])


def evaluate_measures(flights: DataFrame, measures: list[str], by: list[str] | None = None,
                      filters: Column | None = None) -> DataFrame:
    """Evaluate named measures for any grouping of flight columns and any filter.

    ``flights`` already carries the dimension attributes a grouping or a filter
    needs (see ``plans.reports.sliceable_flights``).  ``by=[]`` is the grand
    total.  A filter restricts the flights before aggregation, like a slicer.
    """
    by = list(by or [])
    df = flights if filters is None else flights.where(filters)
    if not by:
        return combine(partial_aggregate(df, [], measures), [], measures)
    # Grouped by the final keys already: derive the measures without a second pass.
    return finish(partial_aggregate(df, by, measures), measures)


def month_start(c: str = "FlightDate") -> Column:
    """First day of the month of a date."""
    return F.trunc(F.col(c), "month")


def period_change(counts: DataFrame, keys: list[str], period: str, value: str,
                  months_back: int, first_period, last_period,
                  cur: str = "Cur", prev: str = "Prev", change: str = "Change") -> DataFrame:
    """Compare each period's value with the period ``months_back`` earlier.

    ``counts`` holds one row per (keys, period) with a count.  Periods shift by
    calendar months with ``add_months`` on the period start and are matched by a
    null-safe full outer join, never by row position, so a missing month is a
    real zero.  Rows are kept for periods within [first_period, last_period] that
    have a current or a previous value.  The change is ``(cur - prev) / prev``,
    NULL when there is no previous value; a period with no current value after a
    non-empty one gives -1.
    """
    current = counts.select(*keys, F.col(period).alias("_p"), F.col(value).alias("_cur"))
    shifted = counts.select(*[F.col(k).alias("_s_" + k) for k in keys],
                            F.add_months(F.col(period), months_back).alias("_sp"),
                            F.col(value).alias("_prev"))
    cond = F.col("_p").eqNullSafe(F.col("_sp"))
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col("_s_" + k))
    joined = current.join(shifted, cond, "full_outer")
    out = joined.select(
        *[F.coalesce(F.col(k), F.col("_s_" + k)).alias(k) for k in keys],
        F.coalesce("_p", "_sp").alias(period),
        F.coalesce("_cur", F.lit(0)).cast("bigint").alias(cur),
        F.coalesce("_prev", F.lit(0)).cast("bigint").alias(prev))
    out = out.where(F.col(period).between(F.lit(first_period), F.lit(last_period)))
    return out.withColumn(change, F.when(F.col(prev) != 0, (F.col(cur) - F.col(prev)) / F.col(prev)))
