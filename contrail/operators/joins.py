"""Star joins: flattening, role-playing dimensions and row security.

Dimensions are small (days, carriers, airports).  A broadcast hint is placed
only after checking the dimension's row count against a bound; beyond it the
join is left to the optimizer (sort-merge, or a broadcast chosen by adaptive
execution from the measured size).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dimension broadcast on an explicit hint.
BROADCAST_MAX_ROWS = 1_000_000


def broadcast_if_small(dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``dim`` with a broadcast hint when it holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows of an already materialized
    dimension, so it is cheap; an oversized dimension is joined without a hint.
    """
    n = dim.limit(max_rows + 1).count()
    return F.broadcast(dim) if n <= max_rows else dim


FLAT_COLUMNS = ["StagingFlightID", "FlightDate", "CarrierCode", "CarrierName", "OriginCode",
                "OriginName", "OriginCity", "OriginState", "DestCode", "DestName", "DestCity",
                "DestState", "DepTime", "ArrTime", "DepDelayMin", "ArrDelayMin", "Cancelled",
                "CancellationCode", "Diverted", "DistanceMiles", "IsOnTime"]


def flatten_star(fact: DataFrame, dim_date: DataFrame, dim_carrier: DataFrame,
                 dim_airport: DataFrame) -> DataFrame:
    """Fact resolved through the calendar, current carriers and both airport roles.

    Four inner equi-joins: a fact row with any unresolved key drops out.  The
    airport dimension plays origin and destination under two aliases.
    """
    d = broadcast_if_small(dim_date.select("DateKey", F.col("DateValue").alias("FlightDate")))
    c = broadcast_if_small(dim_carrier.where(F.col("IsCurrent"))
                           .select("CarrierHK", "CarrierCode", "CarrierName"))
    ap = dim_airport.select("AirportHK", "AirportCode", "AirportName", "CityName", "State")
    o = broadcast_if_small(ap.select(F.col("AirportHK").alias("OriginHK"),
                                     F.col("AirportCode").alias("OriginCode"),
                                     F.col("AirportName").alias("OriginName"),
                                     F.col("CityName").alias("OriginCity"),
                                     F.col("State").alias("OriginState")))
    de = broadcast_if_small(ap.select(F.col("AirportHK").alias("DestHK"),
                                      F.col("AirportCode").alias("DestCode"),
                                      F.col("AirportName").alias("DestName"),
                                      F.col("CityName").alias("DestCity"),
                                      F.col("State").alias("DestState")))
    flat = (fact.join(d, "DateKey").join(c, "CarrierHK").join(o, "OriginHK").join(de, "DestHK"))
    return flat.select(*FLAT_COLUMNS)


def join_dimension_role(fact: DataFrame, dim: DataFrame, role: str = "origin",
                        key: str = "AirportHK", prefix: str | None = None) -> DataFrame:
    """Attach a role-playing dimension by origin (default) or destination key."""
    fk = {"origin": "OriginHK", "destination": "DestHK"}[role]
    prefix = prefix if prefix is not None else ("Origin" if role == "origin" else "Dest")
    cols = [F.col(key).alias("_rk")] + [F.col(c).alias(prefix + c) for c in dim.columns if c != key]
    d = broadcast_if_small(dim.select(*cols))
    return fact.join(d, fact[fk] == d["_rk"], "left").drop("_rk")


# Row-security roles: role -> allowed origin states (None: everything).
ROLES = {"Analyst": None,
         "EastCoastAnalysts": ["NY", "NJ", "PA", "MA", "CT", "RI", "VT", "NH", "ME"]}


def apply_row_security(fact: DataFrame, dim_airport: DataFrame, role: str,
                       fact_key: str = "OriginHK", state_col: str = "State") -> DataFrame:
    """Flights a role may see, filtered through the origin airport only.

    The allowed airports are a filter of the dimension, applied to the fact by
    a semi-join before any aggregate; a NULL state or an unknown role sees
    nothing.
    """
    if role not in ROLES:
        return fact.where(F.lit(False))
    states = ROLES[role]
    if states is None:
        return fact
    allowed = dim_airport.where(F.col(state_col).isin(*states)).select(F.col("AirportHK").alias(fact_key))
    return fact.join(broadcast_if_small(allowed), fact_key, "left_semi")
