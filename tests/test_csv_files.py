"""Reading landed CSV files: an exact round trip of table lines written as
files with their own headers and encodings."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest
from contrail.sources.tables import read_table


def _quote(v):
    """Quoted text; a NULL is written as an unquoted empty field."""
    return "" if v is None else '"' + v.replace('"', '""') + '"'


def _month(folder, name, rows, header="FL_DATE,YEAR,MONTH,ORIGIN,DEST,CARRIER,DEP_TIME,ARR_TIME,CANCELLED,EXTRA"):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w", newline="") as fh:
        fh.write("\r\n".join([header, *rows]) + "\r\n")


def test_folders_loaded_in_turn_reach_the_fact_with_unique_ids(spark, sf001, tmp_dir):
    from contrail.plans.staging import staging_table
    from contrail.plans.warehouse import fact_table, load_csv_folder

    # Made-up flights; the columns are not in the usual order.
    carrier = read_table(spark, sf001, "carrier_snapshots").where("carrier_code is not null").first().carrier_code.strip()
    _month(f"{tmp_dir}/jan", "ontime_2024_01.csv", [f"2024-01-05,2024,1,AAA,BBB,{carrier},7:5,12:50,0,x", f"2024-01-06,2024,1,AAA,BBB,{carrier},12:50,0945,0,x"])
    _month(f"{tmp_dir}/feb", "a_first_2024_02.csv", [f"2024-02-05,2024,2,AAA,BBB,{carrier},0705,1250,0,x"])
    for folder in ("jan", "feb", "jan"):
        load_csv_folder(spark, f"{tmp_dir}/{folder}", read_table(spark, sf001, "airport_lookup"),
                        read_table(spark, sf001, "carrier_snapshots"), f"{tmp_dir}/out")
    staged = staging_table(spark, f"{tmp_dir}/out").collect()
    assert len({r.FlightID for r in staged}) == len(staged) == 3
    assert sorted((r.DepTime or 0, r.ArrTime) for r in staged) == [(0, 945), (0, 1250), (705, 1250)]
    assert fact_table(spark, f"{tmp_dir}/out").count() == 3
