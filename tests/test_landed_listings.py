"""Cleaning, landing and validation checked on a few rows written by hand."""

import datetime as dt
import math
import tempfile

import pytest
from tabcycle.plans.terrain import COLUMNS, collect_new_rows

T0 = dt.datetime(2026, 2, 1)
LISTING = (
    "id long, batch_id long, group_number int, day string, batch_number int, ingestion_ts timestamp, brokered_by double, status string, "
    "price double, bed double, bath double, acre_lot double, street double, city string, state string, zip_code double, house_size double, prev_sold_date date"
)
FEED = (
    "received_at timestamp, group_number int, day string, batch_number int, data array<struct<brokered_by: double, status: string, price: double, "
    "bed: double, bath: double, acre_lot: double, street: double, city: string, state: string, zip_code: double, house_size: double, prev_sold_date: string>>"
)


def listing(id_, batch, bath=1.0, street=5.0, zip_code=601.0):
    return (id_, batch, 1, "Monday", batch, T0, 7.0, "sold", 1000.0, 2.0, bath, 0.5, street, "Adjuntas", "Puerto Rico", zip_code, 900.0, None)


def test_redelivered_terrain_rows_count_as_duplicates(spark):
    def row(x):
        return [str(x)] * len(COLUMNS)

    feed = [(T0, 1, 1, [row(1), row(2), ["short"]])] * 2 + [(T0 + dt.timedelta(minutes=1), 1, 2, [row(2), row(3), row(9)])]
    feed = spark.createDataFrame(feed, "served_at timestamp, group_number int, batch_number int, data array<array<string>>")
    history = spark.createDataFrame([tuple(row(9))], ", ".join(f"{c} string" for c in COLUMNS))
    landed, report = collect_new_rows(feed, history)
    assert sorted((r.batch_number, r.position, r.elevation) for r in landed.collect()) == [(1, 0, "1"), (1, 1, "2"), (2, 1, "3")]
    got = {r.batch_number: (r.received, r.inserted, r.duplicated, r.failed) for r in report.collect()}
    assert got == {1: (6, 2, 2, 2), 2: (3, 1, 2, 0)}
