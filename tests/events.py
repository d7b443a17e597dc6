"""Small hand-built event logs for unit tests; every row here is made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cartwheel.sources.events import DELIVERY_SCHEMA, parse_event_time

BASE = dt.datetime(2026, 3, 10, 12, 0, 0)


def ts(minutes: float = 0, base: dt.datetime = BASE) -> str:
    return (base + dt.timedelta(minutes=minutes)).strftime("%Y-%m-%d %H:%M:%S UTC")


def event(session, product, kind, minutes=0, user=1, price=10.0, brand="acme", code="shop.item", cat=7, base=BASE):
    """One raw event row in delivery column order."""
    return (ts(minutes, base), kind, product, cat, code, brand, price, user, session)


def raw_frame(spark, rows, source="shop_events"):
    df = spark.createDataFrame(rows, DELIVERY_SCHEMA)
    return df.withColumn("event_time", parse_event_time("event_time")).withColumn("source", F.lit(source))
