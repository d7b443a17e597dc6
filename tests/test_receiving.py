"""Screening deliveries: faults, repeats within and across deliveries, and the sum of all rows."""

import datetime as dt
import os

import pytest

from cartwheel.plans.receiving import receive_deliveries
from cartwheel.sources.events import DELIVERY_SCHEMA, delivery_paths
from tests.events import event


def changed(row, **values):
    names = DELIVERY_SCHEMA.names
    return tuple(values.get(n, v) for n, v in zip(names, row))


def test_outcomes(spark, tmp_path):
    # deliberately faulty rows, made up for the test
    good = event("a", 1, "view")
    times = [None, "2026-02-30 10:00:00 UTC", "2026-03-10 25:00:00 UTC", "2026-03-10 12:00:00", "2026-03-10 12:00:00 UTC\n", "2026-3-10 12:00:00 UTC"]
    prices = [None, -0.01, float("nan"), float("inf")]
    first = ([good, good, changed(good, brand=None), changed(good, brand=""), changed(good, price=0.0)]
             + [changed(good, event_time=t, event_type="none") for t in times]
             + [changed(good, event_type=k, price=None) for k in (None, "View", "")] + [changed(good, price=p) for p in prices])
    late = [good, event("b", 1, "cart", 60 * 24), event("b", 1, "cart", 60 * 24), changed(good, event_type="odd")]
    paths = {}
    for name, rows in (("one", first), ("two", late)):
        paths[name] = str(tmp_path / name)
        spark.createDataFrame(rows, DELIVERY_SCHEMA).write.parquet(paths[name])
    day, root = dt.date(2026, 3, 10), str(tmp_path / "received")
    assert {tuple(r) for r in receive_deliveries(spark, paths, root).collect()} == {
        ("one", day, "accepted", 3), ("one", day, "repeat", 2), ("one", None, "bad_time", 6), ("one", day, "bad_type", 3), ("one", day, "bad_price", 4),
        ("two", day, "repeat", 1), ("two", dt.date(2026, 3, 11), "accepted", 1), ("two", dt.date(2026, 3, 11), "repeat", 1), ("two", day, "bad_type", 1)}
    kept = spark.read.parquet(f"{root}/accepted")
    assert kept.count() == 4 and dict(kept.dtypes)["event_time"] == "timestamp_ntz"
    rejected = spark.read.parquet(f"{root}/rejected").where("outcome = 'bad_time'").collect()
    assert {r.event_time for r in rejected} == set(times)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_row_is_accounted_for(spark, data_root, tmp_path, folder):
    paths = delivery_paths(os.path.join(data_root, folder))
    found = receive_deliveries(spark, paths, str(tmp_path / "received")).groupBy("source").sum("n_rows").collect()
    assert {r[0]: r[1] for r in found} == {name: spark.read.parquet(path).count() for name, path in paths.items()}
