"""Reading deliveries: declared schema, columns matched by name, text timestamps parsed."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cartwheel.sources.events import CSV_OPTIONS, DELIVERY_SCHEMA, RAW_COLUMNS, read_delivery, union_event_files


def _write_csv(path, header, rows):
    with open(path, "w") as f:
        f.write(",".join(header) + "\n")
        for r in rows:
            f.write(",".join("" if v is None else str(v) for v in r) + "\n")


def test_csv_files_with_different_column_orders(spark):
    folder = tempfile.mkdtemp(prefix="cartwheel-csv-")
    # made-up events for the test
    row = {"event_time": "2026-03-01 10:00:00 UTC", "event_type": "view", "product_id": 5,
           "category_id": 2101728243185474827, "category_code": "a.b", "brand": "", "price": 12.5,
           "user_id": 9, "user_session": "s-1"}
    other_order = ["user_session", "user_id", "event_type", "event_time", "product_id", "category_id",
                   "category_code", "brand", "price"]
    _write_csv(os.path.join(folder, "one.csv"), RAW_COLUMNS, [[row[c] for c in RAW_COLUMNS]])
    _write_csv(os.path.join(folder, "two.csv"), other_order, [[row[c] for c in other_order]])
    df = union_event_files(spark, {"one": os.path.join(folder, "one.csv"), "two": os.path.join(folder, "two.csv")},
                           fmt="csv")
    got = [r.asDict() for r in df.orderBy("source").collect()]
    mixed = union_event_files(spark, {"both": folder}, fmt="csv").drop("source")
    assert [r.asDict() for r in mixed.collect()] == [{k: v for k, v in g.items() if k != "source"} for g in got]
    assert [g["source"] for g in got] == ["one", "two"]
    for g in got:
        assert g["event_time"] == dt.datetime(2026, 3, 1, 10, 0, 0)
        assert g["category_id"] == 2101728243185474827 and g["user_id"] == 9 and g["price"] == 12.5
        assert g["user_session"] == "s-1" and g["event_type"] == "view"


def test_parquet_deliveries_keep_every_row(spark, sf001):
    df = union_event_files(spark, {"shop_events": f"{sf001}/shop_events.parquet",
                                   "event_backfill": f"{sf001}/event_backfill.parquet"})
    n_main = spark.read.parquet(f"{sf001}/shop_events.parquet").count()
    n_back = spark.read.parquet(f"{sf001}/event_backfill.parquet").count()
    assert df.count() == n_main + n_back
    assert df.columns == RAW_COLUMNS + ["source"]
    assert dict(df.dtypes)["event_time"] == "timestamp_ntz"


def test_csv_text_survives_a_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="cartwheel-csv-")
    # made-up texts that CSV readers often change
    texts = [' a ', 'a,b', 'say "hi"', '"', 'back\\slash\\', '\\"', 'two\nlines', 'two\r\nlines', "event_time,user_session", "Ünï 漢字", "\t", "NULL", "", None]
    rows = [("2026-03-01 10:00:00 UTC", "view", i, 2**62 + i, t, t, 0.1 + i, i, f"s{i}") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, DELIVERY_SCHEMA)
    df.write.options(**CSV_OPTIONS).mode("append").csv(folder)
    df.select(*reversed(RAW_COLUMNS)).write.options(**CSV_OPTIONS).mode("append").csv(folder)
    expected = [(*r[:4], r[4] or None, r[5] or None, *r[6:]) for r in rows]
    assert sorted(map(tuple, read_delivery(spark, folder, "csv").collect()), key=str) == sorted(expected * 2, key=str)


def test_csv_file_without_a_header_is_an_error(spark):
    folder = tempfile.mkdtemp(prefix="cartwheel-csv-")
    _write_csv(os.path.join(folder, "headless.csv"), ["2026-03-01 10:00:00 UTC", "view", "1", "2", "", "", "1.0", "3", "s"], [])
    with pytest.raises(ValueError, match="headless.csv"):
        read_delivery(spark, folder, "csv")


def test_large_csv_files_are_read_in_parts_unless_a_field_holds_a_line_break(spark, tmp_path):
    header = "event_time,event_type,product_id,category_id,category_code,brand,price,user_id,user_session\n"
    row = "2026-03-01 10:00:00 UTC,view,{},2,a.b,\"{}\",1.5,3,s\n"
    for name, brand in (("plain", 'x, ""y""'), ("broken", "x\ny")):      # brands made up for the test
        (tmp_path / name).mkdir()
        (tmp_path / name / "events.csv").write_text(header + "".join(row.format(i, brand) for i in range(3000)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "32k")
    try:
        parts = {}
        for name, brand in (("plain", 'x, "y"'), ("broken", "x\ny")):
            found = read_delivery(spark, str(tmp_path / name), "csv")
            assert sorted((r["product_id"], r["brand"]) for r in found.collect()) == [(i, brand) for i in range(3000)]
            parts[name] = found.where("product_id is not null").select(F.spark_partition_id()).distinct().count()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert parts["plain"] > 3 and parts["broken"] == 1
