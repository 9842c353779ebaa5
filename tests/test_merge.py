"""Merging batches of readings into a stored table."""

import glob
import os

from pyspark.sql import functions as F

from fleetlearn.operators import clean
from fleetlearn.operators.merge import MERGED_COLUMNS, merge_clean_batch
from fleetlearn.sources.tables import load_table


def _rows(df):
    return sorted(map(tuple, df.select(*MERGED_COLUMNS).collect()))


def test_batches_in_any_order_give_the_table_of_all_rows(spark, data_dir, tmp_dir):
    readings = load_table(spark, os.path.join(data_dir, "sf0.001"), "readings")
    part = lambda n: readings.where(F.col("reading_id") % 3 == n)
    store = os.path.join(tmp_dir, "store")
    for n in (2, 0, 2, 1):
        table = merge_clean_batch(spark, store, part(n), True)
    assert _rows(table) == _rows(clean.clean_readings(readings, scaled=True, extra=("received_at",)))


def test_only_the_days_of_a_batch_are_written(spark, data_dir, tmp_dir):
    readings = load_table(spark, os.path.join(data_dir, "sf0.001"), "readings")
    store = os.path.join(tmp_dir, "store")
    before = _rows(merge_clean_batch(spark, store, readings, True))
    day = clean.clean_readings(readings).agg(F.max(F.to_date("ts"))).first()[0]
    again = readings.where(F.to_date("ts") == F.lit(day)).withColumn("received_at", F.col("received_at") + F.expr("INTERVAL 1 DAY"))
    after = _rows(merge_clean_batch(spark, store, again, True))
    assert [os.path.basename(p) for p in glob.glob(os.path.join(store, "version=2", "day=*"))] == [f"day={day}"]
    # The later upload of a reading replaces the earlier one; nothing else changes.
    assert [r[:-1] for r in after] == [r[:-1] for r in before]
    assert {a[0] for a, b in zip(after, before) if a != b} == {r["reading_id"] for r in clean.clean_readings(again).collect()}


def test_an_unfinished_merge_is_passed_over(spark, data_dir, tmp_dir):
    readings = load_table(spark, os.path.join(data_dir, "odd"), "readings")
    store = os.path.join(tmp_dir, "store")
    once = _rows(merge_clean_batch(spark, store, readings, True))
    # Made up: what a stopped merge leaves behind.
    left = os.path.join(store, "version=2", "day=2025-01-01")
    os.makedirs(left)
    with open(os.path.join(left, "part-0.parquet"), "wb") as part:
        part.write(b"cut short")
    assert _rows(merge_clean_batch(spark, store, readings, True)) == once


def test_an_empty_batch_starts_an_empty_table(spark, data_dir, tmp_dir):
    readings = load_table(spark, os.path.join(data_dir, "odd"), "readings")
    assert _rows(merge_clean_batch(spark, os.path.join(tmp_dir, "store"), readings.where(F.lit(False)), True)) == []
