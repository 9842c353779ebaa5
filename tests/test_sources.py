"""Readers and writers: fallback paths, required columns and exact round trips."""

import os

import pytest
from pyspark.sql import functions as F

from fleetlearn.plans import readings, runs
from fleetlearn.sources.tables import load_table, read_telemetry


def test_read_telemetry_falls_back(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    df = read_telemetry(spark, [os.path.join(base, "missing.csv"), os.path.join(base, "readings.parquet")])
    assert df.count() == load_table(spark, base, "readings").count()
    assert "W_brick" in df.columns and "W_wood" in df.columns


def test_read_telemetry_csv_keeps_text(spark, tmp_dir):
    # A made-up CSV upload with device_id instead of dev_id.
    path = os.path.join(tmp_dir, "t.csv")
    with open(path, "w") as f:
        f.write("device_id,distance,c_walls,w_walls,co2,humidity,pm25,pressure,temperature,snr,exp_pl\n")
        f.write("ED1,4, 1 ,0,1e3,40,bad,320,21,5,90\n")
    df = read_telemetry(spark, [path])
    row = df.first()
    assert row["dev_id"] == "ED1" and row["W_brick"] == " 1 " and row["pm25"] == "bad"


def test_read_telemetry_names_missing_columns(spark, tmp_dir):
    path = os.path.join(tmp_dir, "bad.csv")
    with open(path, "w") as f:
        f.write("dev_id,distance,co2\nED1,4,500\n")
    with pytest.raises(ValueError) as err:
        read_telemetry(spark, [path])
    for name in ("c_walls", "w_walls", "humidity", "exp_pl"):
        assert name in str(err.value)


def test_read_telemetry_none_exists(spark, tmp_dir):
    with pytest.raises(FileNotFoundError):
        read_telemetry(spark, [os.path.join(tmp_dir, "a.csv"), os.path.join(tmp_dir, "b.parquet")])


def test_metrics_export_round_trip(spark, data_dir, tmp_dir):
    base = os.path.join(data_dir, "sf0.001")
    out = os.path.join(tmp_dir, "metrics")
    back = runs.metrics_export(spark, base, out=out)
    assert sorted(d for d in os.listdir(out) if d.startswith("run=")) == sorted(f"run={r['run']}" for r in load_table(spark, base, "runs").collect())
    direct = runs.runs_op.epoch_metrics(runs.training_log_latest(spark, base))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, direct.select(*back.columns).collect()))


def test_model_bundle_rerun_overwrites(spark, data_dir, tmp_dir):
    base = os.path.join(data_dir, "sf0.001")
    out = os.path.join(tmp_dir, "bundles")
    first = runs.model_bundle_export(spark, base, out=out).collect()
    second = runs.model_bundle_export(spark, base, out=out).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, second))
    assert len(second) == load_table(spark, base, "runs").count()


def test_clean_readings_writes_quarantine(spark, data_dir, tmp_dir):
    base = os.path.join(data_dir, "odd")
    out = os.path.join(tmp_dir, "clean")
    kept = readings.clean_readings(spark, base, out=out).count()
    q = spark.read.parquet(os.path.join(out, "_part=quarantine"))
    audit = readings.cleaning_audit(spark, base).first()
    assert kept == audit["clean_rows"]
    counts = {r["rule"]: r["count"] for r in q.groupBy("rule").count().collect()}
    assert counts.get("fault", 0) == audit["fault_rows"] and counts.get("incomplete", 0) == audit["incomplete_rows"]


def test_run_report_json(spark, data_dir, tmp_dir):
    base = os.path.join(data_dir, "sf0.001")
    out = os.path.join(tmp_dir, "report")
    rep = runs.run_report(spark, base, out=out)
    assert rep.count() == load_table(spark, base, "runs").count()
    assert rep.filter(F.col("settings")["kind"].isNull()).count() == 0
