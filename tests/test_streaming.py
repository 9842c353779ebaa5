"""Streaming jobs give the batch answer however the input is cut into micro-batches,
and after a restart from their checkpoint."""

import datetime as dt
import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetlearn.operators import link
from fleetlearn.plans import streams
from fleetlearn.schema import N_WEIGHTS
from fleetlearn.sources.tables import load_table
from fleetlearn.streaming.rounds import ROUND_SECONDS, STAGED_SCHEMA, close_rounds
from fleetlearn.streaming.sources import in_time_order, run_to_parquet


def _split_files(df, folder, parts, order="ts"):
    """Write ``df`` as ``parts`` Parquet files in time order (one file each)."""
    os.makedirs(folder, exist_ok=True)
    ranked = df.withColumn("_p", F.ntile(parts).over(Window.orderBy(order, df.columns[0])))
    paths = []
    for p in range(1, parts + 1):
        path = os.path.join(folder, f"part-{p:03d}")
        ranked.filter(F.col("_p") == p).drop("_p").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _link_rows(df):
    return sorted(tuple(r) for r in df.select("tx_id", "prior_sent", "prior_acked", "state").collect())


def test_link_health_rebatched_and_restarted(spark, data_dir, tmp_dir):
    base = os.path.join(data_dir, "sf0.001")
    tx = load_table(spark, base, "transmissions")
    expected = _link_rows(link.link_state(tx))
    staged = os.path.join(tmp_dir, "staged")
    parts = _split_files(tx, staged, 4)
    source = os.path.join(tmp_dir, "source")
    os.makedirs(source)
    out, ck = os.path.join(tmp_dir, "out"), os.path.join(tmp_dir, "ck")
    # First two files, then stop; then the rest arrives and the job resumes.
    for p in parts[:2]:
        os.rename(p, os.path.join(source, os.path.basename(p)))
    streams.stream_link_health(spark, base, out=out, checkpoint=ck, source=source + "/*", max_files=1)
    for p in parts[2:]:
        os.rename(p, os.path.join(source, os.path.basename(p)))
    got = streams.stream_link_health(spark, base, out=out, checkpoint=ck, source=source + "/*", max_files=1)
    assert _link_rows(got) == expected
    poor = sorted(r["tx_id"] for r in got.filter("turned_poor").collect())
    assert poor == sorted(r["tx_id"] for r in link.poor_link_transitions(tx).collect())


def test_link_streams_put_late_files_in_order(spark, data_dir, tmp_dir):
    """Newest files first, with a restart after each: rows and messages are those of the sorted log."""
    tx = load_table(spark, os.path.join(data_dir, "sf0.001"), "transmissions")
    source, year = os.path.join(tmp_dir, "source"), 366 * 86_400
    place = lambda name: {"out": os.path.join(tmp_dir, name), "checkpoint": os.path.join(tmp_dir, f"{name}-ck"), "source": source, "delay_s": year}
    marks = sorted(r["ts"] for r in tx.select("ts").collect())
    low, high = marks[len(marks) // 3], marks[2 * len(marks) // 3]
    for part in (F.col("ts") >= high, F.col("ts") < low, F.col("ts").between(low, high) & (F.col("ts") < high)):
        tx.where(part).coalesce(1).write.mode("append").parquet(source)
        got = streams.stream_link_health(spark, "", show_late=True, **place("health"))
        alerts = streams.stream_status_alerts(spark, "", interval_s=3600.0, **place("alerts"))
    assert _link_rows(got) == _link_rows(link.link_state(tx)) and got.where("late").isEmpty()
    ordered = streams.stream_status_alerts(spark, os.path.join(data_dir, "sf0.001"), 3600.0, os.path.join(tmp_dir, "plain"), os.path.join(tmp_dir, "plain-ck"))
    assert sorted(map(tuple, alerts.collect())) == sorted(map(tuple, ordered.collect()))


def test_link_health_shows_late_transmissions(spark, data_dir, tmp_dir):
    """Files newest first: exactly the rows older than their device's rows before are late."""
    tx = load_table(spark, os.path.join(data_dir, "sf0.001"), "transmissions")
    source = os.path.join(tmp_dir, "source")
    run = lambda: streams.stream_link_health(spark, "", os.path.join(tmp_dir, "o"), os.path.join(tmp_dir, "c"), source, 1, show_late=True, delay_s=0)
    cut = sorted(r["ts"] for r in tx.collect())[tx.count() // 2]
    for part in (F.col("ts") >= cut, F.col("ts") < cut):
        tx.where(part).coalesce(1).write.mode("append").parquet(source)
        got = run()
    newer = {r["device_id"] for r in tx.where(F.col("ts") >= cut).select("device_id").distinct().collect()}
    expected = {r["tx_id"] for r in tx.where(F.col("ts") < cut).collect() if r["device_id"] in newer}
    assert {r["tx_id"] for r in got.where("late").collect()} == expected and expected
    assert got.count() == tx.count()


def test_status_alerts_brute_force(spark, data_dir, tmp_dir):
    base = os.path.join(data_dir, "sf0.001")
    tx = load_table(spark, base, "transmissions")
    got = streams.stream_status_alerts(spark, base, interval_s=3600.0, out=os.path.join(tmp_dir, "o"), checkpoint=os.path.join(tmp_dir, "c"))
    states = link.link_state(tx).collect()
    by_dev = {}
    for r in sorted(states, key=lambda r: (r["device_id"], r["ts"], r["tx_id"])):
        by_dev.setdefault(r["device_id"], []).append(r)
    expected = set()
    for rows in by_dev.values():
        last_emit, prev = rows[0]["ts"], 0
        for i, r in enumerate(rows):
            turned = r["state"] == 2 and prev != 2
            if i > 0 and r["ts"] - last_emit >= dt.timedelta(hours=1):
                expected.add((r["tx_id"], "interval"))
                last_emit = r["ts"]
            elif turned:
                expected.add((r["tx_id"], "poor"))
                last_emit = r["ts"]
            prev = r["state"]
    assert {(r["tx_id"], r["reason"]) for r in got.collect()} == expected


def _readings(spark, minutes, device="ED1"):
    # Made-up clean readings, one per given minute.
    rows = [
        (i + 1, device, dt.datetime(2025, 1, 1) + dt.timedelta(minutes=m), dt.datetime(2025, 1, 1) + dt.timedelta(minutes=m, seconds=5),
         10.0, 1.0, 1.0, "500", "40", "10", "320", "21", "5", "90")
        for i, m in enumerate(minutes)
    ]
    schema = ("reading_id bigint, dev_id string, ts timestamp, received_at timestamp, distance double, c_walls double, w_walls double, "
              "co2 string, humidity string, pm25 string, pressure string, temperature string, snr string, exp_pl string")
    return spark.createDataFrame(rows, schema)


def test_training_batches_small_case(spark, data_dir, tmp_dir):
    src = os.path.join(tmp_dir, "readings")
    _readings(spark, [0, 10, 15, 20]).coalesce(1).write.parquet(src)
    got = streams.stream_training_batches(
        spark, os.path.join(data_dir, "sf0.001"), period_s=600, capacity=3, min_samples=3,
        out=os.path.join(tmp_dir, "o"), checkpoint=os.path.join(tmp_dir, "c"), source=src,
    ).collect()
    assert len(got) == 1
    assert (got[0]["batch_no"], got[0]["trigger_reading_id"], list(got[0]["reading_ids"])) == (1, 4, [2, 3, 4])


def test_stream_scoring_matches_batch(spark, data_dir, tmp_dir):
    from fleetlearn.operators import clean, scoring

    base = os.path.join(data_dir, "sf0.001")
    got = streams.stream_scoring(spark, base, out=os.path.join(tmp_dir, "o"), checkpoint=os.path.join(tmp_dir, "c"))
    run = load_table(spark, base, "model_versions").agg(F.min("run")).first()[0]
    models = scoring.scoring_models(load_table(spark, base, "model_versions").filter(F.col("run") == run), load_table(spark, base, "scalers"))
    batch = scoring.score_readings(clean.clean_readings(load_table(spark, base, "readings"), scaled=True), models)
    a = sorted((r["reading_id"], round(r["prediction"], 9)) for r in got.collect())
    b = sorted((r["reading_id"], round(r["prediction"], 9)) for r in batch.collect())
    assert a == b


def test_stream_scoring_keeps_late_files_and_drops_far_repeats(spark, data_dir, tmp_dir):
    """One file per micro-batch, newest first, with a repeat months away, and a stop in between."""
    base = os.path.join(data_dir, "sf0.001")
    readings = load_table(spark, base, "readings")
    whole = sorted(r["reading_id"] for r in streams.stream_scoring(spark, base).select("reading_id").collect())
    source = os.path.join(tmp_dir, "readings")
    quarter = F.quarter("ts")
    repeat = readings.where(quarter == 4).limit(50)
    run = lambda: streams.stream_scoring(spark, base, out=os.path.join(tmp_dir, "o"), checkpoint=os.path.join(tmp_dir, "c"), source=source, max_files=1)
    for q in (4, 3, 2, 1):
        part = readings.where(quarter == q)
        (part.unionByName(repeat) if q == 1 else part).coalesce(1).write.mode("append").parquet(source)
        if q == 2:
            run()
    assert sorted(r["reading_id"] for r in run().select("reading_id").collect()) == whole


def test_training_batches_do_not_depend_on_steps(spark, data_dir, tmp_dir):
    """One step, a step for every day, and two runs over halves of the time give the same batches."""
    base = os.path.join(data_dir, "sf0.001")
    readings = load_table(spark, base, "readings")
    settings = {"period_s": 86_400 * 3, "capacity": 20, "min_samples": 10}
    place = lambda name: {"out": os.path.join(tmp_dir, name), "checkpoint": os.path.join(tmp_dir, f"{name}-ck"), **settings}
    result = lambda df: sorted((r["dev_id"], r["batch_no"], r["trigger_reading_id"], tuple(r["reading_ids"])) for r in df.collect())
    whole = result(streams.stream_training_batches(spark, base, **place("whole")))
    assert len(whole) > 20
    days = readings.select(F.to_date("ts").alias("d")).distinct().count()
    stepped = result(streams.stream_training_batches(spark, base, step_rows=readings.count() // 12, **place("steps")))
    assert spark.read.parquet(os.path.join(tmp_dir, "steps_steps")).agg(F.max("step")).first()[0] in range(5, days)
    assert stepped == whole
    source = os.path.join(tmp_dir, "source")
    middle = F.lit(sorted(r["ts"] for r in readings.select("ts").collect())[readings.count() // 2]).cast("date")
    for part in (F.to_date("ts") < middle, F.to_date("ts") >= middle):
        readings.where(part).coalesce(1).write.mode("append").parquet(source)
        halves = result(streams.stream_training_batches(spark, base, source=source, **place("halves")))
    assert halves == whole


def test_days_are_streamed_once_though_a_run_stops(spark, tmp_dir):
    """A run that stops before or after a step's stream leaves no day out and repeats none."""
    rows = spark.range(10).select("id", F.lit(0).cast("long").alias("batch"), F.date_add(F.lit("2025-01-01"), F.col("id").cast("int")).alias("day"))
    out = os.path.join(tmp_dir, "out")

    def take(df):
        run_to_parquet(df, out, os.path.join(tmp_dir, "ck"))

    steps = lambda: in_time_order(rows, os.path.join(tmp_dir, "log"), 3)
    first = steps()
    take(next(first))
    next(first)  # logged, but its stream never ran
    again = steps()
    take(next(again))
    assert sorted(r["id"] for r in spark.read.parquet(out).collect()) == [0, 1, 2, 3, 4, 5]
    for _ in range(2):
        for df in steps():
            take(df)
        assert sorted(r["id"] for r in spark.read.parquet(out).collect()) == list(range(10))


def test_federated_rounds_publish_once_per_period(spark, data_dir, tmp_dir):
    """One version for every closed round, alike for one step and for several, and none on a second run."""
    base = os.path.join(data_dir, "sf0.01")
    run = lambda name, **more: streams.stream_federated_rounds(spark, base, out=os.path.join(tmp_dir, name), checkpoint=os.path.join(tmp_dir, f"{name}-ck"), **more).orderBy("version").collect()
    first = run("one")
    released = spark.read.parquet(os.path.join(tmp_dir, "one_batches")).select(F.floor(F.unix_timestamp("trigger_ts") / ROUND_SECONDS).alias("round")).distinct()
    end = spark.read.parquet(os.path.join(tmp_dir, "one_readings")).agg(F.unix_timestamp(F.max("ts"))).first()[0]
    assert [r["round"] for r in first] == sorted(r["round"] for r in released.collect() if (r["round"] + 1) * ROUND_SECONDS <= end)
    assert [r["version"] for r in first] == list(range(1, len(first) + 1))
    assert run("one") == first
    several = run("several", step_rows=6_000)
    assert several[-1]["staged"] > 1
    assert [r["weights"] for r in several] == [r["weights"] for r in first]


def test_late_batches_join_the_next_round(spark, tmp_dir):
    """A batch staged for a closed round counts in the next one; a batch of an open round waits."""
    at = lambda n: dt.datetime.fromtimestamp(n * ROUND_SECONDS + 10, dt.timezone.utc)
    staged = lambda rows: spark.createDataFrame([(d, 1, i, at(r), 2, [i, i + 1], b) for d, r, i, b in rows], STAGED_SCHEMA)
    features = spark.range(100).select(F.col("id").alias("reading_id"), *[(F.col("id") % (k + 2)).cast("double").alias(f"z{k}") for k in range(9)], F.lit(1.0).alias("y"))
    store = os.path.join(tmp_dir, "versions")
    close = lambda rows, until: [(r["version"], r["round"], r["n_clients"]) for r in close_rounds(staged(rows), features, store, [0.1] * N_WEIGHTS, until * ROUND_SECONDS).orderBy("version").collect()]
    rows = [("a", 10, 1, 0), ("b", 10, 3, 0), ("a", 11, 5, 0)]
    assert close([], 11) == []
    assert close(rows, 11) == [(1, 10, 2)]
    late = [*rows, ("c", 10, 7, 1)]
    assert close(late, 11) == [(1, 10, 2)]
    assert close(late, 12) == close(late, 12) == [(1, 10, 2), (2, 11, 2)]
