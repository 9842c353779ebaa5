"""Small hand-built cases with worked answers, including odd rows."""

import datetime as dt
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from fleetlearn.functions.numeric import parse_decimal
from fleetlearn.operators import clean, frames, link, scoring
from fleetlearn.operators.cadence import recent_samples


def ts(minute):
    return dt.datetime(2025, 1, 1) + dt.timedelta(minutes=minute)


def test_parse_decimal(spark):
    rows = [(" 1.5 ",), ("1e3",), ("abc",), ("1d",), ("NaN",), ("inf",), ("",), (None,), ("-.5",), ("0x1p3",), ("1e999",), ("+2.",)]
    got = [r[0] for r in spark.createDataFrame(rows, "t string").select(parse_decimal(F.col("t"))).collect()]
    assert got == [1.5, 1000.0, None, None, None, None, None, None, -0.5, None, None, 2.0]



def _decimal_reference(text):
    """A plain-Python statement of the accepted grammar: a signed decimal with an
    optional exponent, padded by ASCII white space; non-finite values are NULL."""
    if text is None:
        return None
    pad = "[ \t\n\x0b\f\r]*"
    m = re.fullmatch(pad + r"([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)" + pad, text)
    if not m:
        return None
    value = float(m.group(1))
    return value if math.isfinite(value) else None


def test_parse_decimal_matches_grammar_on_generated_text(spark):
    rnd = random.Random(7)
    pieces = list("0123456789+-.eE \t\nxdfDFpnaiIN_,") + ["Infinity", "NaN", "1e999", "0x1p3", "inf"]
    texts = {"".join(rnd.choice(pieces) for _ in range(rnd.randint(0, 6))) for _ in range(20000)}
    rows = [(t,) for t in sorted(texts)] + [(None,)]
    got = spark.createDataFrame(rows, "t string").select("t", parse_decimal(F.col("t")).alias("v")).collect()
    bad = [(r["t"], r["v"], _decimal_reference(r["t"])) for r in got if r["v"] != _decimal_reference(r["t"])]
    assert not bad, bad[:10]

def test_fault_signature_with_null_is_kept(spark):
    df = spark.createDataFrame([(None, 0.0, 0.0, 508.9, 0.0), (0.0, 0.0, 0.0, 508.9, 0.0)], "co2 double, humidity double, temperature double, pressure double, pm25 double")
    assert clean.drop_fault_signatures(df).count() == 1


@pytest.mark.parametrize("values,expected", [((300.0, 600.0), (937.5, 1875.0)), ((400.0, 600.0), (400.0, 600.0))])
def test_calibrate_pressure(spark, values, expected):
    df = spark.createDataFrame([(float(v),) for v in values], "pressure double")
    df = df.withColumns({"co2": F.lit(1.0), "humidity": F.lit(1.0), "temperature": F.lit(1.0), "pm25": F.lit(1.0)})
    scaled = clean.needs_pressure_factor(df)
    got = tuple(r[0] for r in clean.calibrate_pressure(df, scaled).select("pressure").collect())
    assert got == expected


def test_log_distance(spark):
    df = spark.createDataFrame([(0.5,), (1.0,), (100.0,), (None,)], "distance double")
    got = [r[0] for r in clean.log_distance(df).select("log_distance").collect()]
    assert got == [0.0, 0.0, 20.0, None]


def test_target_range_both_ends(spark):
    df = spark.createDataFrame([(49.99,), (50.0,), (200.0,), (200.01,)], "exp_pl double")
    assert [r[0] for r in df.filter(F.col("exp_pl").between(50, 200)).collect()] == [50.0, 200.0]


def test_histogram_max_in_last_bin(spark):
    df = spark.createDataFrame([("a", 0.0), ("a", 5.0), ("a", 10.0), ("b", 7.0)], "dev_id string, exp_pl double")
    h = {(r["dev_id"], r["bin"]): r["count"] for r in scoring.device_target_histogram(df, bins=2).collect()}
    assert h[("a", 0)] == 1 and h[("a", 1)] == 2
    assert h[("b", 0)] + h[("b", 1)] == 1


def test_regression_metrics(spark):
    df = spark.createDataFrame([(1, 1.0, 1.0), (1, 2.0, 2.0), (1, 3.0, 4.0)], "run int, exp_pl double, prediction double")
    r = scoring.regression_metrics(df).first()
    assert r["r2"] == pytest.approx(0.5) and r["rmse"] == pytest.approx(0.577350, abs=1e-6) and r["mae"] == pytest.approx(1 / 3)


def test_r2_constant_target_and_single_row(spark):
    df = spark.createDataFrame([(1, 5.0, 5.0), (1, 5.0, 5.0), (2, 5.0, 6.0), (2, 5.0, 5.0), (3, 1.0, 2.0)], "run int, exp_pl double, prediction double")
    got = {r["run"]: r["r2"] for r in scoring.regression_metrics(df).collect()}
    assert got == {1: 1.0, 2: 0.0, 3: None}


def test_pooled_rmse_equals_global(spark):
    rows = [(1, d, float(i), float(i) + (0.5 if d == "x" else -1.5)) for i, d in enumerate("xxyyyzz")]
    df = spark.createDataFrame(rows, "run int, dev_id string, exp_pl double, prediction double")
    dm = scoring.device_metrics(df)
    pooled = dm.filter(F.col("dev_id").isNull()).first()
    glob = scoring.regression_metrics(df).first()
    assert pooled["rmse"] == pytest.approx(glob["rmse"]) and pooled["r2"] == pytest.approx(glob["r2"])


def _tx(spark, acks, device="d"):
    rows = [(i + 1, device, ts(10 * i), bool(a)) for i, a in enumerate(acks)]
    return spark.createDataFrame(rows, "tx_id bigint, device_id string, ts timestamp, acked boolean")


def test_link_state_thresholds(spark):
    from fleetlearn.functions.link import link_state as classify

    got = spark.createDataFrame([(0, 0), (9, 10), (7, 10), (6, 10)], "a bigint, s bigint").select(classify(F.col("a"), F.col("s"))).collect()
    assert [r[0] for r in got] == [0, 0, 1, 2]
    # The 11th attempt of a made-up log sees 9 of 10 earlier attempts acknowledged.
    s = link.link_state(_tx(spark, [1] * 9 + [0] + [1])).orderBy("tx_id").collect()
    assert s[0]["state"] == 0 and (s[10]["prior_sent"], s[10]["prior_acked"], s[10]["state"]) == (10, 9, 0)


def test_poor_transitions_and_spells_match_single_window(spark):
    import random

    rnd = random.Random(3)
    acks = [rnd.random() < (0.95 if (i // 40) % 2 else 0.5) for i in range(300)]
    tx = _tx(spark, acks)
    small = link.link_states(tx, bucket_seconds=1800).orderBy("tx_id").collect()
    big = link.link_states(tx, bucket_seconds=10**9).orderBy("tx_id").collect()
    assert [(r["state"], r["previous_state"]) for r in small] == [(r["state"], r["previous_state"]) for r in big]
    # Brute force over the same made-up log.
    sent = ok = 0
    prev = 0
    expected_poor = []
    for i, a in enumerate(acks):
        st = 0 if sent == 0 or ok * 10 >= sent * 9 else (1 if ok * 10 >= sent * 7 else 2)
        if st == 2 and prev != 2:
            expected_poor.append(i + 1)
        prev = st
        sent += 1
        ok += int(a)
    got = sorted(r["tx_id"] for r in link.poor_link_transitions(tx, bucket_seconds=1800).collect())
    assert got == expected_poor
    spells = link.link_state_spells(tx, bucket_seconds=1800)
    assert spells.agg(F.sum("attempts")).first()[0] == 300


def test_recent_samples(spark):
    rows = [(i, "d", ts(i)) for i in range(1, 146)]
    df = spark.createDataFrame(rows, "sample_id bigint, device_id string, ts timestamp")
    got = recent_samples(df, 144)
    ids = sorted(r["sample_id"] for r in got.collect())
    assert ids == list(range(2, 146)) and got.first()["fill"] == 144


def _frames(spark, payloads):
    rows = [(i + 1, "d", ts(i), "up", bytes.fromhex(p) if p is not None else None) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "frame_id bigint, device_id string, ts timestamp, direction string, payload binary")


def test_decode_status_and_errors(spark):
    # Made-up frames: one good status frame, then one of each malformed kind.
    df = frames.decode_frames(_frames(spark, ["000155050000012C", None, "0001", "07AA", "0101", "010100050001", "02070003"]))
    rows = {r["frame_id"]: r for r in df.collect()}
    s = rows[1]
    assert (s["valid"], s["state"], s["pdr_percent"], s["data_rate"], s["acked_count"]) == (True, 1, 85, 5, 300)
    assert [rows[i]["error"] for i in range(2, 8)] == ["null", "short", "unknown_type", "short", "count_past_end", "count_past_end"]
    assert rows[7]["values"] == []


def test_apply_global_model(spark):
    decoded = frames.decode_frames(_frames(spark, ["020700027F00"]))
    r = frames.apply_global_model(decoded, [0.1, 0.2, 0.3]).first()
    assert r["version"] == 7 and r["frames_applied"] == 1 and r["weights"] == [1.0, 0.0, 0.3]


def test_apply_global_model_newest_wins(spark):
    decoded = frames.decode_frames(_frames(spark, ["0201000300007F", "02020001C1", "0000000000000000"]))
    r = frames.apply_global_model(decoded, [0.5, 0.5, 0.5, 0.5]).first()
    assert r["version"] == 2 and r["frames_applied"] == 2
    assert r["weights"] == pytest.approx([-63 / 127, 0.0, 1.0, 0.5])


def test_cleaning_audit_adds_up(spark, data_dir):
    from fleetlearn.sources.tables import load_table

    a = clean.cleaning_audit(load_table(spark, f"{data_dir}/odd", "readings")).first()
    assert a["raw_rows"] == a["duplicate_rows"] + a["fault_rows"] + a["incomplete_rows"] + a["out_of_range_rows"] + a["clean_rows"]
