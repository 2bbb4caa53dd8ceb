"""Visits, drift, explanations and flag changes on small made-up logs and by their laws."""

from __future__ import annotations

import datetime as dt
import ipaddress
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from logwarden.operators import networks, profiles, surges
from logwarden.operators.drift import feature_drift
from logwarden.operators.sessions import client_sessions
from logwarden.plans import detection, ingest, investigation, saved_models, training
from logwarden.sources import reports

REQUESTS = "line_id bigint, ip string, timestamp timestamp, path string, status int, size bigint"
T0 = dt.datetime(2026, 3, 1, 23, 40)


def _visits(rows: list[tuple]) -> list[tuple]:
    """Visits by an ordered scan of each client's requests."""
    found = []
    for ip in {r[1] for r in rows}:
        own = sorted((r for r in rows if r[1] == ip), key=lambda r: (r[2], r[0]))
        visit = []
        for row in [*own, None]:
            if visit and (row is None or (row[2] - visit[-1][2]).total_seconds() > 1800):
                errors = sum((r[4] or 0) >= 400 for r in visit)
                size = Decimal(sum(r[5] or 0 for r in visit))
                found.append((ip, visit[0][2], visit[-1][2], len(visit), errors, size, visit[0][3], visit[-1][3]))
                visit = []
            visit.append(row)
    return sorted(found)


def test_visits_equal_an_ordered_scan(spark):
    rng = random.Random(4)
    gaps = [0, 0, 1, 600, 1799, 1800, 1801, 4000, 90_000]
    rows, line = [], 0
    for ip, n in [("busy", 600), ("a", 30), ("b", 1), ("c", 12)]:
        at = T0
        for _ in range(n):
            at += dt.timedelta(seconds=rng.choice(gaps))
            line += 1
            size = rng.choice([None, 5, 2**62])
            rows.append((rng.randrange(10**9) * 1000 + line, ip, at, f"/{rng.randrange(50)}", rng.choice([None, 200, 404]), size))
    rng.shuffle(rows)
    valid = spark.createDataFrame(rows, REQUESTS)
    assert sorted(map(tuple, client_sessions(valid.repartition(7)).collect())) == _visits(rows)
    assert client_sessions(valid.limit(0)).count() == 0


def test_exactly_half_an_hour_continues_a_visit(spark):
    minutes = [0, 30, 60, 91]
    rows = [(i, "a", T0 + dt.timedelta(minutes=m), f"/{m}", 200, 1) for i, m in enumerate(minutes)]
    found = client_sessions(spark.createDataFrame(rows, REQUESTS)).orderBy("session_start").collect()
    assert [(r["requests"], r["entry_path"], r["exit_path"]) for r in found] == [(3, "/0", "/60"), (1, "/91", "/91")]


def _matrix(spark, rows):
    return spark.createDataFrame([(str(i), [float(v) for v in r]) for i, r in enumerate(rows)], "ip string, features array<float>")


def test_drift_of_known_values(spark):
    names = ["a", "b"]
    earlier, later = _matrix(spark, [(1, 7), (2, 7), (2, 7), (3, 7)]), _matrix(spark, [(2, 8), (3, 8)])
    forth = feature_drift(earlier, later, names).collect()
    assert [tuple(r) for r in forth] == [(0, "a", 2.0, 2.5, 0.25), (1, "b", 7.0, 8.0, 1.0)]
    back = feature_drift(later, earlier, names).collect()
    assert [r["distance"] for r in back] == [r["distance"] for r in forth]
    assert [r["distance"] for r in feature_drift(earlier, earlier, names).collect()] == [0.0, 0.0]


def test_shares_of_explained_errors(spark, medium_dir):
    rows = investigation.explain_flagged_clients(spark, medium_dir).collect()
    flagged = saved_models.sigma_threshold_summary(spark, medium_dir).first()["n_flagged"]
    assert len(rows) == 7 * flagged > 0
    for ip in {r["ip"] for r in rows}:
        own = sorted((r for r in rows if r["ip"] == ip), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 8))
        shares = [r["share"] for r in own]
        assert shares == sorted(shares, reverse=True) and sum(shares) == pytest.approx(1)


def test_exchanged_logs_exchange_new_and_ended(spark):
    schema = "ip string, anomaly_score double, is_anomaly boolean"
    one = spark.createDataFrame([("a", -0.9, True), ("b", -0.8, True), ("c", -0.4, False), ("d", -0.4, False)], schema)
    two = spark.createDataFrame([("a", -0.7, True), ("b", -0.3, False), ("c", -0.9, True), ("e", -0.9, True)], schema)
    forth = {r["ip"]: r["change"] for r in detection.flag_changes(one, two).collect()}
    assert forth == {"a": "continuing", "b": "ended", "c": "new", "d": "none", "e": "new"}
    back = {r["ip"]: r["change"] for r in detection.flag_changes(two, one).collect()}
    swapped = {"new": "ended", "ended": "new"}
    assert back == {ip: swapped.get(change, change) for ip, change in forth.items()}


def test_error_histograms_describe_their_own_run(spark, medium_dir, monkeypatch):
    kept = {}
    report = detection.report
    monkeypatch.setattr(detection, "report", lambda scored, *rest: kept.update(scored=scored) or report(scored, *rest))
    rows = training.detect_with_error_histograms(spark, medium_dir).collect()
    scores = [r["anomaly_score"] for r in kept["scored"].collect()]
    mean = sum(scores) / len(scores)
    parts = {name: sorted((r for r in rows if r["histogram"] == name), key=lambda r: r["bin"]) for name in ("all", "tail")}
    assert [len(part) for part in parts.values()] == [100, 50]
    assert sum(r["n"] for r in parts["all"]) == len(scores)
    assert sum(r["n"] for r in parts["tail"]) == sum(s > mean for s in scores)
    assert parts["all"][0]["lower"] == min(scores) and parts["tail"][-1]["upper"] == pytest.approx(max(scores))
    (threshold,) = {r["threshold"] for r in rows}
    assert {r["anomaly_score"] > threshold for r in kept["scored"].where("is_anomaly").collect()} <= {True}


SCORED = "ip string, total_requests bigint, is_anomaly boolean"


def _ranges(rows: list[tuple]) -> list[tuple]:
    """Per flagged address the widest network without another client, by trying every prefix."""
    addresses = {ipaddress.ip_address(ip): (n, flag) for ip, n, flag in rows}
    found = {}
    for address, (n, flag) in addresses.items():
        if flag:
            network = next(
                net
                for prefix in range(24, 33)
                if (net := ipaddress.ip_network((address, prefix), strict=False))
                and not any(other in net for other, (_, is_flagged) in addresses.items() if not is_flagged)
            )
            clients, requests = found.get(str(network), (0, 0))
            found[str(network)] = (clients + 1, requests + n)
    return sorted((network, *sums) for network, sums in found.items())


def test_block_ranges_equal_trying_every_prefix(spark):
    rng = random.Random(8)
    ips = {f"10.0.{rng.randrange(12)}.{rng.randrange(256)}" for _ in range(300)} | {"0.0.0.0", "255.255.255.255"}
    rows = [(ip, rng.randrange(1, 99), ip.startswith("10.0.3.") or rng.random() < 0.4) for ip in sorted(ips)]
    odd = [("10.0.0.256", 1, False), ("10.0.00.7", 1, False), ("::ffff:10.0.3.9", 1, False), ("10.0.3.1\n", 1, False)]
    found = networks.block_ranges(spark.createDataFrame(rows + odd, SCORED).repartition(5))
    assert sorted(map(tuple, found.collect())) == _ranges(rows)


def test_written_block_list_is_replaced(spark, scratch_dir):
    first = [("10.0.0.1", 3, True), ("10.0.0.2", 4, True), ("10.0.0.4", 5, False), ("10.0.0.1, 10.9.9.9", 6, True)]
    reports.write_block_list(spark.createDataFrame([("10.1.1.1", 1, True)], SCORED), scratch_dir)
    reports.write_block_list(spark.createDataFrame(first, SCORED), scratch_dir)
    assert [r[0] for r in spark.read.text(f"{scratch_dir}/ranges").collect()] == ["10.0.0.0/30"]
    others = reports.read_report(spark, f"{scratch_dir}/other_clients", spark.createDataFrame([], SCORED).schema)
    assert [r["ip"] for r in others.collect()] == ["10.0.0.1, 10.9.9.9"]


def test_delays_equal_scoring_the_log_up_to_each_hour(spark, small_dir):
    model = saved_models.saved_forest(spark, small_dir)
    valid = ingest.valid_requests(spark, small_dir).cache()
    hour = profiles.hour_start(F.col("timestamp"))
    # every hour's log as an own set of clients, profiled like any other log
    ends = valid.select("ip", hour.alias("end")).distinct()
    parts = ends.join(valid, "ip").where(hour <= F.col("end"))
    parts = parts.withColumn("ip", F.concat_ws("|", "ip", F.unix_seconds("end").cast("string")))
    scored = detection.forest_scores(profiles.ip_features(parts), model).collect()
    want = {}
    for row in sorted(scored, key=lambda r: int(r["ip"].split("|")[1])):
        ip, end = row["ip"].split("|")
        state = want.setdefault(ip, {})
        if row["is_anomaly"] and "at" not in state:
            state |= {"at": int(end) + 3600, "before": row["total_requests"]}
        state |= {"all": row["total_requests"], "still": row["is_anomaly"]}
    want = {ip: (s["at"], s["before"], s["all"] - s["before"], s["still"]) for ip, s in want.items() if "at" in s}
    delays = investigation.detection_delay(spark, small_dir).withColumn("detected_at", F.unix_seconds("detected_at"))
    assert {r[0]: tuple(r)[1:] for r in delays.collect()} == want and want
    assert detection.detection_delays(valid.limit(0), model).count() == 0


def _attacked(valid, attack: str, k: int):
    """The requests of every client after an attack."""
    if attack == "flood":
        return valid.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(k))))
    if attack == "download":
        return valid.withColumn("size", F.col("size") * k)
    last = valid.groupBy("ip").agg(F.max("timestamp").alias("timestamp"), F.min("method").alias("method"))
    probes = last.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(k))))
    new_path = F.concat(F.lit("never requested "), "copy")
    return valid.unionByName(
        probes.select("ip", "timestamp", "method", new_path.alias("path"), F.lit(404).alias("status"), F.lit(0).alias("size"))
    )


def test_recall_equals_scoring_changed_requests(spark, small_dir):
    model = saved_models.saved_forest(spark, small_dir)
    valid = ingest.valid_requests(spark, small_dir).select("ip", "timestamp", "method", "path", "status", "size").cache()
    scored = detection.forest_scores(profiles.ip_features(valid), model)
    ordinary = valid.join(scored.where("not is_anomaly"), "ip", "left_semi").cache()
    rows = investigation.attack_recall(spark, small_dir).collect()
    assert len(rows) == 9 and {r["clients"] for r in rows} == {scored.where("not is_anomaly").count()}
    for row in rows:
        attacked = profiles.ip_features(_attacked(ordinary, row["attack"], row["strength"]))
        assert row["caught"] == detection.forest_scores(attacked, model).where("is_anomaly").count()
        assert row["recall"] == row["caught"] / row["clients"]


def test_recall_without_clients_is_null(spark, small_dir):
    none = profiles.profile_totals(ingest.valid_requests(spark, small_dir).limit(0))
    rows = detection.attack_recall(none, saved_models.saved_forest(spark, small_dir)).collect()
    assert [(r["clients"], r["caught"], r["recall"]) for r in rows] == [(0, 0, None)] * 9


def test_a_count_equal_to_the_threshold_is_no_surge(spark):
    # one hour of c clients among n hours lies sqrt(n - 1) deviations above the mean: exactly 3 for 10 hours
    hours = [("/a", T0, 7, 9)]
    page_hours = spark.createDataFrame(hours, "page string, hour_start timestamp, clients bigint, requests bigint")
    assert surges.page_surges(page_hours, 10).count() == 0
    (row,) = surges.page_surges(page_hours, 11).collect()
    assert row["mean_clients"] == pytest.approx(7 / 11) and row["threshold"] < 7
