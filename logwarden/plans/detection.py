"""End-to-end detection runs: parse a log, profile its clients, score them, report.

A run reads the log once: the client profiles (and, for runs that report
requests, the de-duplicated valid requests) are written as intermediate tables
below ``spark.checkpoint.dir``, so the profile aggregation, the scoring and both
reports share one parse and the lineage stays short. The request report joins
the valid requests with the flagged clients; Spark broadcasts that side if its
bytes are below ``spark.sql.autoBroadcastJoinThreshold``, otherwise the join
shuffles and adaptive execution splits the heavy clients.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.operators import autoencoder as ae
from logwarden.operators import forest as iforest
from logwarden.operators import attacks, profiles, requests, thresholds
from logwarden.operators.materialize import materialize
from logwarden.sources import reports

SCORED_COLUMNS = profiles.PROFILE_COLUMNS + ["anomaly_score", "is_anomaly"]
REQUEST_REPORT_COLUMNS = requests.REQUEST_COLUMNS + ["anomaly_score", "is_anomaly"]


EmptyLogError = requests.EmptyLogError


@dataclass
class PreparedLog:
    """A parsed log: its valid requests (a written table or a plan) and its client profiles."""

    valid: DataFrame
    profiles: DataFrame
    n_ips: int


def prepare_log(lines: DataFrame, name: str = "log", keep_requests: bool = True) -> PreparedLog:
    """Parse, de-duplicate and profile a log; fail when it has no valid request.

    With ``keep_requests`` the valid requests are written once, for jobs that
    also report requests; otherwise they stay a plan that only the profile
    aggregation reads, and nothing request-sized is written.
    """
    requests.ensure_valid_requests(lines, name)
    valid = requests.valid_requests(requests.parse_access_log(lines))
    if keep_requests:
        valid = materialize(valid, f"{name}-valid")
    client_profiles = materialize(profiles.ip_features(valid), f"{name}-profiles")
    return PreparedLog(valid, client_profiles, client_profiles.count())


def with_features(client_profiles: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Add the model input vector, in the order of ``names`` (a model's stored feature
    names; the standard seven by default)."""
    names = list(names or profiles.MODEL_FEATURES)
    unknown = [n for n in names if n not in profiles.MODEL_FEATURES]
    if unknown:
        raise ValueError(f"model expects features this engine does not compute: {unknown}")
    return client_profiles.withColumn("features", profiles.feature_vector(*names))


# ---------------------------------------------------------------------------
# Isolation forest


def forest_scores(client_profiles: DataFrame, model: iforest.ForestModel) -> DataFrame:
    """Profiles with ``anomaly_score`` and ``is_anomaly`` from a forest (lower is more anomalous)."""
    scored = iforest.score(with_features(client_profiles, model.feature_names), model)
    return scored.select(*SCORED_COLUMNS)


def fit_forest(
    spark: SparkSession,
    prepared: PreparedLog,
    n_estimators: int = 200,
    sample_size: int = 256,
    contamination: float = 0.1,
    seed: int = 42,
) -> iforest.ForestModel:
    """Grow a forest on a log's profiles; its offset is the contamination quantile of
    the training scores."""
    model, _ = fit_and_score_forest(spark, prepared, n_estimators, sample_size, contamination, seed)
    return model


def fit_and_score_forest(
    spark: SparkSession,
    prepared: PreparedLog,
    n_estimators: int = 200,
    sample_size: int = 256,
    contamination: float = 0.1,
    seed: int = 42,
) -> tuple[iforest.ForestModel, DataFrame]:
    """Grow a forest on a log's profiles and score those same clients in one pass.

    The training scores are written once; the offset (their contamination
    quantile) and the flags are both derived from that table.
    """
    iforest.validate_contamination(contamination)
    features = with_features(prepared.profiles).select("ip", "features")
    model = iforest.fit(spark, features, prepared.n_ips, n_estimators, sample_size, contamination, seed)
    unflagged = materialize(forest_scores(prepared.profiles, model), "forest-training-scores")
    offset = thresholds.quantile(unflagged, "anomaly_score", contamination, n=prepared.n_ips)
    model = model.with_offset(offset)
    scored = unflagged.withColumn("is_anomaly", F.col("anomaly_score") < F.lit(offset))
    return model, scored


# ---------------------------------------------------------------------------
# Autoencoder


def autoencoder_scores(
    client_profiles: DataFrame, network: ae.Network, scaler: ae.Scaler, keep_vectors: bool = False
) -> DataFrame:
    """Profiles with ``anomaly_score``: mean squared reconstruction error in scaled space."""
    scaled = with_features(client_profiles, scaler.names).withColumn(
        "scaled", scaler.transform(F.col("features"))
    )
    rebuilt = scaled.withColumn("reconstruction", network.reconstruct_column(F.col("scaled")))
    scored = rebuilt.withColumn(
        "anomaly_score", ae.reconstruction_error(F.col("scaled"), F.col("reconstruction"))
    )
    extra = ["scaled", "reconstruction"] if keep_vectors else []
    return scored.select(*profiles.PROFILE_COLUMNS, "anomaly_score", *extra)


@dataclass
class SigmaCut:
    n: int
    mean: float | None
    std: float | None
    sensitivity: float
    threshold: float | None
    varied: bool


def sigma_cut(scored: DataFrame, sensitivity: float = 3.0) -> SigmaCut:
    """Mean + sensitivity x population deviation of this batch's scores."""
    stats = thresholds.sigma_stats(scored)
    varied = stats["n"] > 0 and stats["hi"] > stats["lo"]
    return SigmaCut(
        n=int(stats["n"]),
        mean=stats["mean"],
        std=stats["std"],
        sensitivity=float(sensitivity),
        threshold=thresholds.sigma_threshold(stats, sensitivity),
        varied=bool(varied),
    )


def flag_sigma(scored: DataFrame, cut: SigmaCut) -> DataFrame:
    return thresholds.flag_above(scored, cut.threshold, cut.varied).select(*SCORED_COLUMNS)


HISTOGRAM_BINS = 100
TAIL_HISTOGRAM_BINS = 50


def error_histograms(scores: DataFrame, cut: SigmaCut, threshold: float | None = None) -> DataFrame:
    """Histograms of a run's own errors: ``all`` of them, and the ``tail`` above their mean over its own range.

    ``threshold`` is the one the run flagged by, that of ``cut`` by default. Equal errors have no tail, even where
    rounding puts their mean below them.
    """
    tail = scores.where(F.lit(cut.varied) & (F.col("anomaly_score") > F.lit(cut.mean)))
    parts = [("all", scores, HISTOGRAM_BINS), ("tail", tail, TAIL_HISTOGRAM_BINS)]
    both = [thresholds.histogram(df, bins).select(F.lit(name).alias("histogram"), "*") for name, df, bins in parts]
    limit = cut.threshold if threshold is None else threshold
    return both[0].unionAll(both[1]).withColumn("threshold", F.lit(limit).cast("double"))


def explain_errors(scored: DataFrame, scaler: ae.Scaler) -> DataFrame:
    """Seven rows per client of ``scored``: each feature's value, what the network expected and its share in the error.

    ``scored`` comes from :func:`autoencoder_scores` with its vectors. Expected values are in the
    feature's own unit. Rank 1 has the largest share; equal shares are ranked in feature order.
    """
    values = profiles.feature_vector(*scaler.names)
    parts = [
        F.struct(
            (-F.pow(F.col("scaled")[i] - F.col("reconstruction")[i], 2)).alias("order"),
            F.lit(i).alias("feature_idx"),
            F.lit(name).alias("feature"),
            values[i].cast("double").alias("value"),
            (F.col("reconstruction")[i] * float(scale) + float(mean)).alias("expected"),
        )
        for i, (name, mean, scale) in enumerate(zip(scaler.names, scaler.mean, scaler.scale))
    ]
    total = F.aggregate("parts", F.lit(0.0), lambda sum_, part: sum_ - part["order"])
    ranked = scored.select("ip", F.array_sort(F.array(*parts)).alias("parts")).withColumn("total", total)
    listed = ranked.select("ip", "total", F.posexplode("parts").alias("place", "part"))
    return listed.select(
        "ip",
        (F.col("place") + 1).alias("rank"),
        "part.feature",
        "part.value",
        "part.expected",
        (-F.col("part.order") / F.col("total")).alias("share"),
    )


def fit_autoencoder(prepared: PreparedLog, seed: int = 42, epochs: int = ae.EPOCHS, n_shards: int = ae.N_SHARDS):
    """Fit the scaler and the network on a log's profiles, trained in ``n_shards`` tasks side by side."""
    features = with_features(prepared.profiles).select("ip", "features")
    scaler = ae.fit_scaler(features)
    scaled = features.select("ip", scaler.transform(F.col("features")).alias("scaled"))
    rows = materialize(ae.prepare_training_rows(scaled, n_shards, seed), "autoencoder-training")
    result = ae.train(rows, len(profiles.MODEL_FEATURES), n_shards, seed=seed, epochs=epochs)
    return scaler, result


# ---------------------------------------------------------------------------
# Reports


def anomalous_requests(valid: DataFrame, scored: DataFrame) -> DataFrame:
    """Every valid request of a flagged client, with the client's score and flag."""
    flagged = scored.where(F.col("is_anomaly")).select("ip", "anomaly_score", "is_anomaly")
    return valid.join(flagged, "ip").select(*REQUEST_REPORT_COLUMNS)


def labelled_requests(valid: DataFrame, scored: DataFrame) -> DataFrame:
    """Every valid request with its client's score and flag."""
    labels = scored.select("ip", "anomaly_score", "is_anomaly")
    return valid.join(labels, "ip").select(*REQUEST_REPORT_COLUMNS)


def flag_changes(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Scores and flags of every client in either of two scored logs, and how its flag changed.

    ``change`` is ``new``, ``continuing``, ``ended`` or ``none``; a client that a log lacks is not flagged there.
    """

    def verdicts(scored: DataFrame, name: str) -> DataFrame:
        return scored.select(
            "ip", F.col("anomaly_score").alias(f"{name}_score"), F.col("is_anomaly").alias(f"{name}_flag")
        )

    both = verdicts(previous, "previous").join(verdicts(current, "current"), "ip", "full")
    before, now = (F.coalesce(f"{name}_flag", F.lit(False)) for name in ("previous", "current"))
    change = F.when(before & now, "continuing").when(now, "new").when(before, "ended").otherwise("none")
    return both.withColumn("change", change)


def targeted_pages(valid: DataFrame, scored: DataFrame) -> DataFrame:
    """Pages that flagged clients request: those clients, their requests and errors, and other clients' requests.

    A page is the path without its query string. Requests are counted per client and page before
    they meet the flags, so neither a busy client nor a popular page is a large group.
    """
    errors = F.count_if(F.col("status") >= 400).alias("errors")
    page = F.substring_index("path", "?", 1).alias("page")
    per_client = valid.select("ip", page, "status").groupBy("ip", "page").agg(F.count("*").alias("n"), errors)
    flagged = F.col("is_anomaly")
    pages = per_client.join(scored.select("ip", "is_anomaly"), "ip").groupBy("page").agg(
        F.count_if(flagged).alias("flagged_clients"),
        F.sum(F.when(flagged, F.col("n")).otherwise(0)).alias("flagged_requests"),
        F.sum(F.when(flagged, F.col("errors")).otherwise(0)).alias("flagged_errors"),
        F.sum(F.when(flagged, 0).otherwise(F.col("n"))).alias("other_requests"),
    )
    return pages.where("flagged_clients > 0")


def detection_delays(valid: DataFrame, model: iforest.ForestModel) -> DataFrame:
    """When a forest run after every clock hour would first have flagged each client, and what it missed until then.

    Only clients flagged after at least one of their hours have a row. ``still_flagged`` is the verdict on
    the whole log: a growing profile can turn ordinary again.
    """
    grown = profiles.growing_profiles(valid)
    scored = iforest.score(with_features(grown, model.feature_names), model)
    state = F.struct("hour", "total_requests", "is_anomaly")
    delays = scored.groupBy("ip").agg(
        F.min(F.when(F.col("is_anomaly"), state)).alias("first"), F.max(state).alias("last")
    )
    return delays.where("first is not null").select(
        "ip",
        (F.col("first.hour") + F.expr("INTERVAL 1 HOUR")).alias("detected_at"),
        F.col("first.total_requests").alias("requests_before"),
        (F.col("last.total_requests") - F.col("first.total_requests")).alias("requests_after"),
        F.col("last.is_anomaly").alias("still_flagged"),
    )


def attack_recall(totals: DataFrame, model: iforest.ForestModel) -> DataFrame:
    """How many of the clients that a forest finds ordinary it would flag if they attacked.

    ``totals`` comes from :func:`profiles.profile_totals`. One row per attack and strength, even without clients;
    ``recall`` is then null.
    """

    def verdicts(client_profiles: DataFrame) -> DataFrame:
        return iforest.score(with_features(client_profiles, model.feature_names), model)

    ordinary = verdicts(profiles.from_totals(totals, "ip")).where(~F.col("is_anomaly")).select("ip")
    attacked = verdicts(attacks.attacked_profiles(totals.join(ordinary, "ip", "left_semi")))

    def case(attack: str, strength: int) -> Column:
        own = (F.col("attack") == attack) & (F.col("strength") == strength)
        return F.struct(
            F.lit(attack).alias("attack"),
            F.lit(strength).alias("strength"),
            F.count_if(own).alias("clients"),
            F.count_if(own & F.col("is_anomaly")).alias("caught"),
        )

    cases = F.array(*[case(attack, k) for attack in attacks.ATTACKS for k in attacks.STRENGTHS])
    counted = attacked.agg(cases.alias("cases")).select(F.inline("cases"))
    return counted.withColumn("recall", F.try_divide("caught", "clients"))


@dataclass
class DetectionResult:
    scored: DataFrame
    anomalous: DataFrame


def report(scored: DataFrame, valid: DataFrame, ip_report: str | None, request_report: str | None) -> DetectionResult:
    """Write the client report and the request report (when paths are given)."""
    anomalous = anomalous_requests(valid, scored)
    if ip_report:
        reports.write_report(scored.select(*SCORED_COLUMNS), ip_report)
    if request_report:
        reports.write_report(anomalous, request_report)
    return DetectionResult(scored, anomalous)


def run_summary(scored: DataFrame) -> DataFrame:
    """Clients scored and requests in the anomaly report, from the scored profiles alone."""
    return scored.select(
        F.count(F.lit(1)).cast("bigint").alias("n_ips"),
        F.coalesce(F.sum(F.when(F.col("is_anomaly"), F.col("total_requests"))), F.lit(0))
        .cast("bigint")
        .alias("n_anomalous_requests"),
    )
