"""Command-line detection run: a log in, a client report and a request report out.

    python -m logwarden --log access.log --ip-report out/clients \
        --request-report out/anomalous_requests --model-dir models/forest [--train access.log]

Without ``--train`` the detector stored in ``--model-dir`` scores the log; with
it, a new detector is trained on the training log, stored in ``--model-dir`` and
then applied. ``--detector autoencoder`` switches from the isolation forest to
the autoencoder, which flags errors beyond ``--sensitivity`` deviations (or
above ``--percentile`` when given).
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.operators import thresholds
from logwarden.operators.autoencoder import N_SHARDS
from logwarden.operators.forest import validate_contamination
from logwarden.operators.materialize import materialize
from logwarden.plans import detection
from logwarden.session import configure
from logwarden.sources import logs, models, reports


def read_log(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    return logs.read_line_table(spark, path) if fmt == "parquet" else logs.read_text_log(spark, path)


def run(spark: SparkSession, args: argparse.Namespace) -> detection.DetectionResult:
    configure(spark)
    # fail on unusable settings before reading the log
    if args.train is not None and args.detector == "forest":
        validate_contamination(args.contamination)
    if args.train is not None and args.detector == "autoencoder" and args.shards < 1:
        raise ValueError(f"shards must be at least 1, not {args.shards}")
    if args.percentile is not None and not 0 <= args.percentile <= 100:
        raise ValueError(f"percentile must be between 0 and 100, not {args.percentile}")
    if args.histograms is not None and args.detector != "autoencoder":
        raise ValueError("only the autoencoder has errors to draw histograms of")
    if args.train is None:
        # fail on a missing model before reading the log
        stored = (
            models.load_forest(spark, args.model_dir)
            if args.detector == "forest"
            else models.load_autoencoder(spark, args.model_dir)
        )
    prepared = detection.prepare_log(read_log(spark, args.log, args.log_format), "log")
    if args.train is not None:
        training = detection.prepare_log(read_log(spark, args.train, args.log_format), "training-log")
        if args.detector == "forest":
            stored = detection.fit_forest(
                spark, training, args.estimators, 256, args.contamination, args.seed
            )
            models.save_forest(spark, stored, args.model_dir)
        else:
            scaler, result = detection.fit_autoencoder(training, seed=args.seed, n_shards=args.shards)
            stored = (result.network, scaler)
            models.save_trained_autoencoder(spark, result, scaler, args.model_dir)
    if args.detector == "forest":
        scored = materialize(detection.forest_scores(prepared.profiles, stored), "forest-scores")
    else:
        network, scaler = stored
        scores = materialize(detection.autoencoder_scores(prepared.profiles, network, scaler), "autoencoder-scores")
        cut, threshold = detection.sigma_cut(scores, args.sensitivity), None
        if args.percentile is not None:
            threshold = thresholds.quantile(scores, "anomaly_score", args.percentile / 100.0, n=prepared.n_ips)
            scored = scores.withColumn("is_anomaly", F.col("anomaly_score") > F.lit(threshold))
        else:
            scored = detection.flag_sigma(scores, cut)
        if args.histograms is not None:
            detection.error_histograms(scores, cut, threshold).write.mode("overwrite").parquet(args.histograms)
    if args.block_list is not None:
        reports.write_block_list(scored, args.block_list)
    return detection.report(scored, prepared.valid, args.ip_report, args.request_report)


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="logwarden", description="Find anomalous clients in access logs.")
    p.add_argument("--log", required=True, help="log to analyse (text files or a Parquet line table)")
    p.add_argument("--log-format", choices=["text", "parquet"], default="text")
    p.add_argument("--train", help="log to train a new detector on; omit to use the stored one")
    p.add_argument("--model-dir", required=True, help="folder holding (or receiving) the detector")
    p.add_argument("--ip-report", required=True, help="CSV folder for all scored clients")
    p.add_argument("--request-report", required=True, help="CSV folder for requests of flagged clients")
    p.add_argument("--detector", choices=["forest", "autoencoder"], default="forest")
    p.add_argument("--contamination", type=float, default=0.1)
    p.add_argument("--estimators", type=int, default=200)
    p.add_argument("--shards", type=int, default=N_SHARDS, help="tasks that train the autoencoder side by side")
    p.add_argument("--sensitivity", type=float, default=3.0)
    p.add_argument("--percentile", type=float, default=None)
    p.add_argument("--histograms", help="folder for a table of the autoencoder's error histograms")
    p.add_argument("--block-list", help="folder for address ranges that block the flagged clients only")
    p.add_argument("--seed", type=int, default=42)
    return p


def main(argv: list[str] | None = None) -> None:
    args = parser().parse_args(argv)
    spark = SparkSession.builder.appName("logwarden").getOrCreate()
    result = run(spark, args)
    n_ips = result.scored.count()
    n_requests = result.anomalous.count()
    print(f"Saved {n_ips} clients to {args.ip_report}")
    print(f"Saved {n_requests} requests of flagged clients to {args.request_report}")
