"""Ingest and profile jobs over a folder of log tables.

Every job takes the Spark session and the folder holding the tables (see
:mod:`logwarden.sources.tables`) and returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logwarden.operators import profiles, requests
from logwarden.operators.materialize import materialize
from logwarden.sources.tables import ACCESS_LINES, read_table


def access_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, ACCESS_LINES)


def parse_access_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed requests, one row per line of the access log."""
    return requests.parse_access_log(access_lines(spark, tables_dir))


def extract_log_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven raw texts the grammar captures from each line, for inspecting failures."""
    return requests.extract_log_fields(access_lines(spark, tables_dir))


def valid_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed requests with a usable timestamp."""
    return requests.valid_requests(parse_access_log(spark, tables_dir))


def rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write lines that give no usable request to a quarantine table, with the reason, and return it."""
    return materialize(requests.rejected_lines(access_lines(spark, tables_dir)), "rejected-lines")


def ingest_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row ingest summary of the access log."""
    return requests.ingest_counts(access_lines(spark, tables_dir))


def ip_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Behaviour profile of every client IP of the access log; fails on a log without
    a single valid request."""
    requests.ensure_valid_requests(access_lines(spark, tables_dir), ACCESS_LINES)
    return profiles.ip_features(valid_requests(spark, tables_dir))


def ip_features_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client profiles with a sketched distinct-path count."""
    return profiles.ip_features_approx(valid_requests(spark, tables_dir))


def hourly_ip_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client profiles per UTC clock hour."""
    return profiles.hourly_ip_features(valid_requests(spark, tables_dir))


def feature_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model input per client IP."""
    return profiles.feature_matrix(ip_features(spark, tables_dir))


def rejected_by_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and rejections per server of the access log."""
    return requests.rejected_by_host(access_lines(spark, tables_dir))


def path_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each client's most requested path and its share of the client's requests."""
    return profiles.path_concentration(valid_requests(spark, tables_dir))
