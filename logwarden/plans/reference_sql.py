"""Reference SQL (DuckDB dialect) stating what each query returns.

Each ``sql/<name>.sql`` file defines one relation over views named after the
tables (``access_lines``, ``saved_forest_nodes`` ...) and may use the relations
it lists in ``USES``. :func:`statement` inlines those as common table
expressions, giving one self-contained statement per query. The statements are
independent checks of the Spark plans, run by the tests.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_SQL_DIR = Path(__file__).resolve().parent / "sql"

# Relations each SQL file reads besides the base tables.
USES = {
    "parse_access_log": [],
    "extract_log_fields": [],
    "valid_requests": ["parse_access_log"],
    "rejected_lines": ["parse_access_log"],
    "ingest_counts": ["parse_access_log"],
    "rejected_by_host": ["parse_access_log"],
    "path_concentration": ["valid_requests", "parse_access_log"],
    "ip_features": ["parse_access_log"],
    "hourly_ip_features": ["parse_access_log"],
    "feature_matrix": ["ip_features"],
    "scaler_fit": ["feature_matrix"],
    "scaled_features": ["feature_matrix"],
    "autoencoder_reconstruction": ["scaled_features"],
    "autoencoder_scores": ["ip_features", "autoencoder_reconstruction"],
    "saved_autoencoder_anomalous_requests": ["valid_requests", "autoencoder_scores"],
    "sigma_threshold_summary": ["autoencoder_scores"],
    "percentile_flag": ["autoencoder_scores"],
    "score_histogram": ["autoencoder_scores"],
    "score_tail_histogram": ["autoencoder_scores"],
    "forest_scores": ["ip_features", "feature_matrix"],
    "saved_forest_anomalous_requests": ["valid_requests", "forest_scores"],
    "labelled_requests": ["valid_requests", "forest_scores"],
    "run_summary": ["forest_scores"],
    "forest_contamination_threshold": ["forest_scores"],
    "most_anomalous_ips": ["forest_scores"],
    "detector_agreement": ["forest_scores", "autoencoder_scores"],
    "forest_save_load": [],
    "scaler_save_load": [],
    "autoencoder_save_load": [],
    "client_sessions": ["valid_requests", "parse_access_log"],
    "profile_drift": ["feature_matrix", "baseline_feature_matrix"],
    "explain_flagged_clients": ["feature_matrix", "autoencoder_reconstruction", "autoencoder_scores"],
    "flag_changes_since_baseline": ["forest_scores", "baseline_forest_scores"],
    "targeted_paths": ["labelled_requests"],
    "block_list": ["forest_scores"],
    "distributed_surges": ["valid_requests", "parse_access_log"],
}

# Relations over the baseline log that are defined like those over the access log.
OVER_BASELINE = {"baseline_feature_matrix": "feature_matrix", "baseline_forest_scores": "forest_scores"}

# Queries whose result is stated by the relation of another name.
SAME_AS = {
    "detect_with_saved_forest": "forest_scores",
    "write_ip_report": "forest_scores",
    "detect_text_log": "forest_scores",
    "write_request_report": "saved_forest_anomalous_requests",
    "detect_with_saved_autoencoder": "autoencoder_scores",
    "stream_ingest_requests": "parse_access_log",
    "stream_ip_features": "ip_features",
    "stream_detect_with_saved_forest": "forest_scores",
    "stream_detect_with_saved_autoencoder": "autoencoder_scores",
}


@cache
def relation_sql(name: str) -> str:
    if name in OVER_BASELINE:
        return statement(OVER_BASELINE[name]).replace("access_lines", "baseline_lines")
    return (_SQL_DIR / f"{name}.sql").read_text().strip()


def _dependencies(name: str, seen: list[str]) -> list[str]:
    for dep in USES.get(name, []):
        if dep not in seen:
            _dependencies(dep, seen)
            seen.append(dep)
    return seen


def statement(query: str) -> str:
    """One self-contained DuckDB statement for a query name."""
    name = SAME_AS.get(query, query)
    deps = _dependencies(name, [])
    body = relation_sql(name)
    if not deps:
        return body
    ctes = ",\n".join(f"{dep} AS (\n{relation_sql(dep)}\n)" for dep in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"


def all_statements() -> dict[str, str]:
    names = [n for n in USES if n not in {"forest_scores", "autoencoder_scores"}] + list(SAME_AS)
    return {name: statement(name) for name in names}
