"""CSV reports: a folder of CSV parts with a header, replaced on every write.

Fields holding a comma, quote or line break are quoted with inner quotes
doubled, timestamps are ISO 8601 with offset, and null is an empty field. An
empty result still gets a header. Reports read back with the writer's schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from logwarden.operators import networks
from logwarden.operators.materialize import materialize

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_report(df: DataFrame, path: str) -> None:
    """Write ``df`` as a CSV report at ``path``, replacing any earlier report there."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def write_block_list(scored: DataFrame, path: str) -> DataFrame:
    """Write a deny list for the flagged clients of ``scored``, replacing an earlier one, and return its ranges.

    ``path`` receives ``ranges``, text with one address range per line, and ``other_clients``, a
    report of the flagged clients whose text is no address, which no range can block.
    """
    # computed before the earlier list is replaced
    ranges = materialize(networks.block_ranges(scored), "block-ranges")
    ranges.select("network").write.mode("overwrite").text(f"{path}/ranges")
    write_report(scored.where("is_anomaly").where(~networks.is_address(scored["ip"])), f"{path}/other_clients")
    return ranges


def read_report(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a report written by :func:`write_report` with the given column types."""
    return spark.read.schema(schema).options(**CSV_OPTIONS, multiLine="true", mode="FAILFAST").csv(path)
