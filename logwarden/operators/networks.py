"""Address ranges that cover flagged clients and nobody else."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Four numbers from 0 to 255 without leading zeros.
_NUMBER = r"(25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
ADDRESS = rf"^(?:{_NUMBER}\.){{3}}{_NUMBER}\z"
WIDEST_PREFIX = 24


def is_address(ip: Column) -> Column:
    """Whether a client text is a plain IPv4 address."""
    return F.coalesce(ip.rlike(ADDRESS), F.lit(False))


def block_ranges(scored: DataFrame) -> DataFrame:
    """The widest aligned ranges (/24 to /32) that hold flagged clients but no other client.

    ``scored`` has one row per client with ``ip``, ``is_anomaly`` and ``total_requests``. Returns ``network``,
    its flagged ``clients`` and their ``requests``. Texts that are no address are left out. Clients meet only
    within their /24, which has at most 256 addresses.
    """
    clients = scored.where(is_address(F.col("ip"))).select(
        F.substring_index("ip", ".", 3).alias("block"),
        F.substring_index("ip", ".", -1).cast("int").alias("last"),
        "total_requests",
        F.coalesce("is_anomaly", F.lit(False)).alias("flagged"),
    )
    blocks = clients.groupBy("block").agg(
        F.collect_list(F.when(F.col("flagged"), F.struct("last", "total_requests"))).alias("flagged"),
        F.collect_set(F.when(~F.col("flagged"), F.col("last"))).alias("others"),
    )
    # two addresses share a range until their first differing bit, so the nearest other client limits it
    nearest = F.array_min(F.transform("others", lambda other: other.bitwiseXOR(F.col("last"))))
    free_bits = F.coalesce(F.length(F.bin(nearest)) - 1, F.lit(32 - WIDEST_PREFIX))
    size = F.pow(F.lit(2), "free_bits").cast("int")
    ranges = (
        blocks.select("block", "others", F.inline("flagged"))
        .withColumn("free_bits", free_bits)
        .withColumn("first", F.col("last") - F.col("last") % size)
    )
    network = F.concat("block", F.lit("."), "first", F.lit("/"), F.lit(32) - F.col("free_bits"))
    return ranges.groupBy(network.alias("network")).agg(
        F.count("*").alias("clients"), F.sum("total_requests").alias("requests")
    )
