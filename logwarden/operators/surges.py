"""Pages that unusually many clients request within one hour.

A distributed attack keeps every single client ordinary; only the number of clients on a
page gives it away. That number is compared with the page's own usual number per hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logwarden.operators.profiles import hour_start

MIN_CLIENTS = 5
DEVIATIONS = 3


def hourly_page_clients(valid: DataFrame) -> DataFrame:
    """Distinct ``clients`` and ``requests`` per ``page`` (path without query string) and UTC clock hour.

    Requests are counted per client first, so neither a popular page nor a busy client is a large group.
    """
    page = F.substring_index("path", "?", 1).alias("page")
    hour = hour_start(F.col("timestamp")).alias("hour_start")
    per_client = valid.select(page, hour, "ip").groupBy("page", "hour_start", "ip").agg(F.count("*").alias("n"))
    return per_client.groupBy("page", "hour_start").agg(F.count("*").alias("clients"), F.sum("n").alias("requests"))


def _whole(column: Column) -> Column:
    """An integer with room for products of sums."""
    return column.cast("decimal(19,0)")


def page_surges(
    page_hours: DataFrame, n_hours: int, min_clients: int = MIN_CLIENTS, deviations: int = DEVIATIONS
) -> DataFrame:
    """Rows of ``page_hours`` with at least ``min_clients`` clients and more than the page's threshold.

    The threshold is the mean number of clients over all ``n_hours`` of the log, hours without a
    request included, plus ``deviations`` population standard deviations. Counts are compared with it in
    whole numbers, so a count equal to it is never a surge. A page has at most ``n_hours`` rows.
    """
    of_page = Window.partitionBy("page")
    hours = F.lit(n_hours).cast("decimal(19,0)")
    totals = page_hours.select(
        "*",
        _whole(F.sum("clients").over(of_page)).alias("total"),
        _whole(F.sum(_whole(F.col("clients")) * F.col("clients")).over(of_page)).alias("squares"),
    )
    # hours times the count's distance from the mean, and hours squared times the variance
    above = hours * _whole(F.col("clients")) - F.col("total")
    spread = hours * F.col("squares") - F.col("total") * F.col("total")
    above_threshold = (above > 0) & (_whole(above) * _whole(above) > spread * F.lit(deviations**2))
    mean = F.col("total").cast("double") / n_hours
    return totals.where((F.col("clients") >= min_clients) & above_threshold).select(
        "page",
        "hour_start",
        "clients",
        "requests",
        mean.alias("mean_clients"),
        (mean + deviations * F.sqrt(spread.cast("double")) / n_hours).alias("threshold"),
    )
