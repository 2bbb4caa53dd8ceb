"""What clients' profiles would look like if they began to attack.

Labelled attacks are rare, so a detector's recall is tested on ordinary clients whose
traffic is changed. Each attack changes only sums of a profile; no request is copied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwarden.operators.profiles import from_totals

ATTACKS = ("flood", "scan", "download")
STRENGTHS = (2, 10, 100)


def _changes(attack: str, k: int) -> dict:
    """Totals that an attack of strength ``k`` changes."""
    if attack == "flood":  # every request k times: rates and averages stay
        return {"total_requests": F.col("total_requests") * k}
    if attack == "scan":  # k requests for unknown paths, each answered with 404 and no bytes
        grown = {name: F.col(name) + k for name in ("total_requests", "errors", "statuses", "sizes", "unique_paths")}
        return grown | {"bytes": F.coalesce("bytes", F.lit(0))}
    if attack == "download":  # every response k times as large
        return {"bytes": F.col("bytes") * k}
    raise ValueError(f"unknown attack {attack!r}")


def attacked_profiles(
    totals: DataFrame, attacks: tuple[str, ...] = ATTACKS, strengths: tuple[int, ...] = STRENGTHS
) -> DataFrame:
    """For each row of ``totals`` (see :func:`profile_totals`) one profile per ``attack`` and ``strength``."""
    kinds = dict(totals.drop("ip").dtypes) | {"bytes": "decimal(38,0)"}
    cases = [
        F.struct(
            F.lit(attack).alias("attack"),
            F.lit(k).alias("strength"),
            *[_changes(attack, k).get(name, F.col(name)).cast(kind).alias(name) for name, kind in kinds.items()],
        )
        for attack in attacks
        for k in strengths
    ]
    return from_totals(totals.select("ip", F.inline(F.array(*cases))), "ip", "attack", "strength")
