"""Fixed descriptions and trend flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Direction codes and their descriptions; anything else is unknown.
DIRECTION_LABELS = {
    "U": "Travelling towards Flinders Street Station",
    "D": "Travelling away from Flinders Street Station",
}
UNKNOWN_DIRECTION = "Unknown Direction"


def decode_direction(
    code: str | Column,
    labels: dict[str, str] | None = None,
    default: str = UNKNOWN_DIRECTION,
) -> Column:
    """Description of a direction code, compared exactly; NULL and other codes get `default`."""
    c = F.col(code) if isinstance(code, str) else code
    labels = DIRECTION_LABELS if labels is None else labels
    expr = None
    for key, text in labels.items():
        expr = F.when(c == key, text) if expr is None else expr.when(c == key, text)
    return F.lit(default) if expr is None else expr.otherwise(default)


def deviation_flag(value: str | Column, baseline: str | Column, threshold: float = 0.2) -> Column:
    """`Deviation` when |value - baseline| / baseline >= threshold, else `Normal`.

    A NULL on either side or a zero baseline is `Normal`.
    """
    v = F.col(value) if isinstance(value, str) else value
    b = F.col(baseline) if isinstance(baseline, str) else baseline
    ratio = F.try_divide(F.abs(v - b).cast("double"), b.cast("double"))
    return F.when(ratio >= F.lit(threshold), "Deviation").otherwise("Normal")
