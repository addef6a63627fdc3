"""Service-level deadlines from time-of-day cut-offs.

A deadline rule is a list of bands. Each band applies to one service tier (or
to every tier), covers a time-of-day interval of the input time ``t`` with open
or closed ends, and yields ``D + due`` where ``D`` is midnight of ``t``'s day.
Times that fall in no band, NULL times and unlisted tiers give NULL: the gaps
between bands are deliberate (for example 15:59:00 to 16:00:00).

All bounds are whole minutes after midnight.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhub.functions.dates import midnight, plus_minutes


@dataclass(frozen=True)
class Band:
    tier: str | None          # None applies to every tier
    lo: int | None            # lower bound in minutes after midnight; None = open
    lo_closed: bool
    hi: int | None            # upper bound in minutes after midnight; None = open
    hi_closed: bool
    due: int                  # deadline in minutes after midnight of the same day


def _hm(h: int, m: int = 0) -> int:
    return h * 60 + m


# Pickup deadline from the request time.
PICKUP_BANDS = (
    Band("Sameday", None, False, _hm(10, 30), False, _hm(11)),
    Band("Sameday", _hm(10, 30), True, _hm(15, 59), True, _hm(17)),
    Band("Sameday", _hm(16), False, None, False, _hm(24)),
    Band("Nextday", None, False, _hm(16), False, _hm(17)),
    Band("Nextday", _hm(16), False, None, False, _hm(24)),
)

# Delivery deadline ("ROD") from the pickup time.
DELIVERY_FROM_PICKUP_BANDS = (
    Band("Sameday", None, False, _hm(10, 30), False, _hm(24)),
    Band("Sameday", _hm(11), False, None, False, _hm(36)),
    Band("Nextday", None, False, _hm(24), False, _hm(48)),
)

# Transfer deadline from the pickup time, also used for the return transfer.
TRANSFER_BANDS = (
    Band("Sameday", None, False, _hm(10, 30), False, _hm(11)),
    Band("Sameday", _hm(10, 30), True, _hm(15, 59), True, _hm(18)),
    Band("Sameday", _hm(16), False, None, False, _hm(32)),
    Band("Nextday", None, False, _hm(16), False, _hm(18)),
    Band("Nextday", _hm(16), False, None, False, _hm(32)),
)

# Delivery deadline from the local-hub inbound time, whatever the tier.
DELIVERY_FROM_HUB_BANDS = (
    Band(None, None, False, _hm(9), False, _hm(12)),
    Band(None, _hm(9), True, _hm(15, 59), True, _hm(24)),
    Band(None, _hm(16), False, None, False, _hm(32)),
)


def deadline(t: Column, tier: Column | None, bands: tuple[Band, ...]) -> Column:
    """Deadline of time ``t`` under ``bands``; NULL outside every band."""
    day = midnight(t)
    expr = None
    for b in bands:
        cond = t.isNotNull()
        if b.tier is not None:
            cond = cond & (tier == F.lit(b.tier))
        if b.lo is not None:
            lo = plus_minutes(day, b.lo)
            cond = cond & ((t >= lo) if b.lo_closed else (t > lo))
        if b.hi is not None:
            hi = plus_minutes(day, b.hi)
            cond = cond & ((t <= hi) if b.hi_closed else (t < hi))
        value = plus_minutes(day, b.due)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr
