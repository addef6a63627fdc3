"""Service tiers and third-party carrier names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def service_tier(service_type: Column | str) -> Column:
    """Delivery tier of a service-type code, first matching check wins.

    Substring checks on the stored text, case and spaces respected: a ``6``
    means same-day, ``24`` next-day, no code at all same-day, a ``2`` express;
    any other code is kept as it is (``FM``, ``FMRT``, ``4H``).
    """
    s = _c(service_type)
    return (
        F.when(s.contains("6"), F.lit("Sameday"))
        .when(s.contains("24"), F.lit("Nextday"))
        .when(s.isNull(), F.lit("Sameday"))
        .when(s.contains("2"), F.lit("Express"))
        .otherwise(s)
    )


# Name fragments of the third-party carriers' connector accounts and the short
# carrier names reports use for them.
CARRIER_PATTERNS = (("ghn", "GHN"), ("ninjavan", "NJV"))


def carrier_name(account_name: Column | str,
                 patterns: tuple[tuple[str, str], ...] = CARRIER_PATTERNS) -> Column:
    """Short carrier name of a connector account, else the account name itself."""
    name = _c(account_name)
    lowered = F.lower(name)
    expr = None
    for fragment, short in patterns:
        cond = lowered.contains(fragment)
        expr = F.when(cond, F.lit(short)) if expr is None else expr.when(cond, F.lit(short))
    return expr.otherwise(name) if expr is not None else name
