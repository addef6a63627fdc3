"""Words as several operators of this package see them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Lower-cases A-Z in UTF-8 bytes and leaves every other byte as it is.
LOWER_ASCII = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def utf8(column: str) -> Column:
    """The UTF-8 bytes of a text column; a NULL text gives no bytes."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or with more underscores before it if ``df`` has a column of that name."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def words_of(data: bytes, lower: bool = False) -> list[bytes]:
    """Runs of bytes between blanks (space, tab, newline, vertical tab, form feed, return).

    ``bytes.split`` cuts at exactly these six bytes, none of which occurs
    inside a multi-byte UTF-8 character.
    """
    return (data.translate(LOWER_ASCII) if lower else data).split()
