"""Typed access to the raw tables under one root folder.

A table named ``t`` lives at ``<root>/t.parquet`` (one file or a folder of part
files, possibly partitioned) or at ``<root>/t``. Every read applies the explicit
schema from :mod:`tallyhub.sources.schemas`.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhub.sources import schemas


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``."""
    root = root.rstrip("/")
    candidate = f"{root}/{name}.parquet"
    if "://" in root or os.path.exists(candidate):
        return candidate
    return f"{root}/{name}"


def stream_path(path: str) -> str:
    """A path the file-stream source accepts for ``path``.

    The file source wants a folder or a glob. A table stored as one Parquet
    file is turned into a glob that matches exactly that file, so new files
    dropped beside it are not picked up by accident.
    """
    if "://" not in path and os.path.isfile(path):
        parent, name = os.path.split(path)
        return f"{parent}/{{{name}}}"
    return path


def norm_key(col: Column | str) -> Column:
    """Comparison key of a status-like text: trailing blanks cut, lower case.

    The operational database compares these codes without regard to case or
    trailing spaces, so every rule and milestone matches on this key.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.rtrim(c))


class Tables:
    """The raw tables of one data root, read with their explicit schemas."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, name: str) -> str:
        return table_path(self.root, name)

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        return (
            self.spark.read.schema(schema or schemas.SCHEMAS[name])
            .parquet(self.path(name))
        )

    def stream(self, name: str, schema: T.StructType | None = None,
               max_files_per_trigger: int | None = None) -> DataFrame:
        reader = self.spark.readStream.schema(schema or schemas.SCHEMAS[name])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(stream_path(self.path(name)))

    # Web sessions -----------------------------------------------------------
    def web_sessions(self, start: str | None = None, end: str | None = None,
                     with_hits: bool = True, schema: T.StructType | None = None) -> DataFrame:
        """Sessions whose shard string lies in ``[start, end]`` (inclusive).

        The range filter is on the raw ``date`` string: on a table partitioned
        by shard it prunes whole partitions, on flat files it is pushed into
        the Parquet scan as a row-group filter. ``schema`` narrows the read to
        the fields a report uses (see the ``SESSIONS_FOR_*`` schemas).
        """
        if schema is None:
            schema = schemas.WEB_SESSIONS if with_hits else schemas.WEB_SESSIONS_TOTALS
        df = self.read("web_sessions", schema)
        return shard_range(df, start, end)

    # Logistics ----------------------------------------------------------------
    def request_groups(self) -> DataFrame:
        return self.read("request_groups")

    def shipment_requests(self) -> DataFrame:
        return self.read("shipment_requests")

    def shipment_legs(self) -> DataFrame:
        return self.read("shipment_legs")

    def trip_riders(self) -> DataFrame:
        return self.read("trip_riders")

    def tracking_events(self) -> DataFrame:
        return self.read("tracking_events")

    def app_users(self) -> DataFrame:
        return self.read("app_users")

    def partner_stores(self) -> DataFrame:
        return self.read("partner_stores")

    def carrier_status_map(self) -> DataFrame:
        return self.read("carrier_status_map")


def shard_range(df: DataFrame, start: str | None, end: str | None,
                column: str = "date") -> DataFrame:
    """Keep rows whose shard string lies in ``[start, end]``; either end may be open."""
    if start is not None:
        df = df.where(F.col(column) >= F.lit(start))
    if end is not None:
        df = df.where(F.col(column) <= F.lit(end))
    return df
