"""Integrity checks of the operational tables, with the rows at fault set aside.

Each row of a table is judged by all of the table's checks in one pass. The rows
in order are counted map-side, so only those at fault travel and are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhub.sources.sinks import run_dir, write_table
from tallyhub.sources.tables import Tables

CHECKS = ["request_without_group", "leg_without_request", "event_without_leg", "leg_before_request",
          "live_leg_of_deleted_request", "shared_order_code", "several_selected_riders"]


def _judged(rows: DataFrame, row_id: str, checks: dict[str, tuple[Column, Column]]) -> DataFrame:
    """``check_name``, ``row_id``, ``row`` and ``rows``: one per row at fault, one for all others.

    ``checks`` has, for each name, which rows it examines and which are at fault.
    ``row`` holds the columns of ``rows`` without a leading underscore as JSON.
    """
    shown = F.struct(*(c for c in rows.columns if not c.startswith("__")))
    verdicts = F.array(*(
        F.struct(F.lit(name).alias("check_name"), F.coalesce(examined, F.lit(False)).alias("examined"),
                 F.coalesce(examined & fault, F.lit(False)).alias("fault"))
        for name, (examined, fault) in checks.items()))
    return (
        rows.select(F.col(row_id).alias("row_id"), shown.alias("row"), F.inline(verdicts)).where("examined")
        .groupBy("check_name", F.when(F.col("fault"), F.col("row_id")).alias("row_id"),
                 F.when(F.col("fault"), F.to_json("row")).alias("row"), "fault")
        .agg(F.count("*").alias("rows"))
    )


def judge_tables(groups: DataFrame, requests: DataFrame, legs: DataFrame, riders: DataFrame,
                 events: DataFrame) -> DataFrame:
    """The verdicts of all checks on all tables, see :func:`_judged`."""
    every = F.lit(True)
    shared = (requests.where("OrderCode is not null").groupBy(F.col("OrderCode").alias("__code"))
              .agg(F.count("*").alias("__n")).where("__n > 1"))
    of_requests = (
        requests.select("Id", "GroupShipmentId", "OrderCode")
        .join(groups.select(F.col("Id").alias("__group")), F.col("GroupShipmentId") == F.col("__group"), "left")
        .join(shared, F.col("OrderCode") == F.col("__code"), "left"))
    of_legs = (
        legs.select("Id", "ShipmentRequestId", "DataStatus", "CreatedTime")
        .join(requests.select(F.col("Id").alias("__request"), F.col("DataStatus").alias("__request_data"),
                              F.col("CreatedTime").alias("__request_time")),
              F.col("ShipmentRequestId") == F.col("__request"), "left"))
    logged = events.where("ShipmentId is not null").select("Id", "ShipmentId", "CreatedTime").dropDuplicates(["Id"])
    of_events = logged.join(legs.select(F.col("Id").alias("__leg")), F.col("ShipmentId") == F.col("__leg"), "left")
    chosen = F.when(F.col("IsSelected") == 1, F.col("UserId"))
    trips = riders.groupBy("GroupShipmentId").agg(F.min(chosen).alias("one_rider"), F.max(chosen).alias("another"))
    found = F.col("__request").isNotNull()
    parts = [
        _judged(of_requests, "Id", {
            "request_without_group": (every, F.col("__group").isNull()),
            "shared_order_code": (F.col("OrderCode").isNotNull(), F.col("__code").isNotNull())}),
        _judged(of_legs, "Id", {
            "leg_without_request": (every, ~found),
            "leg_before_request": (found, F.col("CreatedTime") < F.col("__request_time")),
            "live_leg_of_deleted_request": (F.col("__request_data") == 2, ~F.col("DataStatus").eqNullSafe(2))}),
        _judged(of_events, "Id", {"event_without_leg": (every, F.col("__leg").isNull())}),
        _judged(trips, "GroupShipmentId", {
            "several_selected_riders": (every, F.col("one_rider") != F.col("another"))}),
    ]
    return parts[0].union(parts[1]).union(parts[2]).union(parts[3])


def source_data_audit(spark: SparkSession, verdicts: DataFrame, folder: str) -> DataFrame:
    """Rows checked and at fault per check; the latter are kept in ``<folder>/quarantine``.

    The quarantine table has ``check_name``, ``row_id`` (the row's id; for riders
    the trip's) and ``row``, the columns that the check looked at, as JSON.
    """
    judged = write_table(verdicts, f"{folder}/verdicts")
    write_table(judged.where("fault").select("check_name", "row_id", "row"), f"{folder}/quarantine")
    counts = judged.groupBy("check_name").agg(
        F.sum("rows").alias("checked"), F.sum(F.when(F.col("fault"), F.col("rows"))).alias("violations"))
    names = spark.createDataFrame([(name,) for name in CHECKS], "check_name string")
    return names.join(counts, "check_name", "left").select(
        "check_name", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("checked", "violations")))


def source_data_audit_job(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Checks all operational tables; ``folder`` is a fresh one of the shared folder unless given."""
    t = Tables(spark, root)
    verdicts = judge_tables(t.request_groups(), t.shipment_requests(), t.shipment_legs(), t.trip_riders(),
                            t.tracking_events())
    return source_data_audit(spark, verdicts, folder or run_dir(spark, "source_data_audit"))
