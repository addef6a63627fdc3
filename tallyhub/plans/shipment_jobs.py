"""``(spark, root)`` jobs for the parcel-logistics building blocks.

Each job reads the raw tables under ``root`` and runs one function of
:mod:`tallyhub.plans.shipments` with its default parameters. The report date
of the last-status jobs is fixed by ``AS_OF`` so reruns are reproducible.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhub.functions.status_rules import (
    RuleInputs,
    classify_status,
    last_status_rules,
    matched_rule,
    tracking_rules,
)
from tallyhub.functions.tiers import service_tier as service_tier_expr
from tallyhub.operators import events as ev
from tallyhub.operators.owners import resolve_sender, root_owners
from tallyhub.plans import shipments as sh
from tallyhub.sources.sinks import run_dir, write_table
from tallyhub.sources.tables import Tables

# Report instant of the last-status jobs.
AS_OF = dt.datetime(2023, 7, 1)


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


def tracking_log_ingest_job(spark: SparkSession, root: str,
                            target: str | None = None) -> DataFrame:
    """Load the raw log, keep one copy of each replayed event, add status keys,
    write the clean log as a table and return it."""
    clean = ev.distinct_events(_t(spark, root).tracking_events())
    return write_table(clean, target or run_dir(spark, "tracking_log"))


def service_tier_job(spark: SparkSession, root: str) -> DataFrame:
    return _t(spark, root).shipment_requests().select(
        F.col("Id").alias("request_id"),
        F.col("ServiceType").alias("service_type"),
        service_tier_expr("ServiceType").alias("service_express"),
    )


def _request_leg_pairs(t: Tables, kept: Column) -> DataFrame:
    """Every request with each of its ``kept`` legs (one row with NULL leg if none)."""
    legs = t.shipment_legs().where(kept)
    leg = legs.select(*[F.col(c).alias(f"leg_{c}") for c in legs.columns])
    return t.shipment_requests().join(leg, F.col("Id") == F.col("leg_ShipmentRequestId"), "left")


def classify_last_status_job(spark: SparkSession, root: str) -> DataFrame:
    """The last-status rule that holds for each undeleted request and leg, and its label.

    Legs of unknown state are left out; rule 0 means that none holds.
    """
    pairs = _request_leg_pairs(_t(spark, root), sh.live_known()).where(sh.live())
    found = matched_rule(last_status_rules(), RuleInputs())
    return pairs.select(F.col("Id").alias("request_id"), F.col("leg_Id").alias("leg_id"), found.alias("found")) \
                .select("request_id", "leg_id", "found.rule", "found.status")


def _classified(spark: SparkSession, root: str, rules, kept: Column) -> DataFrame:
    pairs = _request_leg_pairs(_t(spark, root), kept)
    return pairs.select(
        F.col("Id").alias("request_id"),
        F.col("leg_Id").alias("leg_id"),
        F.col("OrderCode").alias("order_code"),
        F.col("leg_Status").alias("leg_status"),
        F.col("Status").alias("request_status"),
        classify_status(rules, RuleInputs()).alias("status_label"),
    )


def classify_tracking_status_job(spark: SparkSession, root: str) -> DataFrame:
    """Status labels of the shipment fact, which covers every leg that is not deleted."""
    return _classified(spark, root, tracking_rules(), sh.live())


def carrier_attribution_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return sh.carrier_attribution(t.shipment_requests(), t.shipment_legs(), t.trip_riders(),
                                  t.app_users(), t.tracking_events(), t.partner_stores())


def latest_leg_per_order_job(spark: SparkSession, root: str) -> DataFrame:
    return sh.latest_leg_per_order(_t(spark, root).shipment_legs())


def closed_time_per_leg_job(spark: SparkSession, root: str) -> DataFrame:
    return sh.closed_time_per_leg(_t(spark, root).tracking_events())


def _ranked(t: Tables, with_request_windows: bool = False) -> DataFrame:
    return ev.ranked_coded_events(t.tracking_events(), t.shipment_requests(), t.shipment_legs(),
                                  with_request_windows=with_request_windows)


def rank_events_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return ev.ranked_events(t.tracking_events(), t.shipment_requests(), t.shipment_legs()).select(
        F.col("Id").alias("event_id"), "order_code", "status_key", "state_key",
        *[F.col(c).cast("int").alias(c) for c in
          ("rn_modified", "rn_modified_desc", "rn_completed", "rn_status")],
        "lead_created_time", "confirmed_return_time",
    )


def delivery_attempt_times_job(spark: SparkSession, root: str) -> DataFrame:
    return sh.delivery_attempt_times(_ranked(_t(spark, root)))


def pickup_milestones_job(spark: SparkSession, root: str) -> DataFrame:
    return sh.pickup_milestones(_ranked(_t(spark, root)))


def return_milestones_job(spark: SparkSession, root: str) -> DataFrame:
    return sh.return_milestones(_ranked(_t(spark, root)))


def first_completed_delivery_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return sh.first_completed_deliveries(t.tracking_events(), t.shipment_requests(),
                                         t.shipment_legs())


def handover_times_job(spark: SparkSession, root: str) -> DataFrame:
    return sh.handover_times(_ranked(_t(spark, root)))


def delivery_progress_job(spark: SparkSession, root: str) -> DataFrame:
    return sh.delivery_progress(_ranked(_t(spark, root)))


def return_transfer_times_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return sh.return_transfer_times(_ranked(t, with_request_windows=True), t.shipment_requests())


def sc_hub_inbound_outbound_job(spark: SparkSession, root: str) -> DataFrame:
    return sh.sc_hub_inbound_outbound(_t(spark, root).tracking_events())


HUB_HANDOVER_COLUMNS = ["event_id", "request_id", "status_key", "created_time", "is_sc_hub",
                        "segment", "rn_handing_over", "lead_created_time",
                        "min_created_time_by_sm"]


def hub_handovers_job(spark: SparkSession, root: str) -> DataFrame:
    return ev.hub_handovers(_t(spark, root).tracking_events()).select(*HUB_HANDOVER_COLUMNS)


def request_hub_times_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return sh.request_hub_times(ev.hub_handovers(t.tracking_events()), t.shipment_requests())


def expected_delivery_time_from_hub_job(spark: SparkSession, root: str) -> DataFrame:
    return sh.expected_delivery_time_from_hub(ev.hub_handovers(_t(spark, root).tracking_events()))


def hub_dwell_time_job(spark: SparkSession, root: str) -> DataFrame:
    return sh.hub_dwell_time(ev.hub_handovers(_t(spark, root).tracking_events()))


def selected_rider_per_trip_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return sh.selected_riders(t.trip_riders(), t.app_users())


def fact_spine_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return sh.fact_spine(t.shipment_requests(), t.shipment_legs())


def fact_spine_dedup_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return sh.fact_spine_dedup(t.shipment_requests(), t.shipment_legs())


def last_status_spine_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return sh.last_status_spine(t.request_groups(), t.shipment_requests(), t.shipment_legs(),
                                AS_OF)


def last_status_milestones_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return sh.leg_rider_milestones(t.shipment_legs(), t.trip_riders(), t.app_users(),
                                   t.tracking_events())


def carrier_milestones_recent_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    since = F.timestamp_add("DAY", F.lit(-sh.LAST_STATUS_DAYS), sh.ts(AS_OF))
    return sh.carrier_milestones(t.tracking_events(), t.shipment_legs(), since,
                                 with_return=False)


def carrier_milestones_since_start_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return sh.carrier_milestones(t.tracking_events(), t.shipment_legs(), sh.ts(sh.FACT_START))


def latest_carrier_status_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return sh.latest_carrier_status(t.tracking_events(), t.shipment_legs(),
                                    t.carrier_status_map())


def expected_pickup_time_job(spark: SparkSession, root: str) -> DataFrame:
    return sh.expected_pickup_time(_t(spark, root).shipment_requests())


def pickup_based_deadlines_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return sh.pickup_based_deadlines(t.shipment_requests(), t.tracking_events())


def sla_deadline_bands_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return sh.sla_deadline_bands(t.tracking_events(), t.shipment_requests())


def resolve_sender_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return resolve_sender(t.request_groups(), t.app_users())


def sender_root_owner_job(spark: SparkSession, root: str) -> DataFrame:
    return root_owners(_t(spark, root).app_users())


def in_transit_flag_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return sh.in_transit_flag(t.shipment_requests(), t.tracking_events())


def order_code_mismatches_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return sh.order_code_mismatches(t.shipment_legs(), t.shipment_requests())


def duplicate_customer_order_codes_job(spark: SparkSession, root: str) -> DataFrame:
    return sh.duplicate_customer_order_codes(_t(spark, root).shipment_requests())
