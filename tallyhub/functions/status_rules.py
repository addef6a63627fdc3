"""Ordered status rules that turn a request and its leg into a status label.

A rule list is evaluated top to bottom and the first rule whose condition holds
gives the label, like a searched ``CASE``; a condition that is NULL does not
hold. Status, state and type codes are compared on their normalised key (lower
case, trailing blanks cut), because the source database compares them without
regard to case or trailing spaces.

Two variants exist: the last-status report's list and the shipment fact's list.
They share most rules; the fact's list drops the request-level cancellation
and compensation rules and adds two "stored at hub" / "not collected" rules.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhub.sources.tables import norm_key


@dataclass(frozen=True)
class RuleInputs:
    """Column names the rules read; defaults match a request ``sr`` and leg ``s`` join."""

    leg_status: str = "leg_Status"
    leg_state: str = "leg_State"
    leg_type: str = "leg_ShipmentType"
    req_status: str = "Status"
    req_state: str = "State"
    service_type: str = "ServiceType"
    returnable: str = "IsReturnable"
    shipped: str = "IsShipped"
    pickup_created: str = "PickupShipmentCreated"
    store_id: str = "StoreId"
    request_time: str = "CreatedTime"


class _Cols:
    """Normalised rule inputs."""

    def __init__(self, i: RuleInputs):
        self.leg_status = norm_key(i.leg_status)
        self.leg_state = norm_key(i.leg_state)
        self.leg_type = norm_key(i.leg_type)
        self.req_status = norm_key(i.req_status)
        self.req_state = norm_key(i.req_state)
        self.service = norm_key(i.service_type)
        self.returnable = F.col(i.returnable)
        self.shipped = F.col(i.shipped)
        self.pickup_created = F.col(i.pickup_created)
        self.store = F.col(i.store_id)
        self.request_time = F.col(i.request_time)


Predicate = Callable[[_Cols], Column]


@dataclass(frozen=True)
class Rule:
    label: str
    when: Predicate


# Stores whose early first-mile orders were handed over to the sorting centre
# on storage, and the date that practice ended.
LEGACY_HANDOVER_STORES = (5326, 5327)
LEGACY_HANDOVER_BEFORE = dt.datetime(2020, 9, 28)


def _returned_to_return(c: _Cols) -> Column:
    return (c.leg_status == "returned") & (c.leg_state == "toreturn")


def _not_collected(c: _Cols) -> Column:
    return (
        (c.req_status == "new") & c.leg_status.isNull() & (c.shipped == 0)
    ) | ((c.req_status == "addressupdated") & (c.pickup_created == 0))


def _stored_at_hub_unshipped_leg(c: _Cols) -> Column:
    return (
        (c.req_status == "new") & c.leg_status.isNull() & (c.shipped == 1)
    ) | (
        (c.req_status == "addressupdated") & (c.pickup_created == 0) & (c.shipped == 1)
    )


def _legacy_handover(c: _Cols) -> Column:
    return (
        (c.service == "fm")
        & (c.leg_status == "pickuped")
        & (c.leg_state == "storagetodelivery")
        & c.store.isin(*LEGACY_HANDOVER_STORES)
        & (c.request_time < F.lit(LEGACY_HANDOVER_BEFORE).cast("timestamp_ntz"))
    )


# Status labels, exactly as the operations team reads them (Vietnamese, with
# the numeric prefix that orders them in reports).
CANCELLED_BY_PARTNER = Rule("01. Huỷ bởi đối tác", lambda c: c.req_status == "canceled")
COMPENSATION_SETTLED = Rule("15. Chốt đền bù", lambda c: c.req_state == "compensation")
COLLECTING = Rule("04. Đang thu gom",
                  lambda c: (c.leg_status == "active") & (c.leg_type == "pickup"))
DELIVERING = Rule("09. Đang giao", lambda c: c.leg_status.isin("active", "onway"))
DELIVERED = Rule("10. Giao TC (FINAL)", lambda c: c.leg_status == "completed")
DELIVERY_FAILED = Rule("11. Giao KTC", lambda c: c.leg_status == "sendunsuccessful")
RETURNABLE = Rule("13b. Xác nhận có thể hoàn",
                  lambda c: _returned_to_return(c) & (c.returnable == 1))
REDELIVERY_REQUESTED = Rule("12. Yêu cầu phát lại",
                            lambda c: _returned_to_return(c) & (c.req_state == "needtoredeliver"))
STORED_FOR_REDELIVERY = Rule("12. Nhập kho chờ phát lại", _returned_to_return)
STORED_FOR_RETURN = Rule("13. Nhập kho chờ hoàn lại",
                         lambda c: (c.leg_status == "storagetoreturn") & (c.leg_state == "returning"))
RETURNED_CONFIRMED = Rule("13. Đã hoàn shop (FINAL)",
                          lambda c: (c.leg_status == "returned") & (c.leg_state == "confirmreturned"))
RETURN_LEG_RETURNED = Rule("14. Đã hoàn shop (FINAL)",
                           lambda c: (c.leg_type == "return") & (c.leg_status == "returned"))
RETURN_LEG_RETURNING = Rule("14. Đang hoàn",
                            lambda c: (c.leg_type == "return") & (c.leg_status == "returning"))
RETURN_LEG_FAILED = Rule("14. Hoàn KTC",
                         lambda c: (c.leg_type == "return") & (c.leg_status == "returnunsuccessful"))
RETURNED_RETURNING = Rule("14. Đang hoàn",
                          lambda c: (c.leg_status == "returned") & (c.leg_state == "returning"))
DELIVERY_RETURNING = Rule("14b. Đơn giao đang hoàn", lambda c: c.leg_status == "returned")
HANDOVER_CONFIRMED = Rule("08c. Xác nhận đã bàn giao SC (FINAL)",
                          lambda c: (c.service == "fm") & (c.req_state == "confirm_handed_over"))
HANDED_OVER = Rule("08b. Đã bàn giao SC",
                   lambda c: (c.service == "fm") & (c.leg_status == "pickuped")
                   & (c.req_state == "handed_over"))
HANDED_OVER_LEGACY = Rule("08b. Đã bàn giao SC (FINAL)", _legacy_handover)
STORED_FROM_SHOP = Rule("08. Nhập kho chờ giao - shop",
                        lambda c: (c.leg_status == "pickuped")
                        & c.leg_state.isin("storagetodelivery", "handed_over"))
STORED_AT_HUB_UNSHIPPED = Rule("08. Nhập kho chờ giao - hub", _stored_at_hub_unshipped_leg)
COLLECTED = Rule("05. Thu gom TC", lambda c: c.leg_status == "pickuped")
COLLECTING_AGAIN = Rule("04. Đang thu gom - lại", lambda c: c.leg_status == "canceledpickup")
PICKUP_CANCELLED = Rule("07. Thu gom KTC - huỷ (FINAL)",
                        lambda c: (c.leg_status == "pickupunsuccessful")
                        & (c.leg_state == "pickupfailed") & (c.pickup_created == 1))
PICKUP_FAILED = Rule("06. Thu gom KTC",
                     lambda c: (c.leg_status == "pickupunsuccessful")
                     & ((c.leg_type == "pickup") | c.leg_type.isNull()))
NOT_COLLECTED_ADDRESS = Rule("03. Chưa thu gom",
                             lambda c: (c.req_status == "addressupdated") & (c.pickup_created == 0))
NOT_COLLECTED = Rule("03. Chưa thu gom", _not_collected)
NEW_RETURN_REQUEST = Rule("14. Yêu cầu chuyển hoàn mới",
                          lambda c: (c.service == "fmrt") & (c.req_status == "addressupdated")
                          & (c.shipped == 0))
STORED_FOR_RETURN_FM = Rule("14. Nhập kho chờ hoàn",
                            lambda c: (c.service == "fmrt") & (c.req_status == "addressupdated")
                            & (c.shipped == 1))
STORED_AT_HUB = Rule("08. Nhập kho chờ giao - hub", lambda c: c.req_status == "addressupdated")

# Label prefix of a leg cancelled by the carrier's own operators; the carrier's
# name follows it.
CANCELLED_BY_OPERATOR_PREFIX = "02. Huỷ bởi "

# Label when no rule holds: the rider has not been notified yet.
NOT_NOTIFIED = "CHƯA THÔNG BÁO RIDER"


def cancelled_by_operator(operator_name: str = "") -> Rule:
    return Rule(CANCELLED_BY_OPERATOR_PREFIX + operator_name,
                lambda c: c.leg_status == "canceled")


def last_status_rules(operator_name: str = "") -> list[Rule]:
    """The last-status report's rule list (29 rules, first match wins)."""
    return [
        CANCELLED_BY_PARTNER, COMPENSATION_SETTLED, COLLECTING, DELIVERING, DELIVERED,
        DELIVERY_FAILED, RETURNABLE, REDELIVERY_REQUESTED, STORED_FOR_REDELIVERY,
        STORED_FOR_RETURN, RETURNED_CONFIRMED, RETURN_LEG_RETURNED, RETURN_LEG_RETURNING,
        RETURN_LEG_FAILED, RETURNED_RETURNING, DELIVERY_RETURNING, HANDOVER_CONFIRMED,
        HANDED_OVER, HANDED_OVER_LEGACY, STORED_FROM_SHOP, COLLECTED, COLLECTING_AGAIN,
        PICKUP_CANCELLED, PICKUP_FAILED, NOT_COLLECTED, NEW_RETURN_REQUEST,
        STORED_FOR_RETURN_FM, STORED_AT_HUB, cancelled_by_operator(operator_name),
    ]


def tracking_rules(operator_name: str = "") -> list[Rule]:
    """The shipment fact's rule list (29 rules, first match wins)."""
    return [
        COLLECTING, DELIVERING, DELIVERED, DELIVERY_FAILED, RETURNABLE,
        REDELIVERY_REQUESTED, STORED_FOR_REDELIVERY, STORED_FOR_RETURN, RETURNED_CONFIRMED,
        RETURN_LEG_RETURNED, RETURN_LEG_RETURNING, RETURN_LEG_FAILED, RETURNED_RETURNING,
        DELIVERY_RETURNING, HANDOVER_CONFIRMED, HANDED_OVER, HANDED_OVER_LEGACY,
        STORED_FROM_SHOP, STORED_AT_HUB_UNSHIPPED, COLLECTED, COLLECTING_AGAIN,
        PICKUP_CANCELLED, PICKUP_FAILED, NOT_COLLECTED_ADDRESS, NOT_COLLECTED,
        NEW_RETURN_REQUEST, STORED_FOR_RETURN_FM, STORED_AT_HUB,
        cancelled_by_operator(operator_name),
    ]


def matched_rule(rules: list[Rule], inputs: RuleInputs = RuleInputs(),
                 default: str = NOT_NOTIFIED) -> Column:
    """The first rule that holds: its place in the list, from 1 on (0 if none does), and its label."""
    c = _Cols(inputs)
    found = F.when(F.lit(False), F.lit(None))
    for place, rule in enumerate(rules, 1):
        found = found.when(rule.when(c), F.struct(F.lit(place).alias("rule"), F.lit(rule.label).alias("status")))
    return found.otherwise(F.struct(F.lit(0).alias("rule"), F.lit(default).alias("status")))


def classify_status(rules: list[Rule], inputs: RuleInputs = RuleInputs(),
                    default: str = NOT_NOTIFIED) -> Column:
    """Fold an ordered rule list into one ``CASE`` expression."""
    c = _Cols(inputs)
    expr = None
    for rule in rules:
        cond = rule.when(c)
        expr = F.when(cond, F.lit(rule.label)) if expr is None \
            else expr.when(cond, F.lit(rule.label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)
