"""Both status-rule lists, re-stated in plain Python, agree with the jobs on whole tables."""

import datetime as dt
import os

import pytest

from tallyhub.functions.status_rules import NOT_NOTIFIED
from tallyhub.plans import shipment_jobs
from tallyhub.sources.tables import Tables
from tests.conftest import data_root


def k(v):
    return None if v is None else v.rstrip().lower()


def matched(req, leg, variant):
    """Place and label of the first rule that holds."""
    ls, lst, lt = k(leg.get("Status")), k(leg.get("State")), k(leg.get("ShipmentType"))
    rs, rst, svc = k(req["Status"]), k(req["State"]), k(req["ServiceType"])
    ret, shipped, created = req["IsReturnable"], req["IsShipped"], req["PickupShipmentCreated"]
    store, when = req["StoreId"], req["CreatedTime"]
    returned_to_return = ls == "returned" and lst == "toreturn"
    rules = []
    if variant == "last":
        rules += [(rs == "canceled", "01. Huỷ bởi đối tác"),
                  (rst == "compensation", "15. Chốt đền bù")]
    rules += [
        (ls == "active" and lt == "pickup", "04. Đang thu gom"),
        (ls in ("active", "onway"), "09. Đang giao"),
        (ls == "completed", "10. Giao TC (FINAL)"),
        (ls == "sendunsuccessful", "11. Giao KTC"),
        (returned_to_return and ret == 1, "13b. Xác nhận có thể hoàn"),
        (returned_to_return and rst == "needtoredeliver", "12. Yêu cầu phát lại"),
        (returned_to_return, "12. Nhập kho chờ phát lại"),
        (ls == "storagetoreturn" and lst == "returning", "13. Nhập kho chờ hoàn lại"),
        (ls == "returned" and lst == "confirmreturned", "13. Đã hoàn shop (FINAL)"),
        (lt == "return" and ls == "returned", "14. Đã hoàn shop (FINAL)"),
        (lt == "return" and ls == "returning", "14. Đang hoàn"),
        (lt == "return" and ls == "returnunsuccessful", "14. Hoàn KTC"),
        (ls == "returned" and lst == "returning", "14. Đang hoàn"),
        (ls == "returned", "14b. Đơn giao đang hoàn"),
        (svc == "fm" and rst == "confirm_handed_over", "08c. Xác nhận đã bàn giao SC (FINAL)"),
        (svc == "fm" and ls == "pickuped" and rst == "handed_over", "08b. Đã bàn giao SC"),
        (svc == "fm" and ls == "pickuped" and lst == "storagetodelivery"
         and store in (5326, 5327) and when is not None and when < dt.datetime(2020, 9, 28),
         "08b. Đã bàn giao SC (FINAL)"),
        (ls == "pickuped" and lst in ("storagetodelivery", "handed_over"),
         "08. Nhập kho chờ giao - shop"),
    ]
    if variant == "fact":
        rules += [((rs == "new" and ls is None and shipped == 1)
                   or (rs == "addressupdated" and created == 0 and shipped == 1),
                   "08. Nhập kho chờ giao - hub")]
    rules += [
        (ls == "pickuped", "05. Thu gom TC"),
        (ls == "canceledpickup", "04. Đang thu gom - lại"),
        (ls == "pickupunsuccessful" and lst == "pickupfailed" and created == 1,
         "07. Thu gom KTC - huỷ (FINAL)"),
        (ls == "pickupunsuccessful" and (lt == "pickup" or lt is None), "06. Thu gom KTC"),
    ]
    if variant == "fact":
        rules += [(rs == "addressupdated" and created == 0, "03. Chưa thu gom")]
    rules += [
        ((rs == "new" and ls is None and shipped == 0) or (rs == "addressupdated" and created == 0),
         "03. Chưa thu gom"),
        (svc == "fmrt" and rs == "addressupdated" and shipped == 0, "14. Yêu cầu chuyển hoàn mới"),
        (svc == "fmrt" and rs == "addressupdated" and shipped == 1, "14. Nhập kho chờ hoàn"),
        (rs == "addressupdated", "08. Nhập kho chờ giao - hub"),
        (ls == "canceled", "02. Huỷ bởi "),
    ]
    return next(((place, text) for place, (cond, text) in enumerate(rules, 1) if cond), (0, NOT_NOTIFIED))


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_rule_lists_match_plain_python(spark, dataset):
    root = os.path.join(data_root(), dataset)
    t = Tables(spark, root)
    reqs = {r.Id: r.asDict() for r in t.shipment_requests().collect()}
    legs = {r.Id: r.asDict() for r in t.shipment_legs().collect()}
    for variant, job in (("last", shipment_jobs.classify_last_status_job),
                         ("fact", shipment_jobs.classify_tracking_status_job)):
        rows = job(spark, root).collect()
        kept = [x for x in legs.values() if x["DataStatus"] != 2
                and (variant == "fact" or x["DataStatus"] is not None)]
        asked = {r for r, req in reqs.items() if variant == "fact" or req["DataStatus"] != 2}
        pairs = {(x["ShipmentRequestId"], x["Id"]) for x in kept if x["ShipmentRequestId"] in asked}
        pairs |= {(r, None) for r in asked - {p[0] for p in pairs}}
        assert {(r.request_id, r.leg_id) for r in rows} == pairs
        for r in rows:
            leg = legs[r.leg_id] if r.leg_id is not None else {}
            place, label = matched(reqs[r.request_id], leg, variant)
            assert (r.status_label == label) if variant == "fact" else ((r.rule, r.status) == (place, label)), r
