"""Column functions: week labels, service tiers, carrier names, SLA bands, status rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhub.functions import sla
from tallyhub.functions.dates import hours_between, midnight, monday_week_label
from tallyhub.functions.status_rules import (
    NOT_NOTIFIED,
    RuleInputs,
    classify_status,
    last_status_rules,
    tracking_rules,
)
from tallyhub.functions.tiers import carrier_name, service_tier


def test_week_label_matches_monday_first_strftime(spark):
    start = dt.date(2015, 1, 1)
    days = [start + dt.timedelta(days=i) for i in range(3000)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = {r.d: r.w for r in df.select("d", monday_week_label("d").alias("w")).collect()}
    for d in days:
        assert got[d] == d.strftime("%Y%W"), d


@pytest.mark.parametrize("day,label", [
    (dt.date(2017, 1, 1), "201700"), (dt.date(2017, 1, 2), "201701"),
    (dt.date(2017, 6, 1), "201722"), (dt.date(2018, 1, 1), "201801"),
])
def test_week_label_examples(spark, day, label):
    assert spark.createDataFrame([(day,)], "d date").select(
        monday_week_label("d")).first()[0] == label


def test_service_tier(spark):
    cases = [("6H", "Sameday"), ("6h", "Sameday"), ("246", "Sameday"), ("SD6", "Sameday"),
             ("24H", "Nextday"), (" 24H", "Nextday"), (None, "Sameday"), ("2H", "Express"),
             ("FM", "FM"), ("FMRT", "FMRT"), ("4H", "4H")]
    df = spark.createDataFrame(cases, "s string, want string")
    for r in df.select(service_tier("s").alias("got"), "want").collect():
        assert r.got == r.want


def test_carrier_name(spark):
    cases = [(" GHN Express ", "GHN"), ("NinjaVan HCM", "NJV"), ("ghn-ninjavan", "GHN"),
             ("Other Carrier", "Other Carrier"), (None, None)]
    df = spark.createDataFrame(cases, "n string, want string")
    for r in df.select(carrier_name("n").alias("got"), "want").collect():
        assert r.got == r.want


def _at(h, m=0, s=0, day=dt.date(2023, 3, 15)):
    return dt.datetime.combine(day, dt.time(h, m, s))


D = dt.datetime(2023, 3, 15)
NEXT = D + dt.timedelta(days=1)


@pytest.mark.parametrize("tier,t,want", [
    ("Sameday", _at(10, 29, 59), D.replace(hour=11)),
    ("Sameday", _at(10, 30), D.replace(hour=17)),
    ("Sameday", _at(15, 59), D.replace(hour=17)),
    ("Sameday", _at(15, 59, 1), None),
    ("Sameday", _at(16), None),
    ("Sameday", _at(16, 0, 1), NEXT),
    ("Nextday", _at(15, 59, 59), D.replace(hour=17)),
    ("Nextday", _at(16), None),
    ("Nextday", _at(16, 0, 1), NEXT),
    ("Express", _at(9), None),
    ("Sameday", None, None),
])
def test_pickup_bands(spark, tier, t, want):
    df = spark.createDataFrame([(tier, t)], "tier string, t timestamp_ntz")
    got = df.select(sla.deadline(F.col("t"), F.col("tier"), sla.PICKUP_BANDS)).first()[0]
    assert got == want


@pytest.mark.parametrize("tier,t,want", [
    ("Sameday", _at(10, 29, 59), NEXT),
    ("Sameday", _at(10, 30), None),
    ("Sameday", _at(11), None),
    ("Sameday", _at(11, 0, 1), NEXT.replace(hour=12)),
    ("Nextday", _at(23, 59, 59), D + dt.timedelta(days=2)),
])
def test_delivery_from_pickup_bands(spark, tier, t, want):
    df = spark.createDataFrame([(tier, t)], "tier string, t timestamp_ntz")
    got = df.select(sla.deadline(F.col("t"), F.col("tier"), sla.DELIVERY_FROM_PICKUP_BANDS)).first()[0]
    assert got == want


@pytest.mark.parametrize("tier,t,want", [
    ("Sameday", _at(10, 29, 59), D.replace(hour=11)),
    ("Sameday", _at(15, 59), D.replace(hour=18)),
    ("Sameday", _at(15, 59, 1), None),
    ("Sameday", _at(16, 0, 1), NEXT.replace(hour=8)),
    ("Nextday", _at(8), D.replace(hour=18)),
    ("Nextday", _at(16), None),
])
def test_transfer_bands(spark, tier, t, want):
    df = spark.createDataFrame([(tier, t)], "tier string, t timestamp_ntz")
    assert df.select(sla.deadline(F.col("t"), F.col("tier"), sla.TRANSFER_BANDS)).first()[0] == want


@pytest.mark.parametrize("t,want", [
    (_at(8, 59, 59), D.replace(hour=12)), (_at(9), NEXT), (_at(15, 59), NEXT),
    (_at(15, 59, 30), None), (_at(16), None), (_at(16, 0, 1), NEXT.replace(hour=8)),
])
def test_delivery_from_hub_bands(spark, t, want):
    df = spark.createDataFrame([(t,)], "t timestamp_ntz")
    assert df.select(sla.deadline(F.col("t"), None, sla.DELIVERY_FROM_HUB_BANDS)).first()[0] == want


def test_midnight_and_hours(spark):
    df = spark.createDataFrame([(_at(13, 30), _at(1))], "a timestamp_ntz, b timestamp_ntz")
    r = df.select(midnight("a").alias("m"), hours_between("a", "b").alias("h")).first()
    assert r.m == D and r.h == pytest.approx(12.5)


RULE_SCHEMA = T.StructType([
    T.StructField(n, t) for n, t in [
        ("leg_Status", T.StringType()), ("leg_State", T.StringType()),
        ("leg_ShipmentType", T.StringType()), ("Status", T.StringType()),
        ("State", T.StringType()), ("ServiceType", T.StringType()),
        ("IsReturnable", T.IntegerType()), ("IsShipped", T.IntegerType()),
        ("PickupShipmentCreated", T.IntegerType()), ("StoreId", T.LongType()),
        ("CreatedTime", T.TimestampNTZType())]
])
LATE = dt.datetime(2022, 5, 1)
EARLY = dt.datetime(2020, 1, 1)

# (leg status, leg state, leg type, request status, request state, service, returnable,
#  shipped, pickup created, store, created) -> expected label for each variant
RULE_CASES = [
    (("Completed", None, "Delivery", "Canceled", None, "6H", 0, 1, 1, 1, LATE),
     "01. Huỷ bởi đối tác", "10. Giao TC (FINAL)"),
    (("Active", None, "Delivery", "New", "compensation", "6H", 0, 1, 1, 1, LATE),
     "15. Chốt đền bù", "09. Đang giao"),
    (("active ", None, "pickup", "New", None, "6H", 0, 1, 1, 1, LATE),
     "04. Đang thu gom", "04. Đang thu gom"),
    (("Onway", None, "Delivery", "New", None, "6H", 0, 1, 1, 1, LATE),
     "09. Đang giao", "09. Đang giao"),
    (("SendUnsuccessful", None, "Delivery", "New", None, "6H", 0, 1, 1, 1, LATE),
     "11. Giao KTC", "11. Giao KTC"),
    (("Returned", "ToReturn", "Delivery", "New", None, "6H", 1, 1, 1, 1, LATE),
     "13b. Xác nhận có thể hoàn", "13b. Xác nhận có thể hoàn"),
    (("Returned", "ToReturn", "Delivery", "New", "NeedToReDeliver", "6H", 0, 1, 1, 1, LATE),
     "12. Yêu cầu phát lại", "12. Yêu cầu phát lại"),
    (("Returned", "ToReturn", "Delivery", "New", None, "6H", 0, 1, 1, 1, LATE),
     "12. Nhập kho chờ phát lại", "12. Nhập kho chờ phát lại"),
    (("StorageToReturn", "Returning", "Delivery", "New", None, "6H", 0, 1, 1, 1, LATE),
     "13. Nhập kho chờ hoàn lại", "13. Nhập kho chờ hoàn lại"),
    (("Returned", "ConfirmReturned", "Delivery", "New", None, "6H", 0, 1, 1, 1, LATE),
     "13. Đã hoàn shop (FINAL)", "13. Đã hoàn shop (FINAL)"),
    (("Returned", None, "Return", "New", None, "6H", 0, 1, 1, 1, LATE),
     "14. Đã hoàn shop (FINAL)", "14. Đã hoàn shop (FINAL)"),
    (("Returning", None, "Return", "New", None, "6H", 0, 1, 1, 1, LATE),
     "14. Đang hoàn", "14. Đang hoàn"),
    (("ReturnUnsuccessful", None, "Return", "New", None, "6H", 0, 1, 1, 1, LATE),
     "14. Hoàn KTC", "14. Hoàn KTC"),
    (("Returned", "Returning", "Delivery", "New", None, "6H", 0, 1, 1, 1, LATE),
     "14. Đang hoàn", "14. Đang hoàn"),
    (("Returned", None, "Delivery", "New", None, "6H", 0, 1, 1, 1, LATE),
     "14b. Đơn giao đang hoàn", "14b. Đơn giao đang hoàn"),
    ((None, None, None, "New", "confirm_handed_over", "FM", 0, 1, 1, 1, LATE),
     "08c. Xác nhận đã bàn giao SC (FINAL)", "08c. Xác nhận đã bàn giao SC (FINAL)"),
    (("Pickuped", None, "Pickup", "New", "handed_over", "FM", 0, 1, 1, 1, LATE),
     "08b. Đã bàn giao SC", "08b. Đã bàn giao SC"),
    (("Pickuped", "StorageToDelivery", "Pickup", "New", None, "FM", 0, 1, 1, 5326, EARLY),
     "08b. Đã bàn giao SC (FINAL)", "08b. Đã bàn giao SC (FINAL)"),
    (("Pickuped", "StorageToDelivery", "Pickup", "New", None, "FM", 0, 1, 1, 5326, LATE),
     "08. Nhập kho chờ giao - shop", "08. Nhập kho chờ giao - shop"),
    ((None, None, None, "New", None, "6H", 0, 1, 1, 1, LATE),
     NOT_NOTIFIED, "08. Nhập kho chờ giao - hub"),
    (("Pickuped", None, "Pickup", "New", None, "6H", 0, 1, 1, 1, LATE),
     "05. Thu gom TC", "05. Thu gom TC"),
    (("CanceledPickup", None, "Pickup", "New", None, "6H", 0, 1, 1, 1, LATE),
     "04. Đang thu gom - lại", "04. Đang thu gom - lại"),
    (("PickupUnsuccessful", "PickupFailed", "Pickup", "New", None, "6H", 0, 1, 1, 1, LATE),
     "07. Thu gom KTC - huỷ (FINAL)", "07. Thu gom KTC - huỷ (FINAL)"),
    (("PickupUnsuccessful", None, None, "New", None, "6H", 0, 1, 1, 1, LATE),
     "06. Thu gom KTC", "06. Thu gom KTC"),
    ((None, None, None, "AddressUpdated", None, "6H", 0, 0, 0, 1, LATE),
     "03. Chưa thu gom", "03. Chưa thu gom"),
    ((None, None, None, "New", None, "6H", 0, 0, 1, 1, LATE),
     "03. Chưa thu gom", "03. Chưa thu gom"),
    ((None, None, None, "AddressUpdated", None, "FMRT", 0, 0, 1, 1, LATE),
     "14. Yêu cầu chuyển hoàn mới", "14. Yêu cầu chuyển hoàn mới"),
    ((None, None, None, "AddressUpdated", None, "FMRT", 0, 1, 1, 1, LATE),
     "14. Nhập kho chờ hoàn", "14. Nhập kho chờ hoàn"),
    ((None, None, None, "AddressUpdated", None, "6H", 0, 1, 1, 1, LATE),
     "08. Nhập kho chờ giao - hub", "08. Nhập kho chờ giao - hub"),
    (("Canceled", None, "Pickup", "New", None, "6H", 0, 1, 1, 1, LATE),
     "02. Huỷ bởi ", "02. Huỷ bởi "),
    (("Weird", None, None, None, None, None, None, None, None, None, None),
     NOT_NOTIFIED, NOT_NOTIFIED),
]


def test_status_rules_first_match_wins(spark):
    df = spark.createDataFrame([c[0] for c in RULE_CASES], RULE_SCHEMA)
    got = df.select(classify_status(last_status_rules(), RuleInputs()).alias("a"),
                    classify_status(tracking_rules(), RuleInputs()).alias("b")).collect()
    for case, r in zip(RULE_CASES, got):
        assert (r.a, r.b) == (case[1], case[2]), case[0]


def test_rule_lists_have_29_rules():
    assert len(last_status_rules()) == 29 and len(tracking_rules()) == 29
