"""Models reach their held-out quality and are saved for later scoring."""

import datetime as dt
import os

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tallyhub.plans import models
from tallyhub.sources.tables import Tables
from tests.conftest import data_root


def test_purchase_propensity_auc_and_saved_model(spark, tmp_path):
    root = os.path.join(data_root(), "sf0.01")
    path = str(tmp_path / "propensity")
    scored = models.purchase_propensity_model_job(spark, root, model_dir=path)
    sessions = Tables(spark, root).web_sessions()
    scoring_rows = sessions.where(F.col("date").between("20170601", "20170731")).count()
    assert scored.count() == scoring_rows
    assert scored.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    labels = sessions.select(
        F.col("date").alias("shard"), F.col("fullVisitorId").alias("full_visitor_id"),
        F.col("visitId").alias("visit_id"),
        F.coalesce((F.col("totals.transactions") >= 1).cast("double"), F.lit(0.0)).alias("label"),
    ).dropDuplicates(["shard", "full_visitor_id", "visit_id"])
    key = ["shard", "full_visitor_id", "visit_id"]
    assert models.roc_auc(scored.dropDuplicates(key), labels, key) >= 0.65
    assert PipelineModel.load(path) is not None


def test_checkout_and_purchase_hits_leave_features_unchanged(spark):
    sessions = Tables(spark, os.path.join(data_root(), "sf0.001")).web_sessions()
    without = sessions.withColumn("hits", F.filter("hits", lambda h: ~F.coalesce(
        h["eCommerceAction"]["action_type"].isin("5", "6"), F.lit(False))))
    given, cut = models.session_features(sessions), models.session_features(without)
    assert given.exceptAll(cut).count() == 0 and cut.exceptAll(given).count() == 0


def test_delivery_failure_auc_and_saved_model(spark, tmp_path):
    root = os.path.join(data_root(), "sf0.01")
    t = Tables(spark, root)
    path = str(tmp_path / "failure")
    scored = models.delivery_failure_model_job(spark, root, model_dir=path)
    rows = models.delivery_leg_features(t.shipment_legs(), t.shipment_requests(),
                                        t.tracking_events())
    later = rows.where(F.col("leg_created") >= F.lit(models.FAILURE_SPLIT).cast("timestamp_ntz"))
    assert scored.count() == later.count()
    assert models.roc_auc(scored, rows.select("leg_id", "label"), ["leg_id"]) >= 0.58
    assert PipelineModel.load(path) is not None


def test_delivery_times_are_closer_than_the_median_duration(spark, tmp_path):
    root = os.path.join(data_root(), "sf0.01")
    t = Tables(spark, root)
    path = str(tmp_path / "eta")
    rows = models.delivery_duration_rows(t.shipment_legs(), t.shipment_requests(), t.trip_riders(), t.app_users(),
                                         t.tracking_events()).cache()
    split = F.lit(models.DURATION_SPLIT).cast("timestamp_ntz")
    later = rows.where(F.col("created") >= split)
    scored = models.delivery_eta_model_job(spark, root, model_dir=path)
    assert scored.where("expected_delivery_time is not null").count() == later.count() == scored.distinct().count()
    seconds = F.timestamp_diff("SECOND", F.col("created"), F.col("delivered"))
    median = rows.where(F.col("delivered") < split).agg(F.median(seconds)).first()[0]
    off = F.timestamp_diff("SECOND", F.col("expected_delivery_time"), F.col("delivered"))
    errors = later.join(scored, "leg_id").where("delivered is not null").agg(
        F.avg(F.abs(off)), F.avg(F.abs(seconds - median))).first()
    print("mean error against that of the median:", errors[0] / errors[1])
    assert errors[0] < 0.97 * errors[1]
    assert PipelineModel.load(path) is not None


def test_request_volumes_are_closer_than_last_week_repeated(spark, tmp_path):
    root = os.path.join(data_root(), "sf0.01")
    path = str(tmp_path / "volume")
    got = {(r.pickup_city, r.day): r.expected_requests
           for r in models.request_volume_forecast_job(spark, root, model_dir=path).collect()}
    real = {(r.city, r.day): r.n for r in Tables(spark, root).shipment_requests()
            .where("DataStatus is null or DataStatus != 2")
            .groupBy(F.col("PickupCity").alias("city"), F.to_date("CreatedTime").alias("day"))
            .agg(F.count("*").alias("n")).collect()}
    days = [models.FORECAST_START + dt.timedelta(days=k) for k in range(28)]
    cities = {city for city, day in real if day < models.FORECAST_START}
    assert set(got) == {(c, d) for c in cities for d in days} and min(got.values()) >= 0
    ours = sum((got[c, d] - real.get((c, d), 0)) ** 2 for c in cities for d in days)
    week = [dt.timedelta(days=7 + 7 * (k // 7)) for k in range(28)]
    repeated = sum((real.get((c, d - back), 0) - real.get((c, d), 0)) ** 2
                   for c in cities for d, back in zip(days, week))
    print("squared error against that of last week repeated:", ours / repeated)
    assert ours < 0.8 * repeated
    assert PipelineModel.load(path) is not None
