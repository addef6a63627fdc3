"""Predictive models: purchase propensity, delivery-failure risk and delivery times.

All are Spark ML pipelines trained on earlier rows and applied to later
ones, with features built from built-in column expressions. Training and
scoring are distributed; the fitted pipeline is saved under the shared folder
and scoring reloads it from there, as a later scoring run would.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tallyhub.functions.tiers import service_tier
from tallyhub.plans import shipments as sh
from tallyhub.sources import schemas
from tallyhub.sources.sinks import run_dir
from tallyhub.sources.tables import Tables, norm_key


def _categorical(cols: list[str]) -> tuple[list, list[str]]:
    stages, outs = [], []
    for c in cols:
        idx = StringIndexer(inputCol=c, outputCol=f"{c}__idx", handleInvalid="keep",
                            stringOrderType="frequencyDesc")
        enc = OneHotEncoder(inputCol=f"{c}__idx", outputCol=f"{c}__vec", handleInvalid="keep")
        stages += [idx, enc]
        outs.append(f"{c}__vec")
    return stages, outs


def _log1p(c: Column) -> Column:
    return F.log1p(F.greatest(F.coalesce(c.cast("double"), F.lit(0.0)), F.lit(0.0)))


def _probability(df: DataFrame) -> Column:
    return vector_to_array(F.col("probability"))[1].alias("probability")


# ---------------------------------------------------------------------------
# Session purchase propensity
# ---------------------------------------------------------------------------

# Action codes that reveal the outcome (checkout, purchase) and are never features.
_OUTCOME_ACTIONS = ("5", "6")


def session_features(sessions: DataFrame) -> DataFrame:
    """Per-session features that do not reveal whether the session purchased."""
    hits = F.col("hits")

    def hits_with(code: str) -> Column:
        return F.coalesce(F.size(F.filter(
            hits, lambda h: h["eCommerceAction"]["action_type"] == F.lit(code))), F.lit(0))

    def products_at(code: str) -> Column:
        return F.coalesce(F.aggregate(
            hits, F.lit(0),
            lambda acc, h: acc + F.when(h["eCommerceAction"]["action_type"] == F.lit(code),
                                        F.coalesce(F.size(h["product"]), F.lit(0)))
            .otherwise(F.lit(0))), F.lit(0))

    return sessions.select(
        "date", "fullVisitorId", "visitId",
        F.coalesce(F.col("channelGrouping"), F.lit("?")).alias("channel"),
        F.coalesce(F.lower(F.trim("trafficSource.source")), F.lit("?")).alias("source"),
        F.coalesce(F.col("trafficSource.medium"), F.lit("?")).alias("medium"),
        _log1p(F.col("visitNumber")).alias("visit_number"),
        _log1p(F.col("totals.pageviews")).alias("pageviews"),
        F.coalesce(F.col("totals.bounces"), F.lit(0)).cast("double").alias("bounced"),
        _log1p(F.size(F.filter(hits, lambda h: ~F.coalesce(
            h["eCommerceAction"]["action_type"].isin(*_OUTCOME_ACTIONS), F.lit(False)))))
        .alias("hit_count"),
        _log1p(hits_with("1")).alias("clicks"),
        _log1p(hits_with("2")).alias("product_views"),
        _log1p(hits_with("3")).alias("cart_adds"),
        _log1p(hits_with("4")).alias("cart_removes"),
        _log1p(products_at("2")).alias("viewed_products"),
        (F.hour(F.timestamp_seconds("visitStartTime")) / 24.0).alias("hour"),
        (F.col("totals.transactions") >= 1).cast("double").alias("label"),
    )


def _propensity_pipeline() -> Pipeline:
    # Traffic sources are open-ended: hashing needs no pass over the sessions and no vocabulary.
    hashed = FeatureHasher(inputCols=["channel", "source", "medium"], outputCol="hashed",
                           numFeatures=1024)
    numeric = ["visit_number", "pageviews", "bounced", "hit_count", "clicks", "product_views",
               "cart_adds", "cart_removes", "viewed_products", "hour"]
    assemble = VectorAssembler(inputCols=numeric + ["hashed"], outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100,
                               regParam=0.01)
    return Pipeline(stages=[hashed, assemble, model])


def train_purchase_propensity(sessions: DataFrame, before: str = "20170601") -> PipelineModel:
    train = session_features(sessions.where(F.col("date") < F.lit(before)))
    train = train.withColumn("label", F.coalesce("label", F.lit(0.0)))
    return _propensity_pipeline().fit(train)


def score_purchase_propensity(model: PipelineModel, sessions: DataFrame, start: str = "20170601",
                              end: str = "20170731") -> DataFrame:
    feats = session_features(sessions.where(F.col("date").between(start, end)))
    return model.transform(feats).select(
        F.col("date").alias("shard"), F.col("fullVisitorId").alias("full_visitor_id"),
        F.col("visitId").alias("visit_id"), _probability(feats))


def purchase_propensity_model_job(spark: SparkSession, root: str,
                                  model_dir: str | None = None) -> DataFrame:
    """Train on sessions before June 2017, save the model, reload it and score June-July."""
    sessions = Tables(spark, root).web_sessions(schema=schemas.SESSIONS_FOR_FEATURES)
    path = model_dir or run_dir(spark, "purchase_propensity_model")
    train_purchase_propensity(sessions).write().overwrite().save(path)
    return score_purchase_propensity(PipelineModel.load(path), sessions)


# ---------------------------------------------------------------------------
# Delivery failure risk
# ---------------------------------------------------------------------------

def delivery_leg_features(legs: DataFrame, requests: DataFrame, events: DataFrame) -> DataFrame:
    """Delivery legs with request features known at creation and the failure label.

    The label marks legs with a failed delivery attempt in the log. Features
    come from the request only, leaving out attempt counters, redelivery
    flags, statuses and modification times, which are set after the fact.
    """
    failed = (
        events.where(norm_key("Status") == "sendunsuccessful")
        .select(F.col("ShipmentId").alias("__fleg")).distinct()
        .withColumn("__failed", F.lit(1.0))
    )
    req = requests.select(
        F.col("Id").alias("__rid"),
        F.coalesce(service_tier("ServiceType"), F.lit("?")).alias("tier"),
        F.coalesce(F.col("ServiceType"), F.lit("?")).alias("service_type"),
        F.coalesce(F.col("PartnerId").cast("string"), F.lit("?")).alias("partner"),
        F.coalesce(F.col("PickupCity"), F.lit("?")).alias("pickup_city"),
        F.coalesce(F.col("ReceiverCity"), F.lit("?")).alias("receiver_city"),
        F.coalesce(F.col("ReceiverDistrict"), F.lit("?")).alias("receiver_district"),
        _log1p(F.col("COD")).alias("cod"),
        (F.coalesce(F.col("COD"), F.lit(0)) > 0).cast("double").alias("has_cod"),
        _log1p(F.coalesce("ValueManifest", "ValueGoods")).alias("value"),
        _log1p(F.col("Weight")).alias("weight"),
        _log1p(F.col("PackageQuantity")).alias("packages"),
        F.coalesce(F.col("IsReturnable"), F.lit(0)).cast("double").alias("returnable"),
        F.coalesce(F.col("IsShipped"), F.lit(0)).cast("double").alias("shipped"),
        F.col("DeliveryNote").isNotNull().cast("double").alias("has_note"),
        _log1p(F.length("DeliveryNote")).alias("note_length"),
        F.col("CouponCode").isNotNull().cast("double").alias("has_coupon"),
        (F.hour("CreatedTime") / 24.0).alias("hour"),
        (F.dayofweek("CreatedTime") / 7.0).alias("weekday"),
        F.col("ReceiverPrimaryPhone").isNull().cast("double").alias("no_phone"),
        _log1p(F.length("ReceiverRawAddress")).alias("address_length"),
    )
    return (
        legs.where(F.lower("ShipmentType") == "delivery")
        .select(F.col("Id").alias("leg_id"), "ShipmentRequestId",
                F.col("CreatedTime").alias("leg_created"))
        .join(req, F.col("ShipmentRequestId") == F.col("__rid"), "left")
        .join(failed, F.col("leg_id") == F.col("__fleg"), "left")
        .withColumn("label", F.coalesce("__failed", F.lit(0.0)))
        .drop("__rid", "__fleg", "__failed")
    )


def _failure_pipeline() -> Pipeline:
    # Failure rates differ mostly by destination city and by whether and how
    # much cash is collected; more fields only add noise on small histories.
    cats, cat_vecs = _categorical(["receiver_city"])
    numeric = ["cod", "has_cod", "value"]
    assemble = VectorAssembler(inputCols=numeric + cat_vecs, outputCol="features",
                               handleInvalid="keep")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100,
                               regParam=0.01)
    return Pipeline(stages=cats + [assemble, model])


# Legs created before this instant train the model; later legs are scored.
FAILURE_SPLIT = dt.datetime(2023, 1, 1)


def delivery_failure_model_job(spark: SparkSession, root: str,
                               model_dir: str | None = None) -> DataFrame:
    """Train on delivery legs before 2023, save the model, reload it and score later legs."""
    t = Tables(spark, root)
    rows = delivery_leg_features(t.shipment_legs(), t.shipment_requests(), t.tracking_events())
    split = sh.ts(FAILURE_SPLIT)
    path = model_dir or run_dir(spark, "delivery_failure_model")
    _failure_pipeline().fit(rows.where(F.col("leg_created") < split)).write().overwrite().save(path)
    scored = PipelineModel.load(path).transform(rows.where(F.col("leg_created") >= split))
    return scored.select("leg_id", _probability(scored))


# ---------------------------------------------------------------------------
# Delivery time
# ---------------------------------------------------------------------------

# Earlier deliveries of a rider count fully against the general level only beyond so many.
_RIDER_PRIOR = 5.0


def delivery_duration_rows(legs: DataFrame, requests: DataFrame, trip_riders: DataFrame, users: DataFrame,
                           events: DataFrame) -> DataFrame:
    """Delivery legs with what is known when they are created, and how long they took.

    ``delivered`` is the first plain completion in the leg's log, ``log_hours``
    the logarithm of the hours until then. A rider's record sums up the rider's
    deliveries completed on earlier days than the leg's creation. It is kept per
    rider and day, so an account that handles a tenth of all parcels is no
    larger a group than any other.
    """
    done = (events.where((norm_key("Status") == "completed") & F.col("State").isNull())
            .groupBy(F.col("ShipmentId").alias("__leg")).agg(F.min("CreatedTime").alias("delivered")))
    riders = sh.selected_riders(trip_riders, users).select(F.col("trip_id").alias("__trip"), "rider_id")
    cities = requests.select(F.col("Id").alias("__request"), F.coalesce("ReceiverCity", F.lit("?")).alias("city"))
    hours = F.timestamp_diff("SECOND", F.col("CreatedTime"), F.col("delivered")) / 3600.0
    rows = (
        legs.where(norm_key("ShipmentType") == "delivery")
        .select("Id", "CreatedTime", "GroupShipmentId", "ShipmentRequestId",
                F.col("TrackingNumberId").isNotNull().cast("double").alias("by_carrier"))
        .join(done, F.col("Id") == F.col("__leg"), "left")
        .join(riders, F.col("GroupShipmentId") == F.col("__trip"), "left")
        .join(cities, F.col("ShipmentRequestId") == F.col("__request"), "left")
        .select(F.col("Id").alias("leg_id"), F.col("CreatedTime").alias("created"), "delivered", "rider_id",
                "by_carrier", F.coalesce("city", F.lit("?")).alias("city"),
                F.log(F.greatest(hours, F.lit(0.25))).alias("log_hours"))
    )
    daily = (
        rows.where("delivered is not null and rider_id is not null")
        .select("rider_id", F.to_date("delivered").alias("day"), "log_hours")
        .unionByName(rows.where("rider_id is not null").select(
            "rider_id", F.to_date("created").alias("day"), F.lit(None).cast("double").alias("log_hours")))
        .groupBy("rider_id", "day").agg(F.sum("log_hours").alias("total"), F.count("log_hours").alias("n"))
    )
    before = W.partitionBy("rider_id").orderBy("day").rowsBetween(W.unboundedPreceding, -1)
    record = daily.select(F.col("rider_id").alias("__rider"), F.col("day").alias("__day"),
                          F.coalesce(F.sum("total").over(before), F.lit(0.0)).alias("total"),
                          F.coalesce(F.sum("n").over(before), F.lit(0)).alias("n"))
    known = F.coalesce(F.col("n"), F.lit(0)) + _RIDER_PRIOR
    return (
        rows.join(record, (F.col("rider_id") == F.col("__rider")) & (F.to_date("created") == F.col("__day")), "left")
        .withColumn("rider_level", F.coalesce("total", F.lit(0.0)) / known)
        .withColumn("rider_weight", F.coalesce(F.col("n"), F.lit(0)) / known)
        .drop("__rider", "__day", "total", "n", "rider_id")
    )


def _duration_pipeline() -> Pipeline:
    cats, cat_vecs = _categorical(["city"])
    assemble = VectorAssembler(inputCols=["by_carrier", "rider_level", "rider_weight", *cat_vecs],
                               outputCol="features")
    model = LinearRegression(featuresCol="features", labelCol="log_hours", predictionCol="expected", regParam=0.01)
    return Pipeline(stages=cats + [assemble, model])


# Deliveries completed before this instant train the model; legs created later are scored.
DURATION_SPLIT = dt.datetime(2023, 1, 1)


def delivery_eta_model_job(spark: SparkSession, root: str, model_dir: str | None = None) -> DataFrame:
    """Train on deliveries before 2023, save the model, reload it and predict later legs' delivery times."""
    t = Tables(spark, root)
    rows = delivery_duration_rows(t.shipment_legs(), t.shipment_requests(), t.trip_riders(), t.app_users(),
                                  t.tracking_events())
    split = sh.ts(DURATION_SPLIT)
    path = model_dir or run_dir(spark, "delivery_eta_model")
    _duration_pipeline().fit(rows.where(F.col("delivered") < split)).write().overwrite().save(path)
    scored = PipelineModel.load(path).transform(rows.where(F.col("created") >= split))
    seconds = F.round(F.exp("expected") * 3600).cast("long")
    return scored.select("leg_id", F.timestamp_add("SECOND", seconds, F.col("created")).alias("expected_delivery_time"))


# ---------------------------------------------------------------------------
# Requests per city and day
# ---------------------------------------------------------------------------

# First day of the forecast. Only requests created before it are learned from.
FORECAST_START = dt.date(2023, 5, 29)
FORECAST_DAYS = 28
# The model learns from the forecasts it could have made on so many earlier Mondays.
_PAST_FORECASTS = 26
# Days that make up a city's longer, recent and weekday levels.
_LEVEL_DAYS, _RECENT_DAYS, _WEEKDAY_DAYS = 182, 28, 91


def request_volume_rows(requests: DataFrame, starts: list[dt.date], days: int = FORECAST_DAYS) -> DataFrame:
    """For each start and city seen before it, the ``days`` that follow with the city's levels until then.

    Levels are requests per day over the last half year, over four weeks and on
    the same weekday. ``requests`` counts those that came on the day, if any.
    A NULL city is a city of its own.
    """
    counts = requests.where(sh.live()).groupBy(
        F.col("PickupCity").alias("city"), F.to_date("CreatedTime").alias("on")).agg(F.count("*").alias("n"))
    first = F.explode(F.array(*[F.lit(s) for s in starts])).alias("start")
    age = F.date_diff("start", "on")

    def level(span: int, of: Column = F.lit(True)) -> Column:
        return F.sum(F.when((age <= span) & of, F.col("n")).otherwise(0))

    levels = (
        counts.select("city", "on", "n", first).where(age > 0).groupBy("city", "start").agg(
            # A city younger than the span is measured over its own days.
            (level(_LEVEL_DAYS) / F.least(F.max(age), F.lit(_LEVEL_DAYS))).alias("level"),
            (level(_RECENT_DAYS) / _RECENT_DAYS).alias("recent"),
            F.array(*[level(_WEEKDAY_DAYS, F.weekday("on") == w) / (_WEEKDAY_DAYS // 7) for w in range(7)])
            .alias("weekdays"))
    )
    ahead = levels.select("*", F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("ahead")).withColumn(
        "day", F.date_add("start", F.col("ahead")))
    real = counts.select(F.col("city").alias("__city"), F.col("on").alias("__day"), "n")
    return ahead.join(real, F.col("city").eqNullSafe(F.col("__city")) & (F.col("day") == F.col("__day")), "left").select(
        "start", "city", "day", "level", "recent", F.get("weekdays", F.weekday("day")).alias("same_weekday"),
        F.coalesce("n", F.lit(0)).cast("double").alias("requests"))


def _volume_pipeline() -> Pipeline:
    assemble = VectorAssembler(inputCols=["level", "recent", "same_weekday"], outputCol="features")
    # Without an intercept, a city that sends nothing is expected to go on so.
    model = LinearRegression(featuresCol="features", labelCol="requests", predictionCol="expected",
                             fitIntercept=False, regParam=0.01)
    return Pipeline(stages=[assemble, model])


def request_volume_forecast_job(spark: SparkSession, root: str, model_dir: str | None = None) -> DataFrame:
    """Learn from the forecasts of past weeks, save the model, reload it and forecast the next four weeks."""
    known = Tables(spark, root).shipment_requests().where(F.to_date("CreatedTime") < F.lit(FORECAST_START))
    past = [FORECAST_START - dt.timedelta(days=FORECAST_DAYS + 7 * k) for k in range(_PAST_FORECASTS)]
    path = model_dir or run_dir(spark, "request_volume_forecast")
    # One day of a city without requests, so that a table without a past can be learned from too.
    idle = spark.range(1).select(*[F.lit(0.0).alias(c) for c in ("level", "recent", "same_weekday", "requests")])
    rows = request_volume_rows(known, past).select(*idle.columns).unionByName(idle)
    _volume_pipeline().fit(rows).write().overwrite().save(path)
    scored = PipelineModel.load(path).transform(request_volume_rows(known, [FORECAST_START]))
    return scored.select(F.col("city").alias("pickup_city"), "day",
                         F.greatest("expected", F.lit(0.0)).alias("expected_requests"))


def roc_auc(scored: DataFrame, labels: DataFrame, key: list[str]) -> float:
    """Area under the ROC curve of ``probability`` against ``label``, joined on ``key``."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    j = scored.join(labels, key).select(F.col("probability").alias("rawPrediction"),
                                        F.col("label").cast("double").alias("label"))
    return BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(j)
