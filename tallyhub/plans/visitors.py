"""What visitors do over time: attribution, ordered funnels, trends, retention and purchase scores.

All reports cover every session. Where repeated rows must count once, rows are
equal if all their columns are, hits included.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tallyhub.functions.dates import period_before, period_label, shard_date, shard_month
from tallyhub.plans.web import ADD_TO_CART, PURCHASE, VIEW
from tallyhub.sources import schemas
from tallyhub.sources.tables import Tables

ATTRIBUTION_SECONDS = 30 * 24 * 3600
SCORES = 5


def _once(sessions: DataFrame, *columns: Column) -> DataFrame:
    """``columns`` of the distinct rows of ``sessions``, told apart by a hash of the whole row."""
    return sessions.select(*columns, F.xxhash64(*sessions.columns).alias("__row")).distinct().drop("__row")


def purchase_attribution(sessions: DataFrame, seconds: int = ATTRIBUTION_SECONDS) -> DataFrame:
    """Revenue credited to the sources of the visits that led to each purchase.

    A purchase's touches are its visitor's sessions of the ``seconds`` up to it.
    Time is cut into spans of that length, so touches lie in the purchase's span
    or the one before. Each session therefore appears in its own span and, moved
    on by one span length, in the next. On that shared axis a purchase's touches
    are the own sessions up to it and the moved ones from it on, and a session's
    purchases are found the same way round: running sums suffice, no pairs are
    joined, and a visitor with very many sessions is spread over many tasks.
    """
    rows = _once(
        sessions, "fullVisitorId", "visitId", F.col("visitStartTime").alias("start"),
        F.col("trafficSource.source").alias("source"),
        F.when(F.col("totals.transactions") >= 1,
               F.coalesce("totals.totalTransactionRevenue", F.lit(0))).alias("revenue"))
    placed = rows.withColumn("moved", F.explode(F.array(F.lit(0), F.lit(1)))).select(
        "*", (F.floor(F.col("start") / seconds) + F.col("moved")).alias("span"),
        (F.col("start") + F.col("moved") * seconds).alias("at"))
    own = F.col("moved") == 0
    span = W.partitionBy("fullVisitorId", "span")
    up_to = span.orderBy("at").rangeBetween(W.unboundedPreceding, W.currentRow)
    from_on = span.orderBy(F.desc("at")).rangeBetween(W.unboundedPreceding, W.currentRow)
    touch = F.struct("start", "visitId", "source")
    bought = own & F.col("revenue").isNotNull()
    touched = placed.select(
        "*", F.when(bought, F.count(F.when(own, 1)).over(up_to) + F.count(F.when(~own, 1)).over(from_on)).alias("n"),
        F.coalesce(F.min(F.when(~own, touch)).over(from_on), F.min(F.when(own, touch)).over(up_to)).alias("first"),
    ).withColumn("part", F.col("revenue") / F.col("n"))
    shared = touched.select(
        "source", "revenue", "n", "first",
        F.when(own, F.sum("part").over(from_on)).otherwise(F.sum("part").over(up_to)).alias("share"))
    none = F.lit(0).cast("long")
    credits = F.array(
        F.struct("source", none.alias("first"), F.when(F.col("n") > 0, F.col("revenue")).otherwise(none).alias("last"),
                 "share"),
        F.struct(F.col("first.source").alias("source"), F.when(F.col("n") > 0, F.col("revenue")).alias("first"),
                 none.alias("last"), F.lit(0.0).alias("share")))
    return (shared.where("share is not null").select(F.inline(credits)).where("first is not null")
            .groupBy("source").agg(F.sum("first").alias("first_touch_revenue"),
                                   F.sum("last").alias("last_touch_revenue"), F.sum("share").alias("shared_revenue")))


def _next_hit(action: str, after: Column) -> Column:
    """The smallest number above ``after`` of a hit with the action; NULL if there is none."""
    found = F.filter("hits", lambda h: (h["eCommerceAction"]["action_type"] == action) & (h["hitNumber"] > after))
    return F.array_min(F.transform(found, lambda h: h["hitNumber"]))


def ordered_purchase_funnel(sessions: DataFrame,
                            steps: tuple[str, ...] = (VIEW, ADD_TO_CART, PURCHASE)) -> DataFrame:
    """Visitors per month who take the steps in order within one session.

    A session reaches a step at its first hit with the step's action after the
    hit that reached the step before; other hits may lie between.
    """
    reached, last = F.lit(0), F.lit(-1 << 62)
    for step in steps:
        last = _next_hit(step, last)
        reached = reached + last.isNotNull().cast("int")
    per_visitor = (sessions.select(shard_month("date").alias("month"), "fullVisitorId", reached.alias("reached"))
                   .groupBy("month", "fullVisitorId").agg(F.max("reached").alias("reached")))
    counts = per_visitor.groupBy("month").agg(
        *(F.count_if(F.col("reached") >= k).alias(f"v{k}") for k in range(1, len(steps) + 1)))

    def rate(part: Column, whole: Column) -> Column:
        return F.round(F.try_divide(part.cast("double"), whole) * 100.0, 2)

    return counts.select("month", F.inline(F.array(*(
        F.struct(F.lit(k).alias("step"), F.lit(code).alias("action_type"), F.col(f"v{k}").alias("visitors"),
                 rate(F.col(f"v{k}"), F.col("v1")).alias("rate_of_first"),
                 (rate(F.col(f"v{k}"), F.col(f"v{k - 1}")) if k > 1 else F.lit(None).cast("double"))
                 .alias("rate_of_previous"))
        for k, code in enumerate(steps, 1)))))


def revenue_trend_by_source(sessions: DataFrame,
                            grains: tuple[str, ...] = ("WEEK", "MONTH", "QUARTER")) -> DataFrame:
    """Revenue per source and period, with the change from the adjacent period before.

    A source without sessions in the period before has no previous revenue; an
    earlier period is never taken instead. Weeks are cut at New Year.
    """
    day = shard_date("date")
    periods = F.array(*(F.struct(F.lit(g).alias("time_type"), period_label(g, day).alias("time"),
                                 period_before(g, day).alias("before")) for g in grains))
    daily = sessions.groupBy("date", F.col("trafficSource.source").alias("source")).agg(
        F.sum("totals.totalTransactionRevenue").alias("revenue"))
    totals = daily.select(F.inline(periods), "source", "revenue").groupBy(
        "time_type", "time", "before", "source").agg(F.sum("revenue").alias("revenue"))
    order = W.partitionBy("time_type", "source").orderBy("time")
    previous = F.when(F.lag("time").over(order) == F.col("before"), F.lag("revenue").over(order))
    change = F.try_divide((F.col("revenue") - F.col("previous_revenue")).cast("double"), F.col("previous_revenue"))
    return (totals.withColumn("previous_revenue", previous).withColumn("change_pct", change * 100)
            .select("time_type", "time", "source", "revenue", "previous_revenue", "change_pct"))


def visitor_retention_cohorts(sessions: DataFrame) -> DataFrame:
    """Share of the visitors first seen in a month who come back in each later month."""
    months = (F.substring("date", 1, 4).cast("int") * 12 + F.substring("date", 5, 2).cast("int")).alias("month")
    seen = sessions.groupBy("fullVisitorId").agg(F.collect_set(months).alias("months"))
    first = F.array_min("months")
    counts = (seen.select(first.alias("first"), F.explode("months").alias("month"))
              .groupBy("first", (F.col("month") - F.col("first")).alias("months_since"))
              .agg(F.count("*").alias("visitors")))
    size = F.max(F.when(F.col("months_since") == 0, F.col("visitors"))).over(W.partitionBy("first"))
    label = F.expr("concat(lpad((first - 1) div 12, 4, '0'), lpad((first - 1) % 12 + 1, 2, '0'))")
    return counts.withColumn("cohort_size", size).select(
        label.alias("cohort"), "months_since", "cohort_size", "visitors",
        (F.col("visitors") / F.col("cohort_size")).alias("retention"))


def _score_floors(rows: DataFrame, measures: list[str]) -> dict[str, list[tuple[int, int]]]:
    """For each measure, the scores above 1 in order, each with its smallest value.

    Distinct values are counted first. Counts run over coarse classes of values
    (the first digits), then within each class, so no task sees all values.
    """
    values = rows.select(F.inline(F.array(*(
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("long").alias("value")) for m in measures))))
    digits = F.length(F.abs("value").cast("string"))
    scale = F.pow(F.lit(10.0), F.greatest(digits - 4, F.lit(0))).cast("long")
    counts = values.groupBy("measure", "value").agg(F.count("*").alias("n")).withColumn(
        "class", F.floor(F.col("value") / scale) * scale)
    classes = counts.groupBy("measure", "class").agg(F.sum("n").alias("n"))
    whole = W.partitionBy("measure")
    below = F.sum("n").over(whole.orderBy("class").rowsBetween(W.unboundedPreceding, -1))
    bases = classes.select("measure", "class", F.coalesce(below, F.lit(0)).alias("base"),
                           F.sum("n").over(whole).alias("total"))
    inside = F.sum("n").over(W.partitionBy("measure", "class").orderBy("value")
                             .rowsBetween(W.unboundedPreceding, -1))
    worse = F.col("base") + F.coalesce(inside, F.lit(0))
    scored = counts.join(bases, ["measure", "class"]).select(
        "measure", "value", (1 + F.floor(SCORES * worse / F.col("total"))).alias("score"))
    floors = scored.groupBy("measure", "score").agg(F.min("value").alias("value")).where("score > 1").collect()
    return {m: [(r["score"], r["value"]) for r in sorted(floors) if r["measure"] == m] for m in measures}


def purchaser_rfm_scores(sessions: DataFrame, as_of: str = "2017-08-01") -> DataFrame:
    """Scores of 1 (worst) to 5 for how recently, how often and for how much each visitor bought.

    A score is 1 plus the whole part of five times the share of purchasers who
    did strictly worse, so equal values get equal scores.
    """
    bought = _once(
        sessions.where(F.col("totals.transactions") >= 1), F.col("fullVisitorId").alias("full_visitor_id"), "date",
        F.col("totals.transactions").alias("orders"),
        F.coalesce("totals.totalTransactionRevenue", F.lit(0)).alias("revenue"))
    rows = bought.groupBy("full_visitor_id").agg(
        F.date_diff(F.lit(as_of).cast("date"), shard_date(F.max("date"))).alias("recency_days"),
        F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue")
    ).withColumn("recent", -F.col("recency_days"))
    floors = _score_floors(rows, ["recent", "orders", "revenue"])
    names = {"recent": "recency_score", "orders": "frequency_score", "revenue": "monetary_score"}
    scores = {name: _score(F.col(m), floors[m]).alias(name) for m, name in names.items()}
    return rows.select("full_visitor_id", "recency_days", "orders", "revenue", *scores.values())


def _score(value: Column, floors: list[tuple[int, int]]) -> Column:
    return reduce(lambda best, f: F.when(value >= f[1], f[0]).otherwise(best), floors, F.lit(1))


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------

def _sessions(spark: SparkSession, root: str, schema=None) -> DataFrame:
    return Tables(spark, root).web_sessions(with_hits=False, schema=schema)


def purchase_attribution_job(spark: SparkSession, root: str) -> DataFrame:
    return purchase_attribution(Tables(spark, root).web_sessions())


def ordered_purchase_funnel_job(spark: SparkSession, root: str) -> DataFrame:
    return ordered_purchase_funnel(_sessions(spark, root, schemas.SESSIONS_FOR_STEPS))


def revenue_trend_by_source_job(spark: SparkSession, root: str) -> DataFrame:
    return revenue_trend_by_source(_sessions(spark, root))


def visitor_retention_cohorts_job(spark: SparkSession, root: str) -> DataFrame:
    return visitor_retention_cohorts(_sessions(spark, root))


def purchaser_rfm_scores_job(spark: SparkSession, root: str) -> DataFrame:
    return purchaser_rfm_scores(Tables(spark, root).web_sessions())
