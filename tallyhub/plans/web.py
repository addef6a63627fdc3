"""Traffic, bounce, revenue, funnel and co-purchase reports over web sessions.

Sessions are one row per visit, filed under a daily ``yyyyMMdd`` shard, with
nested ``totals``, ``trafficSource`` and a two-level ``hits -> product`` array.
Every report filters on the raw shard string first, so on a table partitioned
by shard only the shards in range are read, and on flat files the range is
pushed into the Parquet scan.

Conventions shared by all reports: sums skip NULLs and are NULL when every
input is NULL; traffic sources are grouped exactly as stored (case and
trailing spaces matter, NULL is a group); repeated session rows count every
time they appear; revenue stays in stored units (millionths).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tallyhub.functions.dates import period_label, shard_date, shard_month
from tallyhub.sources import schemas
from tallyhub.sources.tables import Tables, shard_range

VIEW, ADD_TO_CART, PURCHASE = "2", "3", "6"


def _ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double; NULL when either is NULL or ``den`` is 0."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def _purchasing(c: str = "totals.transactions") -> Column:
    return F.col(c) >= 1


# ---------------------------------------------------------------------------
# Session-level reports
# ---------------------------------------------------------------------------

def monthly_traffic(sessions: DataFrame, start: str = "20170101",
                    end: str = "20170331") -> DataFrame:
    """Visits, pageviews, transactions and revenue per ``yyyyMM`` month."""
    return (
        shard_range(sessions, start, end)
        .groupBy(shard_month("date").alias("month"))
        .agg(
            F.sum("totals.visits").alias("visits"),
            F.sum("totals.pageviews").alias("pageviews"),
            F.sum("totals.transactions").alias("transactions"),
            F.sum("totals.totalTransactionRevenue").alias("revenue"),
        )
        .orderBy("month")
    )


def bounce_rate_by_source(sessions: DataFrame, start: str = "20170701",
                          end: str = "20170731") -> DataFrame:
    """Visits, bounces and bounce rate (percent, unrounded) per traffic source."""
    agg = (
        shard_range(sessions, start, end)
        .groupBy(F.col("trafficSource.source").alias("source"))
        .agg(
            F.sum("totals.visits").alias("total_visits"),
            F.sum("totals.bounces").alias("total_no_of_bounces"),
        )
    )
    return agg.withColumn(
        "bounce_rate", _ratio(F.col("total_no_of_bounces"), F.col("total_visits")) * 100.0
    ).orderBy(F.desc("total_visits"))


def revenue_by_source_week_month(sessions: DataFrame, start: str = "20170601",
                                 end: str = "20170630",
                                 grains: tuple[str, ...] = ("WEEK", "MONTH")) -> DataFrame:
    """Revenue per source by each of ``grains``, stacked; weeks start on Monday.

    One scan and one aggregation: each session is emitted once per time grain
    (a generator with one element each), then grouped by (grain, period, source).
    """
    day = shard_date("date")
    periods = F.array(*(F.struct(F.lit(g).alias("time_type"), period_label(g, day).alias("time"))
                        for g in grains))
    return (
        shard_range(sessions, start, end)
        .select(
            F.inline(periods),
            F.col("trafficSource.source").alias("source"),
            F.col("totals.totalTransactionRevenue").alias("rev"),
        )
        .groupBy("time_type", "time", "source")
        .agg(F.sum("rev").alias("revenue"))
        .orderBy(F.desc("revenue"))
    )


def pageviews_by_purchaser_type(sessions: DataFrame, start: str = "20170601",
                                end: str = "20170731") -> DataFrame:
    """Pageviews per distinct visitor, purchasing vs non-purchasing sessions.

    Purchasing sessions have ``transactions >= 1``, non-purchasing ones NULL
    transactions; a 0 is in neither. Sessions are first reduced to one row per
    (month, visitor) with per-side sums and counts (combined map-side), so the
    distinct-visitor counts need no separate distinct aggregation.
    """
    tx = F.col("totals.transactions")
    pv = F.col("totals.pageviews")
    buy = tx >= 1
    non = tx.isNull()
    per_visitor = (
        shard_range(sessions, start, end)
        .groupBy(shard_month("date").alias("month"), "fullVisitorId")
        .agg(
            F.sum(F.when(buy, pv)).alias("pv_buy"),
            F.count(F.when(buy, F.lit(1))).alias("n_buy"),
            F.sum(F.when(non, pv)).alias("pv_non"),
            F.count(F.when(non, F.lit(1))).alias("n_non"),
        )
    )
    per_month = per_visitor.groupBy("month").agg(
        F.sum("pv_buy").alias("pv_buy"),
        F.count(F.when(F.col("n_buy") > 0, F.lit(1))).alias("visitors_buy"),
        F.sum("pv_non").alias("pv_non"),
        F.count(F.when(F.col("n_non") > 0, F.lit(1))).alias("visitors_non"),
    )
    return (
        per_month.where((F.col("visitors_buy") > 0) & (F.col("visitors_non") > 0))
        .select(
            "month",
            _ratio(F.col("pv_buy"), F.col("visitors_buy")).alias("avg_pageviews_purchase"),
            _ratio(F.col("pv_non"), F.col("visitors_non")).alias("avg_pageviews_nonpurchase"),
        )
        .orderBy("month")
    )


def transactions_per_purchaser(sessions: DataFrame, start: str = "20170701",
                               end: str = "20170731") -> DataFrame:
    """Transactions per distinct purchasing visitor, per month."""
    return (
        shard_range(sessions, start, end)
        .where(_purchasing())
        .groupBy(shard_month("date").alias("month"))
        .agg(_ratio(F.sum("totals.transactions"),
                    F.countDistinct("fullVisitorId")).alias("ratio"))
        .orderBy("month")
    )


def revenue_per_purchasing_session(sessions: DataFrame, start: str = "20170701",
                                   end: str = "20170731") -> DataFrame:
    """Revenue divided by the number of purchasing sessions with a visit count.

    The divisor counts rows whose ``totals.visits`` is not NULL; it is not a
    sum of visits.
    """
    return (
        shard_range(sessions, start, end)
        .where(_purchasing())
        .groupBy(shard_month("date").alias("month"))
        .agg(_ratio(F.sum("totals.totalTransactionRevenue"),
                    F.count("totals.visits")).alias("avg_revenue_by_user_per_visit"))
        .orderBy("month")
    )


def daily_traffic_by_source(sessions: DataFrame) -> DataFrame:
    """Sessions, distinct visitors, visits, bounces and revenue per shard and source."""
    return sessions.groupBy(
        F.col("date").alias("shard"), F.col("trafficSource.source").alias("source")
    ).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.countDistinct("fullVisitorId").alias("visitors"),
        F.sum("totals.visits").alias("visits"),
        F.sum("totals.bounces").alias("bounces"),
        F.sum("totals.totalTransactionRevenue").alias("revenue"),
    )


def repeat_purchaser_rate(sessions: DataFrame) -> DataFrame:
    """Purchasing visitors per month and the share who purchased in an earlier month.

    Sessions shrink to distinct (visitor, month) pairs first, so even a visitor
    with a huge number of sessions contributes at most one row per month to
    the per-visitor window.
    """
    pairs = (
        sessions.where(_purchasing())
        .select("fullVisitorId", shard_month("date").alias("month"))
        .distinct()
    )
    first = F.min("month").over(W.partitionBy("fullVisitorId"))
    return (
        pairs.withColumn("first_month", first)
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("purchasers"),
            F.count(F.when(F.col("month") > F.col("first_month"), F.lit(1)))
            .alias("repeat_purchasers"),
        )
        .withColumn("repeat_rate", _ratio(F.col("repeat_purchasers"), F.col("purchasers")))
        .orderBy("month")
    )


def approx_daily_unique_visitors(sessions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct visitors per shard, exact session count."""
    return sessions.groupBy(F.col("date").alias("shard")).agg(
        F.approx_count_distinct("fullVisitorId", rsd).cast("double").alias("approx_visitors"),
        F.count(F.lit(1)).alias("sessions"),
    )


def approx_pageview_quantiles(sessions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 of pageviews per session, per month.

    ``percentile_approx`` keeps a bounded quantile sketch per group, so the
    rank error is at most ``n / accuracy`` whatever the month's size.
    """
    q = F.percentile_approx("pv", [0.5, 0.9, 0.99], accuracy)
    return (
        sessions.where(F.col("totals.pageviews").isNotNull())
        .select(shard_month("date").alias("month"), F.col("totals.pageviews").alias("pv"))
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("month", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                F.col("q")[2].alias("p99"))
    )


def session_shard_table(sessions: DataFrame) -> DataFrame:
    """Typed session-level projection of raw sessions, one row per input row."""
    h = F.col("hits")

    def products_in_hit(x: Column) -> Column:
        return F.when(x["product"].isNull(), F.lit(0)).otherwise(F.size(x["product"]))
    return sessions.select(
        F.col("date").alias("shard"),
        shard_date("date").alias("session_date"),
        F.col("fullVisitorId").alias("full_visitor_id"),
        F.col("visitId").alias("visit_id"),
        F.col("visitStartTime").alias("visit_start_time"),
        F.col("trafficSource.source").alias("source"),
        F.col("totals.visits").alias("visits"),
        F.col("totals.pageviews").alias("pageviews"),
        F.col("totals.bounces").alias("bounces"),
        F.col("totals.transactions").alias("transactions"),
        F.col("totals.totalTransactionRevenue").alias("revenue"),
        F.when(h.isNull(), F.lit(0)).otherwise(F.size(h)).cast("int").alias("hit_count"),
        F.coalesce(
            F.aggregate(h, F.lit(0), lambda acc, x: acc + products_in_hit(x)), F.lit(0)
        ).cast("int").alias("product_count"),
    )


# ---------------------------------------------------------------------------
# Product-level reports
# ---------------------------------------------------------------------------

def product_lines(sessions: DataFrame) -> DataFrame:
    """One row per product entry of each hit; empty hit or product lists give none.

    Keeps whichever of the session fields (``date``, ``fullVisitorId``,
    ``visitId``, ``trafficSource``) and hit fields (``hitNumber``, action type)
    the input carries, so a narrowed read schema flows through unchanged.
    """
    keep = [c for c in ("date", "fullVisitorId", "visitId", "trafficSource")
            if c in sessions.columns]
    hit_type = sessions.schema["hits"].dataType.elementType
    hit_fields = [f.name for f in hit_type.fields]
    per_hit = []
    if "hitNumber" in hit_fields:
        per_hit.append(F.col("hit.hitNumber").alias("hitNumber"))
    if "eCommerceAction" in hit_fields:
        per_hit.append(F.col("hit.eCommerceAction.action_type").alias("action_type"))
    return (
        sessions.select(*keep, F.explode("hits").alias("hit"))
        .select(*keep, *per_hit, F.explode("hit.product").alias("p"))
    )


def session_product_lines(sessions: DataFrame) -> DataFrame:
    return product_lines(sessions).select(
        F.col("date").alias("shard"),
        F.col("fullVisitorId").alias("full_visitor_id"),
        F.col("visitId").alias("visit_id"),
        F.col("hitNumber").alias("hit_number"),
        "action_type",
        F.col("p.productSKU").alias("product_sku"),
        F.col("p.v2ProductName").alias("product_name"),
        F.col("p.productQuantity").alias("quantity"),
        F.col("p.productRevenue").alias("revenue"),
    )


def _purchase_lines(sessions: DataFrame, require_name: bool = False) -> DataFrame:
    lines = product_lines(sessions).where(F.col("p.productRevenue").isNotNull())
    if require_name:
        lines = lines.where(F.col("p.v2ProductName").isNotNull())
    return lines


def _visitor_product_quantities(sessions: DataFrame) -> DataFrame:
    """Purchase lines reduced to one row per (visitor, product name).

    The reduction is combined map-side before any shuffle, so a visitor with
    thousands of purchase lines ships one row per product.
    """
    return (
        _purchase_lines(sessions, require_name=True)
        .groupBy("fullVisitorId", F.col("p.v2ProductName").alias("name"))
        .agg(F.sum("p.productQuantity").alias("qty"))
    )


def also_bought(sessions: DataFrame, anchor: str = "Harbor Men's Vintage Henley",
                start: str = "20170701", end: str = "20170731") -> DataFrame:
    """Quantities of other products bought by visitors who bought ``anchor``."""
    vp = _visitor_product_quantities(shard_range(sessions, start, end))
    buyers = vp.where(F.col("name") == F.lit(anchor)).select("fullVisitorId")
    return (
        vp.join(buyers, "fullVisitorId", "left_semi")
        .where(F.col("name") != F.lit(anchor))
        .groupBy(F.col("name").alias("other_purchased_products"))
        .agg(F.sum("qty").alias("quantity"))
        .orderBy(F.desc("quantity"))
    )


def co_purchase_pairs(sessions: DataFrame, start: str = "20170701", end: str = "20170731",
                      hot_visitor_products: int = 64) -> DataFrame:
    """For every ordered pair of products, common buyers and the quantity of the second.

    A visitor with ``n`` distinct products yields ``n * n`` pairs, so one heavy
    visitor would otherwise land in a single join task. Each visitor gets
    ``ceil(n / hot_visitor_products)`` salt buckets:
    first-product rows are spread over the buckets by product hash and
    second-product rows are copied to every bucket, so a task handles about
    ``hot_visitor_products * n`` pairs however heavy the visitor is. Ordinary
    visitors have one bucket and join unsalted.
    """
    vp = _visitor_product_quantities(shard_range(sessions, start, end))
    n = F.count(F.lit(1)).over(W.partitionBy("fullVisitorId"))
    buckets = F.ceil(n / F.lit(float(hot_visitor_products))).cast("int")
    sized = vp.withColumn("buckets", buckets)
    left = sized.select(
        "fullVisitorId", F.col("name").alias("product_name"),
        F.pmod(F.xxhash64("name"), F.col("buckets")).cast("int").alias("salt"),
    )
    right = sized.select(
        "fullVisitorId", F.col("name").alias("other_product_name"), "qty",
        F.explode(F.sequence(F.lit(0), F.col("buckets") - 1)).alias("salt"),
    )
    return (
        left.join(right, ["fullVisitorId", "salt"])
        .where(F.col("product_name") != F.col("other_product_name"))
        .groupBy("product_name", "other_product_name")
        .agg(F.count(F.lit(1)).alias("buyers"), F.sum("qty").alias("quantity"))
    )


def top_products_by_month(sessions: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` product names with most purchase revenue per month."""
    per_product = (
        _purchase_lines(sessions, require_name=True)
        .groupBy(shard_month("date").alias("month"), F.col("p.v2ProductName").alias("product_name"))
        .agg(F.sum("p.productRevenue").alias("revenue"),
             F.sum("p.productQuantity").alias("quantity"))
    )
    w = W.partitionBy("month").orderBy(F.desc("revenue"), F.asc("product_name"))
    return (
        per_product.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("month", F.col("rank").cast("int").alias("rank"), "product_name",
                "revenue", "quantity")
    )


def _step_counts_per_session(sessions: DataFrame) -> DataFrame:
    """Per session, counts of product entries at the three funnel steps.

    Computed with array functions on each session row, so the hit and product
    arrays are never exploded into rows. ``*_sku`` count entries with a SKU,
    ``*_any`` count every entry (to tell whether a step occurred at all).
    """
    def entries(code: str, sku_only: bool) -> Column:
        def per_hit(acc, h):
            hit_match = h["eCommerceAction"]["action_type"] == F.lit(code)
            prods = h["product"]
            if sku_only:
                n = F.size(F.filter(prods, lambda p: p["productSKU"].isNotNull()))
            else:
                n = F.size(prods)
            n = F.when(prods.isNull(), F.lit(0)).otherwise(n)
            return acc + F.when(hit_match, n).otherwise(F.lit(0))
        return F.coalesce(F.aggregate(F.col("hits"), F.lit(0).cast("bigint"), per_hit),
                          F.lit(0).cast("bigint"))

    return sessions.select(
        "date", "trafficSource",
        entries(VIEW, True).alias("view_sku"), entries(VIEW, False).alias("view_any"),
        entries(ADD_TO_CART, True).alias("cart_sku"), entries(ADD_TO_CART, False).alias("cart_any"),
        entries(PURCHASE, True).alias("buy_sku"), entries(PURCHASE, False).alias("buy_any"),
    )


def _funnel_columns(df: DataFrame) -> DataFrame:
    def rate(c: str) -> Column:
        return F.round(_ratio(F.col(c), F.col("num_product_view")) * 100.0, 2)
    return df.withColumn("add_to_cart_rate", rate("num_addtocart")) \
             .withColumn("purchase_rate", rate("num_purchase"))


def product_funnel(sessions: DataFrame, start: str = "20170101",
                   end: str = "20170331") -> DataFrame:
    """Monthly product views, add-to-carts and purchases with percent rates.

    A month is reported only when each of the three steps has at least one
    product entry (SKU or not).
    """
    per_month = (
        _step_counts_per_session(shard_range(sessions, start, end))
        .groupBy(shard_month("date").alias("month"))
        .agg(*[F.sum(c).alias(c) for c in
               ("view_sku", "view_any", "cart_sku", "cart_any", "buy_sku", "buy_any")])
        .where((F.col("view_any") > 0) & (F.col("cart_any") > 0) & (F.col("buy_any") > 0))
        .select("month",
                F.col("view_sku").alias("num_product_view"),
                F.col("cart_sku").alias("num_addtocart"),
                F.col("buy_sku").alias("num_purchase"))
    )
    return _funnel_columns(per_month).orderBy("month")


def funnel_by_source(sessions: DataFrame, start: str = "20170101",
                     end: str = "20170331") -> DataFrame:
    """The product funnel per month and traffic source (sources as stored)."""
    per_group = (
        _step_counts_per_session(shard_range(sessions, start, end))
        .groupBy(shard_month("date").alias("month"),
                 F.col("trafficSource.source").alias("source"))
        .agg(*[F.sum(c).alias(c) for c in
               ("view_sku", "view_any", "cart_sku", "cart_any", "buy_sku", "buy_any")])
        .where((F.col("view_any") + F.col("cart_any") + F.col("buy_any")) > 0)
        .select("month", "source",
                F.col("view_sku").alias("num_product_view"),
                F.col("cart_sku").alias("num_addtocart"),
                F.col("buy_sku").alias("num_purchase"))
    )
    return _funnel_columns(per_group)


def cart_abandonment_by_month(sessions: DataFrame) -> DataFrame:
    """Share of carting sessions (a hit with action 3) without a purchase hit (6)."""
    def has(code: str) -> Column:
        return F.exists(F.col("hits"),
                        lambda h: h["eCommerceAction"]["action_type"] == F.lit(code))
    carted = F.coalesce(has(ADD_TO_CART), F.lit(False))
    bought = F.coalesce(has(PURCHASE), F.lit(False))
    return (
        sessions.select(shard_month("date").alias("month"), carted.alias("carted"),
                        bought.alias("bought"))
        .where(F.col("carted"))
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("carting_sessions"),
             F.count(F.when(~F.col("bought"), F.lit(1))).alias("abandoned_sessions"))
        .withColumn("abandonment_rate",
                    _ratio(F.col("abandoned_sessions"), F.col("carting_sessions")))
        .orderBy("month")
    )


# ---------------------------------------------------------------------------
# Jobs: (spark, root) -> DataFrame with the default parameters
# ---------------------------------------------------------------------------

def _sessions(spark: SparkSession, root: str, with_hits: bool = False,
              schema=None) -> DataFrame:
    return Tables(spark, root).web_sessions(with_hits=with_hits, schema=schema)


def monthly_traffic_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_traffic(_sessions(spark, root))


def bounce_rate_by_source_job(spark: SparkSession, root: str) -> DataFrame:
    return bounce_rate_by_source(_sessions(spark, root))


def revenue_by_source_week_month_job(spark: SparkSession, root: str) -> DataFrame:
    return revenue_by_source_week_month(_sessions(spark, root))


def pageviews_by_purchaser_type_job(spark: SparkSession, root: str) -> DataFrame:
    return pageviews_by_purchaser_type(_sessions(spark, root))


def transactions_per_purchaser_job(spark: SparkSession, root: str) -> DataFrame:
    return transactions_per_purchaser(_sessions(spark, root))


def revenue_per_purchasing_session_job(spark: SparkSession, root: str) -> DataFrame:
    return revenue_per_purchasing_session(_sessions(spark, root))


def also_bought_job(spark: SparkSession, root: str) -> DataFrame:
    return also_bought(_sessions(spark, root, schema=schemas.SESSIONS_FOR_PURCHASES))


def product_funnel_job(spark: SparkSession, root: str) -> DataFrame:
    return product_funnel(_sessions(spark, root, schema=schemas.SESSIONS_FOR_FUNNEL))


def funnel_by_source_job(spark: SparkSession, root: str) -> DataFrame:
    return funnel_by_source(_sessions(spark, root, schema=schemas.SESSIONS_FOR_FUNNEL))


def session_product_lines_job(spark: SparkSession, root: str) -> DataFrame:
    return session_product_lines(
        _sessions(spark, root, schema=schemas.SESSIONS_FOR_PRODUCT_LINES))


def daily_traffic_by_source_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_traffic_by_source(_sessions(spark, root))


def top_products_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    return top_products_by_month(_sessions(spark, root, schema=schemas.SESSIONS_FOR_PURCHASES))


def cart_abandonment_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    return cart_abandonment_by_month(_sessions(spark, root, schema=schemas.SESSIONS_FOR_ACTIONS))


def co_purchase_pairs_job(spark: SparkSession, root: str) -> DataFrame:
    return co_purchase_pairs(_sessions(spark, root, schema=schemas.SESSIONS_FOR_PURCHASES))


def repeat_purchaser_rate_job(spark: SparkSession, root: str) -> DataFrame:
    return repeat_purchaser_rate(_sessions(spark, root))


def approx_daily_unique_visitors_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_daily_unique_visitors(_sessions(spark, root))


def approx_pageview_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_pageview_quantiles(_sessions(spark, root))


def session_shard_ingest_job(spark: SparkSession, root: str,
                             target: str | None = None) -> DataFrame:
    """Load raw sessions into a table partitioned by shard and return it.

    The table is written under a fresh folder of the shared directory unless
    ``target`` names one; the result is read back from the written table.
    """
    from tallyhub.sources.sinks import run_dir, write_table

    out = target or run_dir(spark, "session_shards")
    table = session_shard_table(_sessions(spark, root, schema=schemas.SESSIONS_FOR_INGEST))
    # Range-partition on (shard, visitor) so each task holds a contiguous run of
    # days: a shard is written by one or a few tasks (a huge day still splits
    # by visitor) instead of every task writing a small file for every day.
    table = table.repartitionByRange("shard", "full_visitor_id")
    return write_table(table, out, partition_by=["shard"])
