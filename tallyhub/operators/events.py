"""The tracking log: replay removal, order codes, ranked view, hub handovers.

The log holds replayed copies of events (same ``Id``, identical rows), late
arrivals (``Id`` order differs from time order) and status codes with stray
case or trailing blanks. Every operator here works on distinct events and on
normalised ``status_key`` / ``state_key`` codes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tallyhub.sources.tables import norm_key

# Note on a successful return, exactly as the hubs write it.
RETURN_SUCCEEDED_NOTE = "Đơn hàng chuyển hoàn thành công"

# Hub kinds of a handed-over event, as the reports name them: the sorting
# centre and the local (current) hub.
SC_HUB = "Kho SC"
LOCAL_HUB = "Kho hiện tại"

# Segments of a request's handover history.
SEGMENT_HANDING_OVER = "Handing over"
SEGMENT_FAIL_RETURN = "Fail Delivery/Return"


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per event ``Id`` with ``status_key`` and ``state_key`` added.

    Replayed rows are identical, so a whole-row ``distinct`` (hash aggregation)
    removes them; operators that window the log anyway use
    :func:`drop_replays` instead and save this shuffle.
    """
    return with_keys(events.distinct())


def drop_replays(events: DataFrame, partition: list[Column], order: list[Column]) -> DataFrame:
    """Drop replayed copies inside a window partitioning the caller needs anyway.

    Copies of an event are identical rows, so they fall into the same window
    partition and, under an ordering that ends in ``Id``, sit next to each
    other: a row whose predecessor has the same ``Id`` is a replay. The
    following windows over the same partitioning reuse the shuffle and sort.
    """
    prev = F.lag("Id").over(W.partitionBy(*partition).orderBy(*order))
    return events.withColumn("__prev_id", prev) \
                 .where(F.col("__prev_id").isNull() | (F.col("__prev_id") != F.col("Id"))) \
                 .drop("__prev_id")


def with_keys(events: DataFrame) -> DataFrame:
    return events.withColumn("status_key", norm_key("Status")) \
                 .withColumn("state_key", norm_key("State"))


def leg_codes(legs: DataFrame) -> DataFrame:
    return legs.select(F.col("Id").alias("__leg_id"),
                       F.col("OrderCode").alias("leg_code"),
                       F.lower(F.col("ShipmentType")).alias("leg_type"))


def request_codes(requests: DataFrame) -> DataFrame:
    return requests.select(F.col("Id").alias("__req_id"),
                           F.col("OrderCode").alias("request_code"))


def _spread(key: str) -> Column:
    """``key``, or the event's own id where it is NULL, so that such events don't share one task.

    The two kinds of id may be equal: whoever matches or groups by this value
    must also look at whether ``key`` is NULL.
    """
    return F.coalesce(F.col(key), F.col("Id"))


def _request_key(events: DataFrame) -> Column:
    """The value events are spread by for their request; a column after :func:`shared_by_request`."""
    return F.col("__request") if "__request" in events.columns else _spread("ShipmentRequestId")


def with_leg_codes(events: DataFrame, legs: DataFrame) -> DataFrame:
    """Attach ``leg_code`` and ``leg_type`` of each event's leg."""
    return events.join(
        leg_codes(legs),
        (_spread("ShipmentId") == F.col("__leg_id")) & F.col("ShipmentId").isNotNull(), "left").drop("__leg_id")


def with_order_codes(events: DataFrame, requests: DataFrame, legs: DataFrame) -> DataFrame:
    """Attach ``order_code`` (the request's code, else the leg's) and ``leg_type``.

    Events that already have the codes of their legs keep them.
    """
    e = events if "leg_code" in events.columns else with_leg_codes(events, legs)
    e = e.join(
        request_codes(requests),
        (_request_key(e) == F.col("__req_id")) & F.col("ShipmentRequestId").isNotNull(),
        "left").drop("__req_id")
    return e.withColumn("order_code", F.coalesce("request_code", "leg_code"))


def shared_by_request(events: DataFrame) -> DataFrame:
    """Distinct events, those of a request in one partition, for several views of the log.

    Views that read different columns would each shuffle the log for themselves.
    Comparing whole rows keeps all columns in the shuffle, so the views of one
    query share it. Select the columns that any of them needs first.
    """
    none = F.col("ShipmentRequestId").isNull().alias("__no_request")
    rows = events.select("*", _spread("ShipmentRequestId").alias("__request"), none).drop("ShipmentRequestId")
    return rows.repartition("__request").distinct().withColumn(
        "ShipmentRequestId", F.when(~F.col("__no_request"), F.col("__request")))


def _with_own_partition_if_null(df: DataFrame, key: str) -> tuple[DataFrame, list[Column]]:
    """Add the window partition columns: ``key``, plus the event id when ``key`` is NULL.

    Rows with a NULL key then form partitions of one instead of a single
    partition holding them all, so they cannot crowd one task; their window
    results are discarded. The helper is a real column, so every window over
    it sees the same partitioning and reuses one shuffle.
    """
    name = f"__part_{key}"
    df = df.withColumn(name, F.when(F.col(key).isNull(), F.col("Id")))
    return df, [F.col(key), F.col(name)]


def _return_confirmed() -> Column:
    return F.when(F.col("state_key").isin("toreturn", "confirmreturned"), F.col("CreatedTime"))


def request_windows(events: DataFrame) -> DataFrame:
    """Per-request next-event time and running return-confirmation time.

    ``lead_created_time`` is the next event's ``CreatedTime`` of the same
    request by (``CreatedTime``, ``Id``); ``confirmed_return_time`` is the
    earliest ``CreatedTime`` so far among events with state ``toreturn`` or
    ``confirmreturned``. Events without a request get NULL for both.

    Replayed copies are removed in the same window: copies sit next to each
    other, the last copy's next row is the next distinct event, and a running
    minimum is not changed by repeated values, so keeping the last copy gives
    the same result as de-duplicating first.
    """
    # The same value as in the join with the requests, whose shuffle is reused.
    if "__request" not in events.columns:
        events = events.withColumn("__request", _spread("ShipmentRequestId")) \
                       .withColumn("__no_request", F.col("ShipmentRequestId").isNull())
    order = W.partitionBy("__request", "__no_request").orderBy("CreatedTime", "Id")
    running = order.rowsBetween(W.unboundedPreceding, W.currentRow)
    has_req = F.col("ShipmentRequestId").isNotNull()
    return (
        events.select(
            "*",
            F.lead("Id").over(order).alias("__next_id"),
            F.when(has_req, F.lead("CreatedTime").over(order)).alias("lead_created_time"),
            F.when(has_req, F.min(_return_confirmed()).over(running)).alias("confirmed_return_time"),
        )
        .where(F.col("__next_id").isNull() | (F.col("__next_id") != F.col("Id")))
        .drop("__next_id", "__request", "__no_request")
    )


def order_ranks(coded: DataFrame, keep_uncoded: bool = False) -> DataFrame:
    """Per-order-code ranks of events.

    The rows are hash-partitioned on ``order_code`` once; all four rankings
    partition by ``order_code`` (plus status or state), so they reuse that
    single shuffle and only re-sort. Rows compress well but are sorted in full
    width several times, so that shuffle keeps all of
    ``spark.sql.shuffle.partitions``: merged by their compressed size, they
    would need far more memory in a task than that size suggests.

    * ``rn_modified``: per (order, status) by ``ModifiedTime`` then ``Id``.
    * ``rn_modified_desc``: the same ranking reversed.
    * ``rn_completed``: per (order, status, state) by ``CreatedTime`` then ``Id``.
    * ``rn_status``: per order, newest ``CreatedTime`` first, ties by higher ``Id``.

    Events without an order code are dropped, or with ``keep_uncoded`` kept
    with NULL ranks (each in a partition of its own). Replayed copies are
    dropped inside the first ranking's window.
    """
    parts = int(coded.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    coded = coded.drop("status_key", "state_key")  # made again from the codes after the shuffle
    if keep_uncoded:
        data, base = _with_own_partition_if_null(coded, "order_code")
        data = data.repartition(parts, *base)
    else:
        base = [F.col("order_code")]
        data = coded.where(F.col("order_code").isNotNull()).repartition(parts, "order_code")
    data = with_keys(data)
    coded_row = F.col("order_code").isNotNull()
    by_status = W.partitionBy(*base, F.col("status_key"))
    first_spec = by_status.orderBy(F.asc_nulls_first("ModifiedTime"), F.asc("Id"))

    def rank(spec) -> Column:
        # Every ordering ends in Id, so replayed copies tie and distinct events
        # get consecutive dense ranks: the row numbers of the de-duplicated log.
        r = F.dense_rank().over(spec)
        return F.when(coded_row, r).cast("int") if keep_uncoded else r.cast("int")

    # The reversed ranking counts down from the highest rank, which saves a sort.
    highest = F.max("rn_modified").over(first_spec.rowsBetween(W.unboundedPreceding, W.unboundedFollowing))
    out = data.select(
        "*",
        F.lag("Id").over(first_spec).alias("__prev_id"),
        rank(first_spec).alias("rn_modified"),
    ).withColumn("rn_modified_desc", highest - F.col("rn_modified") + 1).select(
        "*",
        rank(W.partitionBy(*base, F.col("status_key"), F.col("state_key"))
             .orderBy(F.asc_nulls_first("CreatedTime"), F.asc("Id"))).alias("rn_completed"),
        rank(W.partitionBy(*base).orderBy(F.desc_nulls_last("CreatedTime"), F.desc("Id")))
        .alias("rn_status"),
    ).where(F.col("__prev_id").isNull() | (F.col("__prev_id") != F.col("Id"))).drop("__prev_id")
    return out.drop("__part_order_code") if keep_uncoded else out


def ranked_events(events: DataFrame, requests: DataFrame, legs: DataFrame) -> DataFrame:
    """The ranked event view: every distinct event with order code, ranks and
    per-request next-event and return-confirmation times.

    Events without an order code keep NULL ranks.
    """
    coded = request_windows(with_order_codes(with_keys(events), requests, legs))
    return order_ranks(coded, keep_uncoded=True)


def ranked_coded_events(events: DataFrame, requests: DataFrame, legs: DataFrame,
                        with_request_windows: bool = False) -> DataFrame:
    """The ranked view restricted to events that have an order code.

    Milestone reports group by order code and only need these rows; their
    aggregation reuses the ranking's partitioning on ``order_code``.
    """
    coded = with_order_codes(with_keys(events), requests, legs)
    if with_request_windows:
        coded = request_windows(coded)
    return order_ranks(coded)


def hub_kind(status_key: Column, note: Column) -> Column:
    """``Kho SC`` for a handover whose note names the sorting centre, else the local hub.

    Only ``handed_over`` events have a hub kind; a NULL note gives NULL.
    """
    mentions_sc = F.lower(note).contains("sc")
    return F.when((status_key == "handed_over") & mentions_sc, F.lit(SC_HUB)) \
            .when((status_key == "handed_over") & ~mentions_sc, F.lit(LOCAL_HUB))


def hub_handovers(events: DataFrame) -> DataFrame:
    """Handover events labelled by hub kind and segment.

    Over each request's distinct events ordered by (``CreatedTime``, ``Id``):
    the segment turns to ``Fail Delivery/Return`` at the first failed delivery
    or return event and stays there; ``min_created_time_by_sm`` is the running
    earliest return or returning time; ``lead_created_time`` the next event's
    time whatever its status. Output rows are the ``handing_over`` and
    ``handed_over`` events, ranked per (request, segment).
    """
    if "__request" in events.columns:  # events without a request go after the windows, to leave the shuffle shared
        e, request = with_keys(events), ["__request", "__no_request"]
    else:
        e = with_keys(events).where(F.col("ShipmentRequestId").isNotNull()).repartition("ShipmentRequestId")
        request = ["ShipmentRequestId"]
    order = W.partitionBy(*request).orderBy("CreatedTime", "Id")
    running = order.rowsBetween(W.unboundedPreceding, W.currentRow)
    failed = F.col("status_key").isin("sendunsuccessful", "returned").cast("int")
    sm_time = F.when(F.col("status_key").isin("returned", "returning"), F.col("CreatedTime"))
    # Replays are removed in the same window by keeping each event's last copy
    # (see request_windows); running minimum and maximum ignore repeats.
    labelled = (
        e.select(
            "*",
            F.lead("Id").over(order).alias("__next_id"),
            F.lead("CreatedTime").over(order).alias("lead_created_time"),
            F.min(sm_time).over(running).alias("min_created_time_by_sm"),
            F.min(_return_confirmed()).over(running).alias("confirmed_return_time"),
            F.when(F.max(failed).over(running) == 1, F.lit(SEGMENT_FAIL_RETURN))
            .otherwise(F.lit(SEGMENT_HANDING_OVER)).alias("segment"),
        )
        .where(F.col("__next_id").isNull() | (F.col("__next_id") != F.col("Id")))
        .drop("__next_id")
        .where(F.col("status_key").isin("handing_over", "handed_over") & F.col("ShipmentRequestId").isNotNull())
        .withColumn("is_sc_hub", hub_kind(F.col("status_key"), F.col("Note")))
    )
    rank = F.row_number().over(
        W.partitionBy(*request, "segment").orderBy("CreatedTime", "Id"))
    return labelled.select(
        F.col("Id").alias("event_id"),
        F.col("ShipmentRequestId").alias("request_id"),
        "status_key",
        F.col("CreatedTime").alias("created_time"),
        "is_sc_hub",
        "segment",
        rank.cast("int").alias("rn_handing_over"),
        "lead_created_time",
        "min_created_time_by_sm",
        F.col("ModifiedTime").alias("modified_time"),
        "confirmed_return_time",
    )
