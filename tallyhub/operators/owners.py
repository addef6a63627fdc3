"""Account ownership: one-level sender resolution and full owner chains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhub.sources.sinks import checkpoint


def resolve_sender(groups: DataFrame, users: DataFrame) -> DataFrame:
    """Replace a group's sender by the sender's owner, one level only.

    ``sender_id`` is the sender account's ``OwnerId`` when the account exists
    and has one, else the group's ``SenderId``; ``sender_name`` is the owner's
    name when the owner exists and has a name, else the group's
    ``SenderName``. An owner's own owner is not followed.
    """
    sender = users.select(F.col("Id").alias("__sid"), F.col("OwnerId").alias("__owner"))
    owner = users.select(F.col("Id").alias("__oid"), F.col("Name").alias("__owner_name"))
    return (
        groups.join(sender, F.col("SenderId") == F.col("__sid"), "left")
        .join(owner, F.col("__owner") == F.col("__oid"), "left")
        .select(
            F.col("Id").alias("group_id"),
            F.coalesce("__owner", "SenderId").alias("sender_id"),
            F.coalesce("__owner_name", "SenderName").alias("sender_name"),
        )
    )


def root_owners(users: DataFrame) -> DataFrame:
    """Top-level owner of every account through any number of owner links.

    Pointer doubling: each account holds a jump target and the number of links
    the jump covers. A round replaces every jump by the jump of its target, so
    chains of length ``n`` resolve in about ``log2(n)`` rounds, each one join.
    A chain ends at an account whose ``OwnerId`` is NULL or names no account.
    Chains that loop never reach such an account; once a round resolves no
    further account, the ones left are on or behind a loop and get NULL.

    Returns ``user_id``, ``root_id``, ``depth``.
    """
    ids = users.select(F.col("Id").alias("__owner_id")).distinct()
    base = (
        users.select(F.col("Id").alias("node"), F.col("OwnerId").alias("owner"))
        .join(ids, F.col("owner") == F.col("__owner_id"), "left")
        .select(
            "node",
            # The next hop: the owner if it exists, else none (the node is a root).
            F.col("__owner_id").alias("hop"),
        )
    )
    # State: jump target, links covered, and whether the target is a root.
    state = base.select(
        "node",
        F.coalesce("hop", "node").alias("target"),
        F.when(F.col("hop").isNull(), F.lit(0)).otherwise(F.lit(1)).alias("dist"),
    )
    roots = base.where(F.col("hop").isNull()).select(F.col("node").alias("__root"))
    state = _mark_done(state, roots)
    state = checkpoint(state)
    pending = state.where(~F.col("done")).count()
    while pending:
        jump = state.select(F.col("node").alias("__t"), F.col("target").alias("__t_target"),
                            F.col("dist").alias("__t_dist"))
        stepped = (
            state.join(jump, F.col("target") == F.col("__t"), "left")
            .select(
                "node",
                F.when(F.col("done"), F.col("target")).otherwise(F.col("__t_target")).alias("target"),
                F.when(F.col("done"), F.col("dist"))
                .otherwise(F.col("dist") + F.col("__t_dist")).alias("dist"),
            )
        )
        state = checkpoint(_mark_done(stepped, roots))
        now_pending = state.where(~F.col("done")).count()
        if now_pending == pending:
            break
        pending = now_pending
    return state.select(
        F.col("node").alias("user_id"),
        F.when(F.col("done"), F.col("target")).alias("root_id"),
        F.when(F.col("done"), F.col("dist")).cast("int").alias("depth"),
    )


def _mark_done(state: DataFrame, roots: DataFrame) -> DataFrame:
    return (
        state.join(roots, F.col("target") == F.col("__root"), "left")
        .withColumn("done", F.col("__root").isNotNull())
        .drop("__root")
    )
