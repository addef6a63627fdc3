"""Merges conversations that begin alike into a trie, and sums up each of its subtrees.

A node is a distinct sequence of first turns. Trained or served as a trie, a
shared beginning is processed once, so the trie shows how many tokens sharing
saves, and where conversations part.

Subtree sums are rolled up in bands of ``HEIGHT`` depths. A node adds its figures
to its ancestors in its own band only. The roots of bands form a coarser trie of
their own, which is summed the same way; completed sums of band roots are then
added to their ancestors in the band above. So a node sends at most ``HEIGHT``
rows, and the number of steps grows with the logarithm of the depth.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhub.sources.sinks import run_dir, write_table

HEIGHT = 8
#: Turns of one conversation that are put in order together; longer ones are spread over tasks.
SEGMENT = 4096


def _placed(turns: DataFrame) -> DataFrame:
    """Numbers the turns of each conversation from 1 on, as ``depth``."""
    parts = turns.withColumn("part", F.coalesce(F.expr(f"turn div {SEGMENT}"), F.lit(-(1 << 63))))
    sizes = parts.groupBy("conv", "part").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("conv").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    earlier = sizes.select("conv", "part", before.alias("before")).where("before is not null")
    within = Window.partitionBy("conv", "part").orderBy(F.col("turn").asc_nulls_first(), "a", "b")
    return parts.join(earlier, ["conv", "part"], "left").select(
        "conv", (F.row_number().over(within) + F.coalesce("before", F.lit(0))).alias("depth"), "a", "b", "words")


def _steps(placed: DataFrame) -> DataFrame:
    """For each turn, its node and that node's parent, and whether the conversation ends there.

    A node's name combines the hashes of all turns from the first on, each taken
    with its depth, by exclusive-or in two columns of 64 bits.
    """
    turns = placed.select("conv", "depth", F.expr(f"depth div {SEGMENT}").alias("part"),
                          F.when(F.col("depth") > 0, F.xxhash64("depth", "a")).otherwise(0).alias("a"),
                          F.when(F.col("depth") > 0, F.xxhash64("depth", "b")).otherwise(0).alias("b"), "words")
    by_part = Window.partitionBy("conv").orderBy("part")
    earlier = by_part.rowsBetween(Window.unboundedPreceding, -1)
    parts = turns.groupBy("conv", "part").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b")).select(
        "conv", "part", F.bit_xor("a").over(earlier).alias("a0"), F.bit_xor("b").over(earlier).alias("b0"),
        F.lead("part").over(by_part).isNotNull().alias("more")).where("more or a0 is not null")
    within = Window.partitionBy("conv", "part").orderBy("depth")
    a, b = (F.bit_xor(c).over(within.rowsBetween(Window.unboundedPreceding, 0)).bitwiseXOR(
        F.coalesce(f"{c}0", F.lit(0))) for c in "ab")
    last = F.lead("depth").over(within).isNull() & ~F.coalesce("more", F.lit(False))
    return (turns.join(parts, ["conv", "part"], "left")
            .select("conv", "depth", "words", last.alias("last"), "a", "b", a.alias("x"), b.alias("y"))
            .select("conv", "depth", "words", "last", _node(F.col("x"), F.col("y")).alias("node"),
                    _node(F.col("x").bitwiseXOR(F.col("a")), F.col("y").bitwiseXOR(F.col("b"))).alias("parent")))


def _node(x: Column, y: Column) -> Column:
    return F.struct(x.alias("x"), y.alias("y"))


def _banded(steps: DataFrame, height: int) -> DataFrame:
    """Adds ``path``, the nodes from the band's root down to each step's own.

    A band's root also hangs below the band above: ``foot`` marks its row there.
    """
    band = F.expr(f"depth div {height}")
    below = (F.col("depth") > 0) & (F.col("depth") % height == 0)
    within = Window.partitionBy("conv", "band").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    return (steps.withColumn("band", F.explode(F.when(below, F.array(band - 1, band)).otherwise(F.array(band))))
            .withColumn("foot", F.col("depth") == (F.col("band") + 1) * height)
            .withColumn("path", F.collect_list("node").over(within)).drop("band"))


def _subtree_sums(nodes: DataFrame, steps: DataFrame, height: int, folder: str) -> DataFrame:
    """Sums ``leaves`` and ``saved`` over the subtree of each node.

    ``nodes`` has a row with ``path``, ``foot`` and both figures for each node and
    each band that it is in.
    """
    sums = [F.sum(c).alias(c) for c in ("leaves", "saved")]
    own = nodes.where("not foot")
    parts = own.select(F.explode("path").alias("node"), "leaves", "saved")
    roots = steps.where(F.col("depth") % height == 0).select(
        "conv", F.expr(f"depth div {height}").alias("depth"), "node")
    if not roots.where("depth > 0").isEmpty():
        tops = own.groupBy(F.col("path")[0].alias("node")).agg(*sums)
        coarse = write_table(
            _banded(roots, height).select("path", "foot", F.element_at("path", -1).alias("node")).distinct()
            .join(tops, "node").select("path", "foot", "leaves", "saved"), f"{folder}/coarse")
        done = write_table(_subtree_sums(coarse, roots, height, f"{folder}/up"), f"{folder}/done")
        feet = nodes.where("foot").select("path", F.element_at("path", -1).alias("node")).join(done, "node")
        parts = parts.union(feet.select(
            F.explode(F.slice("path", 1, height)).alias("node"), "leaves", "saved"))
    return parts.groupBy("node").agg(*sums)


def _end_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests the names of each node's conversations, which arrive in order, piece by piece."""
    held, digest = None, hashlib.sha256()

    def rows(done: list[tuple]) -> pa.RecordBatch:
        x, y, digests = zip(*done)
        return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()), pa.array(y, pa.int64()), pa.array(digests)],
                                          names=["x", "y", "ends_sha256"])

    for batch in batches:
        x, y = (batch.column(k).to_numpy() for k in (0, 1))
        names = batch.column(2).to_pylist()
        cuts = np.flatnonzero((np.diff(x) != 0) | (np.diff(y) != 0)) + 1
        done = []
        for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(names)]):
            if start == end:
                continue
            joined = ",".join(names[start:end])
            if held == (x[start], y[start]):
                digest.update(f",{joined}".encode())
                continue
            if held is not None:
                done.append((*held, digest.hexdigest()))
            held, digest = (x[start], y[start]), hashlib.sha256(joined.encode())
        if done:
            yield rows(done)
    if held is not None:
        yield rows([(*held, digest.hexdigest())])


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None,
                      height: int = HEIGHT) -> DataFrame:
    """One row per node of the trie of all conversations.

    ``turns`` has ``conv_id`` and ``turn`` (whole numbers), ``role`` and ``text``;
    other columns are ignored. ``conversations`` may list more ids as ``conv_id``,
    for conversations without turns.

    A node is a distinct sequence of first turns, compared by role and text; the
    root stands for the empty one. Conversations that begin with it are its
    members. Columns: ``conv_id``, the smallest member, whose turn number
    ``depth`` is the node's last; ``parent_conv_id``, the parent's smallest
    member (root: NULL); ``n_convs`` members; ``n_children``; ``n_leaves`` nodes
    without children in its subtree, itself included; ``saved_tokens``, words
    that need not be processed again in its subtree, as members share them;
    ``ends_sha256``, the SHA-256 digest of the ids of the conversations that end
    there, ascending and joined by commas.

    A NULL turn comes first, and turns of one number are ordered by a hash of
    what they say, so repeated rows are turns of their own. NULL roles and texts
    count as empty. Rows without ``conv_id`` are left out. No conversations give
    no nodes, not even a root.
    """
    folder = run_dir(turns.sparkSession, "conversation_trie")
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    said = write_table(turns.where("conv_id is not null").select(
        F.col("conv_id").alias("conv"), F.col("turn").cast("long").alias("turn"),
        F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), text, role).alias("b"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words")), f"{folder}/said")
    ids = said.select("conv")
    if conversations is not None:
        ids = ids.union(conversations.where("conv_id is not null").select("conv_id"))
    roots = ids.distinct().selectExpr("conv", "0L depth", "0L a", "0L b", "0L words")
    steps = write_table(_steps(_placed(said).unionByName(roots)), f"{folder}/steps")
    banded = write_table(
        _banded(steps, height).groupBy("path", "foot", "depth", "parent").agg(
            F.min("conv").alias("conv_id"), F.count("*").alias("n_convs"),
            F.max("words").alias("words"), F.count_if("last").alias("ends"))
        .withColumn("leaves", (F.col("ends") == F.col("n_convs")).cast("long"))
        .withColumn("saved", (F.col("n_convs") - 1) * F.col("words")), f"{folder}/nodes")
    nodes = banded.where("not foot").select(F.element_at("path", -1).alias("node"), "parent", "depth",
                                            "conv_id", "n_convs")
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    ends = (steps.where("last").select("node.x", "node.y", "conv").repartition("x", "y")
            .sortWithinPartitions("x", "y", "conv").select("x", "y", F.col("conv").cast("string"))
            .mapInArrow(_end_digests, "x long, y long, ends_sha256 string")
            .select(_node(F.col("x"), F.col("y")).alias("node"), "ends_sha256"))
    names = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(_subtree_sums(banded, steps, height, folder), "node")
            .join(children, "node", "left").join(ends, "node", "left")
            .withColumn("parent", F.when(F.col("depth") > 0, F.col("parent")))
            .join(names, "parent", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs",
                    F.coalesce("n_children", F.lit(0)).alias("n_children"), F.col("leaves").alias("n_leaves"),
                    F.col("saved").alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256")))
