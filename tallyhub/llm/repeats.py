"""Removes passages that an earlier document already holds, byte by byte.

A byte goes if a string of ``length`` bytes around it also starts in a document
with a smaller key. Strings that are alike must meet in one task:

1. Among the 16-byte substrings of a string, the one with the smallest hash is
   its anchor, so equal strings have equal anchors. Neighbouring strings mostly
   share theirs and travel together as one piece of text.
2. Blocks of documents ask slices of the anchors which of them occur in more
   than one document; only pieces around those are sent on, equal ones once.
   Where an anchor has too many different pieces for one task, its strings are
   sent one by one, to where a hash of the whole string says.
3. A slice joins its pieces into one text and takes its Burrows-Wheeler
   transform. Strings with a common prefix are neighbours in suffix order. Where
   neighbours part is found breadth-first: prefixes that end after *n* bytes,
   extended backwards by one byte, give those that end after *n* + 1. The search
   stops at ``length``; rows that have not parted by then start equal strings.
   The blocks are told which of their strings an earlier document has.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from tallyhub.llm.blocks import block_count, block_of, column_bytes, slice_bounds
from tallyhub.sources.tables import table_path

LENGTH = 50
_ANCHOR = 16
#: String starts whose anchors are computed at a time.
_STEP = 1 << 17
#: Text per block. Answers take several times the room of the text they are about.
_BLOCK_BYTES = 4_000_000
#: Slices of pieces per block of documents; keeps a slice's text near one million bytes.
_PIECE_SLICES = 3
#: Different text around one anchor that a task may get.
_ANCHOR_BYTES = 1_000_000
#: What a slice says of an anchor: in one document only, in several, or in too much text as well.
_ALONE, _SHARED, _CROWDED = range(3)
_MIX, _MIX2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)
_LAST = np.iinfo(np.int64).max


def _anchors(data: bytes, start: int, stop: int, length: int) -> np.ndarray:
    """The anchor of each string of ``length`` bytes that starts in ``start`` to ``stop``."""
    n = stop - start + length - _ANCHOR
    octets = np.empty(-(-(n + 8) // 8) * 8, np.uint64)  # the eight bytes from each place on
    padded = data[start:start + len(octets) + 8].ljust(len(octets) + 8, b"\0")
    for k in range(8):
        octets[k::8] = np.frombuffer(padded[k:k + len(octets)], "<u8")
    least = octets[:n] * _MIX
    least ^= least >> np.uint64(29)
    least += octets[8:n + 8]
    least *= _MIX2
    least ^= least >> np.uint64(32)
    window, covered = length - _ANCHOR + 1, 1
    while covered < window:
        step = min(covered, window - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    return least


class Block:
    """The texts of a block and the runs of string starts that share an anchor."""

    def __init__(self, texts: list[bytes], length: int):
        self.length = length
        self.data = b"".join(texts) + bytes(length)
        self.sizes = np.array([len(t) for t in texts], np.int64)
        self.begins = np.cumsum(self.sizes) - self.sizes
        total = len(self.data) - length
        self.stops = np.maximum(self.begins, self.begins + self.sizes - length + 1)
        forced = np.unique(np.concatenate([self.begins, self.stops]))
        starts, anchors = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        for start in range(0, total, _STEP):
            stop = min(start + _STEP, total)
            part = _anchors(self.data, start, stop, length)
            cut = np.ones(stop - start, bool)
            np.not_equal(part[1:], part[:-1], out=cut[1:])
            first, last = np.searchsorted(forced, [start, stop])
            cut[forced[first:last] - start] = True
            places = np.flatnonzero(cut)
            starts.append(start + places)
            anchors.append(part[places])
        begun = np.concatenate(starts)
        ends = np.append(begun, total)[1:]
        bounds = np.append(np.searchsorted(begun, self.begins), len(begun))
        doc = np.repeat(np.arange(len(texts)), np.diff(bounds))
        ok = begun < self.stops[doc]
        self.starts, self.ends, self.doc = begun[ok], ends[ok], doc[ok]
        self.anchors = np.concatenate(anchors)[ok] * _MIX  # smallest hashes crowd near 0; slices are equal ranges
        self.anchors ^= self.anchors >> np.uint64(32)
        self.anchors *= _MIX2

    def keys(self, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The distinct anchors in order, and a byte for each.

        Its lowest bit says whether the anchor occurs in several documents, the others how often
        the room of its different pieces, in units of two strings, doubles from one unit.
        """
        keys, numbers = np.unique(self.anchors, return_inverse=True)
        least, most = np.full(len(keys), _LAST), np.full(len(keys), -_LAST)
        np.minimum.at(least, numbers, docs[self.doc])
        np.maximum.at(most, numbers, docs[self.doc])
        more = self.length - 1
        again = np.flatnonzero(np.bincount(numbers, minlength=len(keys))[numbers] > 1)
        prints = np.fromiter((xxh64_intdigest(self.data[a:b + more]) for a, b in zip(
            self.starts[again].tolist(), self.ends[again].tolist())), np.uint64, len(again))
        once = again[np.unique(prints, return_index=True)[1]]
        units = -(-(self.ends[once] - self.starts[once] + more) // (2 * self.length))
        room = np.maximum(np.bincount(numbers[once], weights=units, minlength=len(keys)), 1)
        return keys, (least < most) + 2 * np.ceil(np.log2(room)).astype(np.uint8)

    def keep(self, shared: np.ndarray) -> None:
        """Forgets the runs whose anchor is alone by ``shared``, in the order of ``keys``.

        Runs at crowded anchors fall apart into single strings with their own hashes as anchors.
        """
        if not len(self.anchors):
            return
        told = shared[np.unique(self.anchors, return_inverse=True)[1]]
        whole, apart = told == _SHARED, told == _CROWDED
        sizes = (self.ends - self.starts)[apart]
        starts = np.repeat(self.starts[apart] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        hashes = np.fromiter((xxh64_intdigest(self.data[a:a + self.length]) for a in starts.tolist()),
                             np.uint64, len(starts))
        self.doc = np.concatenate([self.doc[whole], np.repeat(self.doc[apart], sizes)])
        self.anchors = np.concatenate([self.anchors[whole], hashes])
        self.starts, self.ends = (np.concatenate([self.starts[whole], starts]),
                                  np.concatenate([self.ends[whole], starts + 1]))

    def pieces(self) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        """Distinct pieces in order of their anchors, those anchors, and each run's piece."""
        order = np.argsort(self.anchors, kind="stable")
        seen: dict[bytes, int] = {}
        more = self.length - 1
        found = np.array([seen.setdefault(self.data[a:b + more], len(seen))
                          for a, b in zip(self.starts[order].tolist(), self.ends[order].tolist())], np.int64)
        of_run = np.empty(len(order), np.int64)
        of_run[order] = found
        first = np.unique(found, return_index=True)[1]
        return list(seen), self.anchors[order][first], of_run


def _suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of the rotations of ``text``, ordered by their first ``depth`` bytes at least."""
    n = len(text)
    bits = max(1, int(n - 1).bit_length())
    index = np.arange(n, dtype=np.uint64)
    key, known = np.zeros(n, np.uint64), 0
    while known < min(depth, (64 - bits) // 8):
        key = (key << np.uint64(8)) | np.roll(text, -known)
        known += 1
    while True:
        packed = np.sort((key << np.uint64(bits)) | index)
        order = (packed & np.uint64((1 << bits) - 1)).astype(np.int64)
        if known >= depth:
            return order
        ordered = packed >> np.uint64(bits)
        rank = np.empty(n, np.uint64)
        rank[order] = np.cumsum(np.diff(ordered, prepend=ordered[:1]) != 0)
        step = min(known, depth - known)
        key = (rank << np.uint64(bits)) | np.roll(rank, -step)
        known += step
        if 3 * bits > 64:  # key and index no longer fit one number
            key = np.unique(key, return_inverse=True)[1].astype(np.uint64)


def common_prefix_rows(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """True for each row in suffix order that shares less than ``length`` bytes with the row before.

    A row and the one before part after n + 1 bytes if the rows of what follows
    their first bytes, or any rows between those, part after n.
    """
    transform = text[order - 1]
    parent = np.argsort(transform, kind="stable")
    parted = np.diff(transform[parent].astype(np.int16), prepend=-1) != 0
    rows = np.flatnonzero(~parted)
    upper, lower = parent[rows - 1], parent[rows]
    near = lower == upper + 1
    close, below = rows[near], lower[near]
    rows, upper, lower = rows[~near], upper[~near], lower[~near]
    for n in range(1, length):
        count = np.cumsum(parted, dtype=np.int32)
        part_close = parted.take(below, mode="clip")
        part = count.take(lower, mode="clip") != count.take(upper, mode="clip")
        parted[close], parted[rows] = part_close, part
        if n % 4 == 0:
            close, below = close[~part_close], below[~part_close]
            rows, upper, lower = rows[~part], upper[~part], lower[~part]
    return parted


def least_owners(pieces: list[bytes], owners: np.ndarray, length: int) -> np.ndarray:
    """For each string start of each piece, in order, the smallest owner of an equal string."""
    text = np.frombuffer(b"".join(pieces), np.uint8)
    sizes = np.array([len(p) for p in pieces])
    order = _suffix_order(text, length)
    parted = common_prefix_rows(text, order, length)
    ends = np.repeat(np.cumsum(sizes), sizes)
    whole = np.arange(len(text)) + length <= ends
    owner = np.where(whole, np.repeat(owners, sizes), _LAST)[order]
    least = np.minimum.reduceat(owner, np.flatnonzero(parted))
    out = np.empty(len(text), np.int64)
    out[order] = least[np.cumsum(parted) - 1]
    return out[whole]


def _in_order(docs: pa.Table) -> pa.Table:
    """A shuffle may deliver a block's rows in another order each time; pieces are numbered by it."""
    return docs.sort_by([("key", "ascending"), ("data", "ascending")])


def _ask_anchors(table: pa.Table, length: int, slices: int) -> pa.Table:
    table = _in_order(table)
    block = Block([d or b"" for d in table.column("data").to_pylist()], length)
    keys, several = block.keys(table.column("key").to_numpy())
    bounds = slice_bounds(keys, slices)
    name = table.column("block")[0].as_py()
    return pa.Table.from_pylist(
        [{"slice": k, "block": name, "keys": keys[a:b].tobytes(), "several": several[a:b].tobytes()}
         for k, (a, b) in enumerate(zip(bounds, bounds[1:])) if b > a],
        pa.schema([("slice", pa.int32()), ("block", pa.int32()), ("keys", pa.binary()), ("several", pa.binary())]))


def _answer_anchors(table: pa.Table, length: int) -> pa.Table:
    asked = column_bytes(table, "keys", "<u8")
    _, numbers = np.unique(np.concatenate(asked), return_inverse=True)
    several = np.concatenate(column_bytes(table, "several", "u1"))
    shared = np.where(np.bincount(numbers, weights=1 + (several & 1)) > 1, _SHARED, _ALONE).astype(np.uint8)
    room = np.bincount(numbers, weights=np.exp2(several >> 1)) * 2 * length
    shared[(shared == _SHARED) & (room > _ANCHOR_BYTES)] = _CROWDED
    told = np.split(shared[numbers], np.cumsum([len(a) for a in asked])[:-1])
    return pa.table({"block": table.column("block"), "slice": table.column("slice"),
                     "shared": pa.array([t.tobytes() for t in told], pa.binary())})


def _marked(docs: pa.Table, told: pa.Table, length: int) -> Block:
    """The block with only those runs whose anchor other documents have too."""
    block = Block([d or b"" for d in docs.column("data").to_pylist()], length)
    shared = column_bytes(told.sort_by("slice"), "shared", "u1")
    block.keep(np.concatenate(shared) if shared else np.zeros(0, np.uint8))
    return block


def _piece_owners(docs: pa.Table, block: Block, of_run: np.ndarray, pieces: int) -> np.ndarray:
    """The smallest key in the block of each piece."""
    owners = np.full(pieces, _LAST)
    np.minimum.at(owners, of_run, docs.column("key").to_numpy()[block.doc])
    return owners


def _send_pieces(docs: pa.Table, told: pa.Table, length: int, slices: int) -> pa.Table:
    rows = []
    docs = _in_order(docs)
    if len(docs):
        block = _marked(docs, told, length)
        pieces, anchors, of_run = block.pieces()
        owners = _piece_owners(docs, block, of_run, len(pieces))
        bounds = slice_bounds(anchors, slices)
        name = docs.column("block")[0].as_py()
        rows = [{"slice": k, "block": name, "text": b"".join(pieces[a:b]), "owners": owners[a:b].tobytes(),
                 "anchors": anchors[a:b].tobytes(), "sizes": np.array([len(p) for p in pieces[a:b]], "<i4").tobytes()}
                for k, (a, b) in enumerate(zip(bounds, bounds[1:])) if b > a]
    return pa.Table.from_pylist(rows, pa.schema([
        ("slice", pa.int32()), ("block", pa.int32()), ("text", pa.binary()), ("owners", pa.binary()),
        ("anchors", pa.binary()), ("sizes", pa.binary())]))


def _answer_pieces(table: pa.Table, length: int) -> pa.Table:
    """Tells each block which strings of its pieces have a smaller owner than it sent.

    Equal pieces are folded first. One that is then alone at its anchor has no
    other text to be compared with, and its strings its own smallest owner.
    """
    seen: dict[bytes, int] = {}
    asked = []
    for text, sizes in zip(table.column("text").to_pylist(), column_bytes(table, "sizes", "<i4")):
        ends = np.cumsum(sizes)
        asked.append([seen.setdefault(text[a:b], len(seen)) for a, b in zip((ends - sizes).tolist(), ends.tolist())])
    numbers = np.concatenate(asked)
    owners, anchors = np.full(len(seen), _LAST), np.empty(len(seen), np.uint64)
    np.minimum.at(owners, numbers, np.concatenate(column_bytes(table, "owners", "<i8")))
    anchors[numbers] = np.concatenate(column_bytes(table, "anchors", "<u8"))
    pieces = list(seen)
    _, group, members = np.unique(anchors, return_inverse=True, return_counts=True)
    meets = np.flatnonzero(members[group] > 1)
    counts = np.array([len(p) - length + 1 for p in pieces])
    least = np.repeat(owners, counts)
    if len(meets):
        least[np.repeat(members[group] > 1, counts)] = least_owners(
            [pieces[k] for k in meets.tolist()], owners[meets], length)
    ends = np.cumsum(counts).tolist()
    parts = [least[a:b].tobytes() for a, b in zip([0, *ends], ends)]
    earlier = [np.frombuffer(b"".join([parts[k] for k in own]), np.int64) < np.repeat(sent, counts[own])
               for own, sent in zip(asked, column_bytes(table, "owners", "<i8"))]
    return pa.table({"block": table.column("block"), "slice": table.column("slice"),
                     "earlier": pa.array([e.tobytes() for e in earlier], pa.binary())})


def _whole_characters(data: bytes, gone: np.ndarray) -> np.ndarray:
    """Extends ``gone`` to all bytes of each UTF-8 character that it touches."""
    first = np.flatnonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)
    return np.repeat(np.logical_or.reduceat(gone, first), np.diff(first, append=len(data)))


def _cut(docs: pa.Table, told: pa.Table, length: int, characters: bool) -> pa.Table:
    """Removes what the answers say from each text of a block."""
    docs = _in_order(docs)
    shared, answers = (told.filter(pc.is_valid(told.column(c))) for c in ("shared", "earlier"))
    block = _marked(docs, shared, length)
    hit = np.zeros(len(block.data), bool)
    if len(answers):
        pieces, _, of_run = block.pieces()
        earlier = np.concatenate(column_bytes(answers.sort_by("slice"), "earlier", "?"))
        owners = _piece_owners(docs, block, of_run, len(pieces))
        later = docs.column("key").to_numpy()[block.doc] > owners[of_run]
        counts = np.array([len(p) - length + 1 for p in pieces])
        offsets = (np.cumsum(counts) - counts)[of_run]
        for start, end, offset, whole in zip(block.starts.tolist(), block.ends.tolist(), offsets.tolist(),
                                             later.tolist()):
            hit[start:end] = True if whole else earlier[offset:offset + end - start]
    count = np.cumsum(hit, dtype=np.int32)
    count[length:] -= count[:-length].copy()
    gone = count > 0
    runs, kept = [], []
    for data, begin, size in zip(docs.column("data").to_pylist(), block.begins.tolist(), block.sizes.tolist()):
        own = gone[begin:begin + size]
        edges = []
        if own.any():
            own = _whole_characters(data, own) if characters else own
            edges = np.flatnonzero(np.diff(own, prepend=False, append=False)).tolist()
        runs.append(list(zip(edges[::2], edges[1::2])))
        keep = [0, *edges, size]
        kept.append(data and b"".join([data[a:b] for a, b in zip(keep[::2], keep[1::2])]))
    return docs.select([c for c in docs.column_names if c not in ("block", "data")]).append_column(
        "runs", pa.array(runs, pa.list_(pa.list_(pa.int64())))).append_column("kept", pa.array(kept, pa.binary()))


def repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text",
                      length: int = LENGTH, characters: bool = False) -> DataFrame:
    """Per row of ``docs``: ``key``, ``rest``, ``runs`` and ``kept``.

    ``key`` is a filled whole number. ``runs`` lists the removed runs of bytes
    (first, end) of the UTF-8 text, ``kept`` is what remains, and ``rest`` holds
    the other columns. Strings are judged on the texts as given, overlaps count,
    and matches never cross texts. Texts shorter than ``length`` bytes stay as
    they are; NULL stays NULL. Rows that repeat a key don't count as earlier than
    each other. With ``characters``, a character of which some bytes are removed
    goes altogether. ``length`` must be at least 17.
    """
    blocks = block_count(docs, text, _BLOCK_BYTES)
    others = [F.col(c) for c in docs.columns if c not in (key, text)]
    dealt = docs.select(block_of(F.col(key), blocks), F.col(key).cast("long").alias("key"),
                        F.struct(*others, F.lit(None).cast("boolean").alias("__row")).alias("rest"),
                        F.col(text).cast("binary").alias("data"))
    by_block = dealt.groupBy("block")
    shared = (by_block.applyInArrow(lambda table: _ask_anchors(table, length, blocks),
                                    "slice int, block int, keys binary, several binary")
              .groupBy("slice").applyInArrow(lambda table: _answer_anchors(table, length),
                                             "block int, slice int, shared binary"))
    sent = by_block.cogroup(shared.groupBy("block")).applyInArrow(
        lambda left, right: _send_pieces(left, right, length, _PIECE_SLICES * blocks),
        "slice int, block int, text binary, owners binary, anchors binary, sizes binary")
    earlier = sent.groupBy("slice").applyInArrow(
        lambda table: _answer_pieces(table, length), "block int, slice int, earlier binary")
    told = shared.withColumn("earlier", F.lit(None).cast("binary")).unionByName(
        earlier.withColumn("shared", F.lit(None).cast("binary")))
    schema = (T.StructType().add("key", "long").add("rest", dealt.schema["rest"].dataType)
              .add("runs", T.ArrayType(T.ArrayType(T.LongType()))).add("kept", "binary"))
    return by_block.cogroup(told.groupBy("block")).applyInArrow(
        lambda left, right: _cut(left, right, length, characters), schema).withColumnRenamed("key", key)


def without_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text",
                              length: int = LENGTH) -> DataFrame:
    """All rows of ``docs`` with repeated passages cut from their texts.

    A character of which only some bytes were removed goes altogether.
    """
    cut = repeated_passages(docs, key, text, length, characters=True)
    return cut.select(*(
        F.col("kept").cast("string").alias(c) if c == text
        else F.col(c) if c == key else F.col("rest")[c].alias(c) for c in docs.columns))


def repeated_passages_job(spark: SparkSession, root: str) -> DataFrame:
    """Per document: bytes, bytes and runs removed, and a digest of what remains."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    removed = F.aggregate("runs", F.lit(0).cast("long"), lambda n, run: n + run[1] - run[0])
    kept = F.coalesce("kept", F.lit(b""))
    return repeated_passages(docs).select(
        "doc_id", (F.octet_length(kept) + removed).alias("n_bytes"), removed.alias("n_removed"),
        F.size("runs").cast("long").alias("n_spans"), F.sha2(kept, 256).alias("kept_sha256"))
