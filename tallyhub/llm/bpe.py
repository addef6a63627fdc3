"""Byte-level BPE: texts to token ids with byte and character offsets, and back.

The tokenizers library works on characters, so each of the 256 bytes has a
printable character standing for it. The vocabulary is read from a file of
ranks (one base64 token and its rank per line).
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from tallyhub.llm.words import utf8
from tallyhub.sources.tables import table_path

#: Cuts a text into the pieces that are merged each on its own.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
RANKS_FILE = "byte_bpe_50k.tiktoken"

#: Cuts a text into parts that can be encoded alone and that repeat often: Latin
#: words, runs of ASCII marks and digits, and what lies between blanks otherwise.
#: Every cut is one that the split pattern makes too, and no part of a text takes
#: white space away from what the pattern sees after it.
_LATIN = "A-Za-zÀ-ÖØ-öø-ÿ"
_PARTS = re.compile(
    rf"[ \n\t\r]?[{_LATIN}]++(?![^\x00-\x7f])"
    rf"|(?:(?![ \n\t\r]?[{_LATIN}])[\x00-&(-@\[-`{{-~])++(?!'|[^\x00-\x7f])"
    r"|[ \n\t\r]?\S+|\s+(?!\S)|\s+")
#: Words that the split pattern leaves whole.
_WORD = re.compile(rf" ?[{_LATIN}]+")
#: White space that regular expression libraries don't agree on; such texts stay whole.
_RARE_SPACE = re.compile(r"[^\S \n\t\r]")

#: Encoded parts a worker remembers, in two halves of which the older one is dropped, and the longest.
_MEMO_PARTS, _MEMO_CHARS = 400_000, 64
#: Texts cut into words at a time; their words take many times the room of the texts.
_STEP_ROWS = 200


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself if printable, else one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def read_ranks(path: str) -> bytes:
    """The contents of a ranks file, to be sent to the executors (under 1 MB for 50,000 tokens)."""
    with open(path, "rb") as f:
        return f.read()


class ByteBpe:
    """Encodes and decodes with one vocabulary; holds a memo of words met before."""

    def __init__(self, ranks: bytes):
        lines = (line.split() for line in ranks.splitlines() if line.strip())
        by_token = {base64.b64decode(token): int(rank) for token, rank in lines}
        chars = byte_characters()
        as_text = {token: "".join(chars[b] for b in token) for token in by_token}
        ordered = sorted(by_token, key=by_token.__getitem__)
        merges = [(as_text[token[:cut]], as_text[token[cut:]])
                  for token in ordered for cut in range(1, len(token))
                  if token[:cut] in by_token and token[cut:] in by_token]
        self._tokenizer = Tokenizer(models.BPE(
            vocab={as_text[token]: rank for token, rank in by_token.items()}, merges=merges))
        self._tokenizer.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.Split(Regex(SPLIT_PATTERN), behavior="isolated"),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self._characters = {b: c for b, c in enumerate(chars) if c != chars[10]}  # line ends stay
        byte_of = {c: b for b, c in enumerate(chars)}
        self._bytes: dict[int, bytes] = {
            rank: bytes(byte_of[c] for c in text)
            for text, rank in self._tokenizer.get_vocab().items()}
        self.size = max(by_token.values()) + 1
        self._lengths = np.array([len(self._bytes.get(k, b"")) for k in range(self.size)], np.int64)
        self._memo: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}
        self._line_end = by_token[b"\n"]

    def _encode_new(self, parts: list[str]) -> Iterator[tuple[str, bytes]]:
        """Ids of each part.

        Plain words are merged directly. Other parts without line ends share one
        call, set apart by line ends.
        """
        words = [p for p in parts if _WORD.fullmatch(p)]
        merge = self._tokenizer.model.tokenize
        as_text = "\n".join(words).encode().decode("latin-1").translate(self._characters)
        for word, text in zip(words, as_text.split("\n")):
            ids = [token.id for token in merge(text)]
            yield word, pack(f"<{len(ids)}I", *ids)
        parts = list(set(parts).difference(words))
        single = [p for p in parts if "\n" not in p and not p[-1:].isspace() and not p[:2].isspace()]
        rest = list(set(parts).difference(single))
        if single:
            whole, = self._tokenizer.encode_batch_fast(["\n".join(single)], add_special_tokens=False)
            ids = np.array(whole.ids, "<u4")
            cuts = [-1, *np.flatnonzero(ids == self._line_end).tolist(), len(ids)]
            data = ids.tobytes()
            yield from zip(single, (data[4 * a + 4:4 * b] for a, b in zip(cuts, cuts[1:])), strict=True)
        encoded = self._tokenizer.encode_batch_fast(rest, add_special_tokens=False)
        yield from ((p, np.array(e.ids, "<u4").tobytes()) for p, e in zip(rest, encoded))

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        if len(self._memo) > _MEMO_PARTS // 2:  # words in use move on from the older half
            self._older, self._memo = self._memo, {}
        memo, older = self._memo, self._older
        found = [[text] if _RARE_SPACE.search(text) else _PARTS.findall(text) for text in texts]
        missing = set().union(*found).difference(memo)
        new = missing.difference(older)
        memo.update((part, older[part]) for part in missing.difference(new))
        new = list(new)
        memo.update(self._encode_new(new))
        ids = [b"".join(map(memo.__getitem__, parts)) for parts in found]
        for part in new:
            if len(part) > _MEMO_CHARS:
                del memo[part]
        return ids

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of a run of ids. Cut inside a character, its bytes come back as they are."""
        return b"".join(map(self._bytes.__getitem__, ids.tolist()))

    def decode_text(self, ids: np.ndarray) -> str:
        """Like ``decode``, as text; parts of characters become replacement marks."""
        return self.decode(ids).decode("utf-8", "replace")

    def offsets(self, ids: np.ndarray, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Byte and character positions at which each token of ``data`` starts.

        A token that starts inside a character has that character's position.
        """
        lengths = self._lengths[ids]
        starts = np.cumsum(lengths) - lengths
        character = np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80) - 1
        return starts, character[starts] if len(ids) else starts


@lru_cache(maxsize=2)
def shared_encoder(ranks: bytes) -> ByteBpe:
    """One encoder per worker process and vocabulary."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return ByteBpe(ranks)


def map_token_ids(docs: DataFrame, ranks_path: str, carry: list[str], text: str,
                  make: Callable[[ByteBpe, bytes, np.ndarray], tuple], fields: pa.Schema) -> DataFrame:
    """The ``carry`` columns and what ``make(encoder, data, ids)`` returns for each text."""
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    narrow = docs.select(*carry, utf8(text).alias("__data"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(ranks.value)
        for batch in (whole.slice(k, _STEP_ROWS) for whole in batches for k in range(0, len(whole), _STEP_ROWS)):
            data = batch.columns[-1].to_pylist()
            encoded = encoder.encode(d.decode() for d in data)
            rows = [make(encoder, d, np.frombuffer(ids, "<u4")) for d, ids in zip(data, encoded)]
            made = [pa.array(column, field.type) for column, field in
                    zip(zip(*rows) if rows else [()] * len(fields), fields)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], *made], names=[*batch.schema.names[:-1], *fields.names])

    schema = narrow.drop("__data").schema
    for field in from_arrow_schema(fields):
        schema.add(field)
    return narrow.mapInArrow(run, schema)


def _checked(encoder: ByteBpe, data: bytes, ids: np.ndarray) -> np.ndarray:
    """The ids, if they decode to the text that they stand for."""
    if encoder.decode(ids) != data:
        raise ValueError(f"token ids do not decode to their text, which begins with {data[:40]!r}")
    return ids.view("<i4")


def encode_documents(docs: DataFrame, ranks_path: str, key: str = "doc_id", text: str = "text",
                     offsets: bool = True) -> DataFrame:
    """Per row of ``docs``: ``key``, ``token_ids`` and, with ``offsets``, each token's byte and
    character start.

    NULL and empty texts have no tokens. Other columns are left out. Fails if the ids of a
    text don't decode to the same bytes.
    """
    numbers = pa.list_(pa.int32())
    fields = [("token_ids", numbers), ("byte_starts", numbers), ("char_starts", numbers)]
    return map_token_ids(
        docs, ranks_path, [key], text,
        lambda encoder, data, ids: (_checked(encoder, data, ids), *(encoder.offsets(ids, data) if offsets else ())),
        pa.schema(fields if offsets else fields[:1]))


def token_digests(docs: DataFrame, ranks_path: str, key: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """Per row of ``docs``: ``key``, the number of tokens and digests of ids and decoded bytes."""
    encoded = encode_documents(docs, ranks_path, key, text).select(key, "token_ids")
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(ranks.value)
        for batch in batches:
            column = batch.column(1)
            numbers, bounds = column.values.to_numpy().astype("<u4"), column.offsets.to_pylist()
            texts = [numbers[a:b] for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(ids) for ids in texts], pa.int64()),
                 pa.array([hashlib.sha256(ids.tobytes()).hexdigest() for ids in texts], pa.string()),
                 pa.array([hashlib.sha256(encoder.decode(ids)).hexdigest() for ids in texts], pa.string())],
                names=[key, "n_tokens", "ids_sha256", "decoded_sha256"])

    schema = (encoded.select(key).schema.add("n_tokens", "long").add("ids_sha256", "string")
              .add("decoded_sha256", "string"))
    return encoded.mapInArrow(run, schema)


def default_ranks() -> str:
    """The ranks file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


def token_digests_job(spark: SparkSession, root: str) -> DataFrame:
    """Encodes and decodes every text of ``documents``; returns counts and digests."""
    return token_digests(spark.read.parquet(table_path(root, "documents")), default_ranks())
