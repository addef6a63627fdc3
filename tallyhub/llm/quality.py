"""Quality rules kept as a ledger of bits, and policies that read the ledger.

Every rule is evaluated once per document. The ledger stores the measurements
and one ``failures`` number whose bit *i* is set when rule *i* failed. A policy
is a named mask of rules: a document passes when it failed none of them. New
policies, and the question how many documents each rule alone removes, are
answered from the ledger without reading a text again.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhub.llm.words import utf8, words_of
from tallyhub.sources.tables import table_path

SYMBOLS = b"#*$%&|<>"
WINDOW = 8
_ODD = np.uint64(0x9E3779B97F4A7C15)

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines",
            "n_repeat_words", "n_upper_words", "n_echo_words")


@dataclass(frozen=True)
class Rule:
    """``failed`` is a condition over the struct of measurements; ``bit`` never changes."""
    bit: int
    name: str
    failed: Callable[[Column], Column]


RULES = (
    Rule(0, "too_few_words", lambda m: m.n_words < 20),
    Rule(1, "repeated_windows", lambda m: 100 * m.n_repeat_words > 30 * m.n_words),
    Rule(2, "symbols", lambda m: 10 * m.n_symbols > 2 * m.n_words),
    Rule(3, "repeated_lines", lambda m: 100 * m.n_dup_lines > 60 * m.n_lines),
    Rule(4, "shouting", lambda m: 100 * m.n_upper_words > 40 * m.n_words),
    Rule(5, "echoed_words", lambda m: 100 * m.n_echo_words > 20 * m.n_words),
    Rule(6, "word_length", lambda m: ~m.word_chars.between(2 * m.n_words, 15 * m.n_words)),
)

#: Version of a policy -> the rules it applies.
POLICIES = {
    "base": ("too_few_words", "repeated_windows"),
    "v1": tuple(r.name for r in RULES),
}


def policy_mask(names: tuple[str, ...], rules: tuple[Rule, ...] = RULES) -> int:
    """The bits of the named rules; an unknown name is an error."""
    bits = {r.name: r.bit for r in rules}
    return sum(1 << bits[name] for name in set(names))


def repeat_words(words: list[bytes], width: int = WINDOW) -> int:
    """Words inside windows of ``width`` words that occur at least twice in ``words``.

    Window hashes find the candidates; the words themselves decide.
    """
    n = len(words) - width + 1
    if n < 2:
        return 0
    each = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    window = each[:n].copy()
    for k in range(1, width):
        window *= _ODD
        window += each[k:k + n]
    ordered = np.sort(window)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    at = np.flatnonzero(np.isin(window, twice)).tolist()
    texts = [tuple(words[i:i + width]) for i in at]
    found = Counter(texts)
    change = np.zeros(len(words) + 1, np.int32)
    for i, text in zip(at, texts):
        if found[text] > 1:
            change[i] += 1
            change[i + width] -= 1
    return int(np.count_nonzero(np.cumsum(change)))


def measure(data: bytes) -> tuple[int, ...]:
    """The values of ``MEASURES`` for one text in UTF-8."""
    words = words_of(data)
    lines = [line for line in data.split(b"\n") if line.strip()]
    upper = sum(map(bytes.isupper, words))
    echoes = sum(map(bytes.__eq__, words, words[1:]))
    letters = b"".join(words)
    chars = len(letters) if letters.isascii() else len(letters.decode())
    return (len(words), chars, len(data) - len(data.translate(None, SYMBOLS)), len(lines),
            len(lines) - len(set(lines)), repeat_words(words), upper, echoes)


def _measure_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replaces the last column, texts in UTF-8, by the struct of their measurements."""
    kind = pa.struct([(name, pa.int64()) for name in MEASURES])
    for batch in batches:
        rows = [dict(zip(MEASURES, measure(data.as_py()))) for data in batch.columns[-1]]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:-1], pa.array(rows, kind)], names=batch.schema.names)


def with_ledger(docs: DataFrame, text: str = "text", carry: list[str] | None = None,
                rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The ``carry`` columns of ``docs`` (default: all) and a struct column ``ledger``.

    ``ledger`` holds the measurements and the ``failures`` bits; it replaces a
    column of that name. NULL and empty texts have no words and fail the rules
    that ask for some. Repeated rows are measured each.
    """
    kept = [c for c in (docs.columns if carry is None else carry) if c != "ledger"]
    narrow = docs.select(*kept, utf8(text).alias("ledger"))
    schema = T.StructType([f for f in narrow.schema.fields[:-1]])
    schema.add("ledger", T.StructType([T.StructField(m, T.LongType()) for m in MEASURES]))
    measured = narrow.mapInArrow(_measure_batches, schema)
    failures = F.lit(0).cast("long")
    for rule in rules:
        failed = rule.failed(F.col("ledger"))
        failures = failures.bitwiseOR(F.when(failed, 1 << rule.bit).otherwise(0).cast("long"))
    return measured.withColumn("ledger", F.col("ledger").withField("failures", failures))


def passes(names: tuple[str, ...], rules: tuple[Rule, ...] = RULES) -> Column:
    """True where the ledger shows no failure of the policy's rules."""
    mask = F.lit(policy_mask(names, rules)).cast("long")
    return F.col("ledger.failures").bitwiseAND(mask) == 0


def ablation(ledger: DataFrame, policies: dict[str, tuple[str, ...]] | None = None,
             rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Per policy and rule: documents that failed the rule, and that only it removes.

    The ledger is first counted by its distinct ``failures`` values, of which
    there are few, so the answer costs one small aggregation.
    """
    spark = ledger.sparkSession
    rows = [(version, rule.name, policy_mask(names, rules), 1 << rule.bit)
            for version, names in (policies or POLICIES).items()
            for rule in rules if rule.name in names]
    asked = spark.createDataFrame(rows, "policy string, rule string, mask long, bit long")
    counted = ledger.groupBy(F.col("ledger.failures").alias("failures")).agg(F.count("*").alias("docs"))
    seen = F.col("failures").bitwiseAND(F.col("mask"))
    return (counted.join(asked, F.col("failures").bitwiseAND(F.col("bit")) != 0)
            .groupBy("policy", "rule")
            .agg(F.sum("docs").alias("failed"),
                 F.sum(F.when(seen == F.col("bit"), F.col("docs")).otherwise(0)).alias("only_this")))


def keep_good_documents(docs: DataFrame, policy: str = "v1", text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text passes the policy, as they were."""
    return with_ledger(docs, text).where(passes(POLICIES[policy])).select(*docs.columns)


def quality_ledger_job(spark: SparkSession, root: str) -> DataFrame:
    """The ledger of ``documents`` with the verdicts of the base and the current policy."""
    docs = spark.read.parquet(table_path(root, "documents"))
    return with_ledger(docs, carry=["doc_id"]).select(
        "doc_id", "ledger.n_words", "ledger.word_chars", "ledger.n_symbols", "ledger.n_dup_lines",
        "ledger.n_repeat_words", (~passes(POLICIES["base"])).alias("base_failed"),
        passes(POLICIES["v1"]).alias("kept"), "ledger.failures", "ledger.n_lines",
        "ledger.n_upper_words", "ledger.n_echo_words")
