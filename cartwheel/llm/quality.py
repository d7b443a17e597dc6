"""Quality rules kept as a ledger: measure once, store failure bits, decide by policy.

``build_ledger`` reads every text once and stores, per document, its measurements
and one bit per failed rule. Choosing what to keep, changing a policy or asking what
one rule costs are then integer operations on the small ledger, without the texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from cartwheel.llm.common import map_batches

# Rules in bit order: bit i of ``failures`` is set when the i-th condition holds.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "too_many_symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "odd_word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
    "shouting": "100 * n_capitals > 60 * n_latin_letters",
}

# Policies by version: the rules a kept document must pass.
POLICIES = {
    "base": ("too_few_words", "repeated_words"),
    "strict": tuple(RULES),
}

_MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words",
             "n_capitals", "n_latin_letters")

_SPACE = b" \t\n\v\f\r"
_NOT_WORD_CHARS = _SPACE + bytes(range(0x80, 0xC0))  # separators, and UTF-8 continuation bytes
_CAPITALS = bytes(range(65, 91))
_LETTERS = _CAPITALS + bytes(range(97, 123))


def repeated_window_words(words: list[bytes], width: int = 3) -> int:
    """How many words lie in a window of ``width`` words that occurs at least twice."""
    n = len(words) - width + 1
    if n < 2:
        return 0
    index: dict[bytes, int] = {}
    codes = np.fromiter((index.setdefault(w, len(index)) for w in words), np.int64, len(words))
    names = codes[:n]
    for k in range(1, width):
        pairs = names * len(index) + codes[k:k + n]
        names = np.unique(pairs, return_inverse=True)[1] if k + 1 < width else pairs
    _, name, count = np.unique(names, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(count[name] > 1)
    marked = np.zeros(len(words), bool)
    for k in range(width):
        marked[starts + k] = True
    return int(marked.sum())


def measure_text(text: bytes | None) -> tuple[int, ...]:
    """The measurements of one UTF-8 text, in the order of the ledger's columns."""
    text = text or b""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text.translate(None, _NOT_WORD_CHARS)),
        len(text) - len(text.translate(None, b"#*$%&|<>")),
        len(lines),
        len(lines) - len(set(lines)),
        repeated_window_words(words),
        len(text) - len(text.translate(None, _CAPITALS)),
        len(text) - len(text.translate(None, _LETTERS)),
    )


def _measure_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    rows = np.array([measure_text(t) for t in batch.column(1).to_pylist()], np.int64)
    return pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c) for c in rows.T)],
                                      ["doc_id", *_MEASURES])


def build_ledger(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, its measurements, and ``failures``, one bit per failed rule.

    Null and empty texts have no words and fail ``too_few_words``. Repeated rows each
    get a row. Other columns of ``docs`` are ignored. An empty table gives an empty ledger.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    measured = map_batches(texts, _measure_batch, "doc_id long, " + ", ".join(f"{m} long" for m in _MEASURES))
    bits = [F.when(F.expr(rule), F.lit(1 << i).cast("long")).otherwise(F.lit(0).cast("long"))
            for i, rule in enumerate(RULES.values())]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measured.withColumn("failures", failures)


def policy_mask(policy: str) -> int:
    """The bits a document must not have under a policy."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def fails(policy: str):
    """Column: does the ledger row fail any rule of the policy?"""
    return F.col("failures").bitwiseAND(F.lit(policy_mask(policy)).cast("long")) != 0


def ablate_rules(ledger: DataFrame, policy: str = "strict") -> DataFrame:
    """What each rule of a policy costs: documents failing it, and documents it alone rejects.

    The ledger is first counted per distinct failure mask, so at most 2^rules rows
    are compared with the rules however large the corpus is.
    """
    spark = ledger.sparkSession
    mask = policy_mask(policy)
    masks = (ledger.groupBy(F.col("failures").bitwiseAND(F.lit(mask).cast("long")).alias("failed"))
             .agg(F.count("*").alias("n")))
    rules = spark.createDataFrame([(r, 1 << i) for i, r in enumerate(RULES) if mask >> i & 1], "rule string, bit long")
    hit = F.col("failed").bitwiseAND(F.col("bit")) != 0
    return (rules.join(F.broadcast(masks), hit, "left").groupBy("rule")
            .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n_failed"),
                 F.coalesce(F.sum(F.when(F.col("failed") == F.col("bit"), F.col("n"))), F.lit(0)).alias("n_only_this_rule")))


def keep_documents(docs: DataFrame, policy: str = "strict") -> DataFrame:
    """The ledger with ``base_failed`` and ``kept``: the verdict of a policy on every document."""
    return (build_ledger(docs)
            .withColumn("base_failed", fails("base"))
            .withColumn("kept", ~fails("base") & ~fails(policy)))
