"""Remove passages of 50 words that already occurred in another document.

Suffixes are grouped by prefixes of different lengths: a range of their order ends wherever it
holds as many as fit in memory, after 12 words, 25 or all 50. The suffixes of a range form a
subtree, which is split level by level; nodes 50 words deep with leaves of several documents are
the repeated passages. ``repeats`` explains which suffixes need to be looked at.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cartwheel.llm.common import map_batches
from cartwheel.llm.records import changes, signed
from cartwheel.llm.repeats import NO_ID, Marks, Symbols, WindowSearch, covered, repeated_windows, word_symbols

LENGTH = 50


def search_for(length: int = LENGTH) -> WindowSearch:
    depths = sorted({max(1, length // 4), max(1, length // 2), length})

    def keys(symbols: Symbols, starts: np.ndarray) -> list[np.ndarray]:
        return [symbols.hashes(starts, starts + depth) for depth in depths]

    return WindowSearch(length, max(1, length // 5), word_symbols, False, keys)


def deep_leaves(levels: list[np.ndarray], docs: np.ndarray, before: tuple | None) -> np.ndarray:
    """Leaves under a node of full depth whose subtree also has a leaf of an earlier document.

    ``levels`` are the suffixes' prefixes by growing depth, in sorted order. A node is a run of equal
    prefixes; only nodes with several leaves have nodes of more depth that matter.
    """
    leaves = np.arange(len(docs))
    node = np.zeros(len(docs), np.int64)
    for depth in range(len(levels)):
        new = changes([level[leaves] for level in levels[:depth + 1]], before)
        node = np.cumsum(new)
        inner = np.bincount(node)[node] > 1
        if before is not None:
            inner |= node == 0            # goes on from the range before
        leaves, node = leaves[inner], node[inner]
        if not len(leaves):
            return leaves
    first = np.minimum.reduceat(docs[leaves], np.flatnonzero(np.diff(node, prepend=-1)))
    earliest = first[np.cumsum(np.diff(node, prepend=node[0]) != 0)]
    return leaves[(docs[leaves] > earliest) | (node == 0)]


def remove_passages(docs: DataFrame, length: int = LENGTH, with_text: bool = False) -> DataFrame:
    """Per document: ``n_words``, ``n_removed`` and ``kept_sha256``, and with ``with_text`` what is kept.

    A word goes if ``length`` words in a row around it also occur in a document with a smaller id. Kept words
    are joined by single spaces. Null texts have no words, null ids come last, and rows under one id do not
    count as earlier than each other.
    """
    search = search_for(length)

    def look(columns: list[np.ndarray], before: tuple | None, after: tuple | None) -> list:
        found = deep_leaves(columns[:-2], columns[-2], before)
        return [signed(columns[-2][found]), columns[-1][found].astype(np.int64), np.ones(len(found), np.int32), np.ones(len(found), bool)]

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for row, (key, text) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())):
            words = text.split()
            marks = Marks.of(batch, row, text)
            kept = words
            if len(marks.position):
                gone = covered(search, len(words), marks)
                kept = [words[i] for i in np.flatnonzero(~gone)]
            joined = b" ".join(kept)
            rows.append((None if key == NO_ID else key, len(words), len(words) - len(kept), sha256(joined).hexdigest(), joined.decode()))
        columns = list(zip(*rows))[:5 if with_text else 4]
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                          ["doc_id", "n_words", "n_removed", "kept_sha256", "kept"][:len(columns)])

    return map_batches(repeated_windows(docs, search, look), cut,
                       "doc_id long, n_words long, n_removed long, kept_sha256 string" + (", kept string" if with_text else ""))
