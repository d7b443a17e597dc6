"""Remove repeated substrings: every byte inside a stretch of 100 that already occurred.

The suffixes that matter are sorted as in a suffix array: sampled splitters deal them to ranges
by their leading bytes, each range is sorted by a multikey quicksort, and neighbours are
compared, across the ends of ranges too. ``repeats`` explains which suffixes these are.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cartwheel.llm.common import map_batches
from cartwheel.llm.records import changes, signed
from cartwheel.llm.repeats import NO_ID, BYTE_SYMBOLS, Marks, Symbols, WindowSearch, covered, earlier, repeated_windows

LENGTH = 100


def _byte_symbols(text: bytes) -> np.ndarray:
    return BYTE_SYMBOLS[np.frombuffer(text, np.uint8)]


def search_for(length: int = LENGTH) -> WindowSearch:
    lead = min(16, length)

    def keys(symbols: Symbols, starts: np.ndarray) -> list[np.ndarray]:
        return [symbols.hashes(starts, starts + lead), symbols.hashes(starts, starts + length)]

    return WindowSearch(length, max(1, length * 2 // 5), _byte_symbols, True, keys)


def remove_repeats(docs: DataFrame, length: int = LENGTH, with_text: bool = False) -> DataFrame:
    """Per document: ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256``, and with ``with_text`` what is kept.

    A byte goes if a substring of ``length`` bytes around it also starts earlier: in a document with a smaller id,
    or further ahead in the same one. Null texts are empty, null ids come last, and repeated rows are one document.
    Texts under one id are taken in the order of their checksums. What is kept need not be valid UTF-8 any more.
    """
    search = search_for(length)

    def look(columns: list[np.ndarray], before: tuple | None, after: tuple | None) -> list:
        found = earlier(search, changes(columns[:2], before), columns[2], columns[3])
        return [signed(columns[2][found]), columns[3][found].astype(np.int64), np.ones(int(found.sum()), np.int32), np.ones(int(found.sum()), bool)]

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for row, (key, text) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())):
            marks = Marks.of(batch, row, text)
            kept, spans = text, 0
            if len(marks.position):
                gone = covered(search, len(text), marks)
                kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
                spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
            rows.append((None if key == NO_ID else key, len(text), len(text) - len(kept), spans, sha256(kept).hexdigest(), kept))
        columns = list(zip(*rows))[:6 if with_text else 5]
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                          ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"][:len(columns)])

    return map_batches(repeated_windows(docs, search, look), cut,
                       "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + (", kept binary" if with_text else ""))
