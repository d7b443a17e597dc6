"""Find every fixed-length window of symbols that occurs before, without sorting all windows.

Symbols are the bytes or the words of texts. Windows are first looked at in groups of
neighbours. All windows of a group share a core, and together they span its surroundings:

* If the surroundings of a group occur earlier, so do all its windows.
* If its core occurs nowhere else, none of them does.
* The windows of other groups are few. They go on in smaller groups, and at last one by one.

The first groups lie around anchors: each window holds a phrase whose hash is the smallest in
it, and equal windows have equal anchors. Nothing is dropped for being frequent, and no step
gathers all copies of anything in one task.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import blake2b
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from cartwheel.llm.common import stored
from cartwheel.llm.records import changes, compare_sorted, ordered, signed

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_CHUNK = 1 << 16          # symbols hashed at once, so that they stay in the processor's cache
_SHORT_WORD = 32          # bytes; the sums of different longer words can be equal modulo 2**64
_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_SMALL_GROUP = 8          # windows looked at together after those around an anchor
NO_ID = 2**63 - 1        # documents without an id come last
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, _INVERSE)):
            factors = np.full(max(n, 2 * _CHUNK), base, np.uint64)
            factors[0] = 1
            _powers[i] = np.multiply.accumulate(factors)
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers; one-to-one."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


BYTE_SYMBOLS = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


class Symbols:
    """Symbols of one or more documents in a row, with the hash of any stretch of them."""

    def __init__(self, values: np.ndarray):
        self.n = len(values)
        up, self._down = _power_tables(self.n + 1)
        self._sums = np.zeros(self.n + 1, np.uint64)
        np.cumsum(values * up[:self.n], out=self._sums[1:])

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._down[start])

    def all_hashes(self, length: int) -> np.ndarray:
        n = max(0, self.n - length + 1)
        return mix((self._sums[length:length + n] - self._sums[:n]) * self._down[:n])


def word_symbols(text: bytes) -> np.ndarray:
    """Hash of every word of a text, words being separated by ASCII white space.

    Long texts are read in pieces cut between words, so they take little more memory than their hashes.
    """
    found, start = [np.zeros(0, np.uint64)], 0
    while start < len(text):
        space = _SPACE.search(text, start + _CHUNK)
        end = space.start() if space else len(text)
        found.append(_hash_words(text[start:end]))
        start = end
    return np.concatenate(found)


def _hash_words(text: bytes) -> np.ndarray:
    data = np.frombuffer(text, np.uint8)
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = (data != 32) & ((data < 9) | (data > 13))
    edge = np.diff(inside)
    start, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    size = end - start
    short = size <= _SHORT_WORD
    if short.all():
        return Symbols(BYTE_SYMBOLS[data]).hashes(start, end)
    found = np.zeros(len(size), np.uint64)
    for i in np.flatnonzero(~short).tolist():
        found[i] = int.from_bytes(blake2b(text[start[i]:end[i]], digest_size=8).digest(), "little")
        inside[start[i] + 1:end[i] + 1] = 0
    stop = np.cumsum(size[short])
    found[short] = Symbols(BYTE_SYMBOLS[data[inside[1:-1] > 0]]).hashes(stop - size[short], stop)
    return found


def _sliding(values: np.ndarray, width: int, least) -> np.ndarray:
    """``least`` (np.minimum or np.maximum) of every ``width`` neighbouring values."""
    span = 1
    while 2 * span <= width:
        values = least(values[:-span], values[span:])
        span *= 2
    return least(values[:-(width - span)], values[width - span:]) if width > span else values


@dataclass(frozen=True)
class WindowSearch:
    """What to search for: windows of ``length`` symbols, by anchors of ``phrase`` symbols."""

    length: int
    phrase: int
    symbols: Callable[[bytes], np.ndarray]      # of a text
    within_document: bool                       # does an earlier start in the same document count?
    window_keys: Callable                       # (Symbols, window starts) -> key columns of windows

    @property
    def reach(self) -> int:
        """An anchor belongs to windows that start up to this many symbols before it."""
        return self.length - self.phrase

    def anchors(self, symbols: Symbols, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions and hashes of the anchors of documents lying at ``starts`` to ``ends``."""
        if symbols.n < self.length:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        phrases = symbols.all_hashes(self.phrase)
        lowest = _sliding(phrases, self.reach + 1, np.minimum)
        for end in ends.tolist():      # windows do not cross documents
            lowest[max(0, end - self.length + 1):end] = 0
        around = np.concatenate([np.zeros(self.reach, np.uint64), lowest, np.zeros(self.reach, np.uint64)])
        at = np.flatnonzero(phrases == _sliding(around, self.reach + 1, np.maximum))
        return at, phrases[at]


def _chunks(sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Runs of documents with about ``_CHUNK`` symbols together."""
    first, total = 0, 0
    for i, size in enumerate(sizes.tolist()):
        if total and total + size > _CHUNK:
            yield first, i
            first, total = i, 0
        total += size
    if first < len(sizes):
        yield first, len(sizes)


def _documents(search: WindowSearch, texts: list[bytes]) -> Iterator[tuple[int, int, Symbols, np.ndarray, np.ndarray]]:
    """Chunks of a batch's documents: first and last document, their symbols, and where each starts and ends."""
    for first, last in _chunks(np.array([len(t) for t in texts])):
        own = [search.symbols(t) for t in texts[first:last]]
        ends = np.cumsum([len(s) for s in own])
        yield first, last, Symbols(np.concatenate(own)), np.append(0, ends[:-1]), ends


def document_keys(docs: DataFrame, *more: Column) -> DataFrame:
    """``doc_key`` (the id, or the highest number for none), the UTF-8 bytes of ``text`` (null: none), and ``more``."""
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_key"),
                       F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"), *more)


def text_tag(text: bytes) -> int:
    """Tells texts under one id apart; the upper half of a position, whose lower half counts symbols."""
    return (crc32(text) >> 1) << 32


def _tag_of_text() -> Column:
    """The upper half of ``text_tag``. Joined with the id, it spreads texts without one over many keys."""
    return F.shiftright(F.crc32("text"), 1)


def _tag_of_mark() -> Column:
    return F.shiftright("position", 32)


def _group_records(search: WindowSearch, symbols: Symbols, first: np.ndarray, span: int, low: np.ndarray | int,
                   high: np.ndarray | int) -> list[np.ndarray]:
    """Hashes of the core and the surroundings of groups of ``span`` windows from ``first`` on, in documents from ``low`` to ``high``."""
    core = symbols.hashes(first + span - 1, first + search.length)
    start, end = np.maximum(low, first), np.minimum(high, first + span - 1 + search.length)
    around = symbols.hashes(start, end) + ((start - first) * 4096 + end - first).astype(np.uint64)
    return [core, mix(around)]


def _anchor_records(search: WindowSearch) -> Callable:
    """Records of the groups around all anchors."""
    def make(batch: pa.RecordBatch) -> list[np.ndarray]:
        texts, keys = batch.column(1).to_pylist(), ordered(batch.column(0).to_numpy())
        tags = np.array([text_tag(t) for t in texts], np.int64)
        found = [[np.zeros(0, np.uint64)] * 4]
        for first, _, symbols, starts, ends in _documents(search, texts):
            at, _ = search.anchors(symbols, starts, ends)
            own = np.searchsorted(ends, at, "right")
            found.append([*_group_records(search, symbols, at - search.reach, search.reach + 1, starts[own], ends[own]),
                          keys[first + own], (tags[first + own] + at - starts[own]).astype(np.uint64)])
        return [np.concatenate(c) for c in zip(*found)]

    return make


def earlier(search: WindowSearch, new: np.ndarray, docs: np.ndarray, position: np.ndarray) -> np.ndarray:
    """Which sorted records have an equal one that counts as earlier; ``new`` marks where another key begins.

    A key that goes on from the range before has its first document there, as ranges never split a document.
    Repeated rows give the same record several times, which is then no repeat of itself.
    """
    start = np.maximum.accumulate(np.where(new, np.arange(len(new)), -1))
    other = docs != docs[start]
    if search.within_document:
        other |= position != position[start]
    return (start < 0) | other


def _settle_groups(search: WindowSearch, span: int) -> Callable:
    """Keep groups whose surroundings occur earlier (settled), and those whose core occurs in other surroundings."""
    def look(columns: list[np.ndarray], before: tuple | None, after: tuple | None) -> list:
        core, around, docs, position = columns
        new_core, new_key = changes([core], before), changes([core, around], before)
        found = earlier(search, new_key, docs, position)
        run = np.cumsum(new_core)
        several = np.bincount(run, new_key & ~new_core, run[-1] + 1)[run] > 0
        if before is not None:
            several |= core == before[0]
        if after is not None:
            several |= core == after[0]
        keep = found | several
        return [signed(docs[keep]), position[keep].astype(np.int64), np.full(int(keep.sum()), span, np.int32), found[keep]]

    return look


@dataclass(frozen=True)
class Marks:
    """Groups of windows marked in one text, each by its last window's start (of anchors: their place)."""

    position: np.ndarray
    span: np.ndarray
    settled: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, row: int, text: bytes) -> Marks:
        lists = [batch.column(i)[row] for i in (2, 3, 4)]
        if not lists[0].is_valid:
            return cls(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool))
        position, span, settled = (x.values.to_numpy(zero_copy_only=False) for x in lists)
        own = position >> 32 << 32 == text_tag(text)
        return cls(position[own] & 0xFFFFFFFF, span[own].astype(np.int64), settled[own].astype(bool))

    def inside(self, size: int, of: np.ndarray, extra: int = 0) -> np.ndarray:
        """Which of ``size`` places lie in the groups chosen by ``of``, each reaching ``extra`` places further."""
        steps = np.zeros(size + 1, np.int64)
        np.add.at(steps, np.clip(self.position[of] - self.span[of] + 1, 0, size), 1)
        np.add.at(steps, np.minimum(size, self.position[of] + 1 + extra), -1)
        return np.cumsum(steps[:size]) > 0


def _marked(texts: DataFrame, marks: DataFrame) -> DataFrame:
    """Each text with the groups of windows marked in it, as three lists (null for none)."""
    by_doc = (marks.groupBy(F.col("doc_key").alias("key"), _tag_of_mark().alias("tag"))
              .agg(F.collect_list(F.struct("position", "span", "settled")).alias("marks")))
    return (texts.join(by_doc, (F.col("doc_key") == F.col("key")) & (_tag_of_text() == F.col("tag")), "left")
            .select("doc_key", "text", "marks.position", "marks.span", "marks.settled"))


def _open_windows(search: WindowSearch, symbols: Symbols, marks: Marks) -> tuple[np.ndarray, np.ndarray]:
    """Windows of a text that the groups so far leave open, and the ends of the smaller groups they belong to."""
    size = symbols.n - search.length + 1
    wide = marks.span == search.reach + 1
    starts = np.flatnonzero(marks.inside(size, wide & ~marks.settled) & ~marks.inside(size, marks.settled))
    phrases = symbols.all_hashes(search.phrase)
    anchor = np.zeros(len(starts), np.int64)
    for i in range(0, len(starts), 4096):
        some = starts[i:i + 4096]
        anchor[i:i + 4096] = some + phrases[some[:, None] + np.arange(search.reach + 1)].argmin(1)
    own = np.isin(anchor, marks.position[wide & ~marks.settled])
    starts, anchor = starts[own], anchor[own]
    last = anchor - (anchor - starts) // _SMALL_GROUP * _SMALL_GROUP
    if not wide.all():
        own = np.isin(last, marks.position[~wide & ~marks.settled])
        starts, last = starts[own], last[own]
    return starts, last


def _open_records(search: WindowSearch, width: int, single: bool) -> Callable:
    """Records of the small groups of open windows, or of the windows themselves."""
    def make(batch: pa.RecordBatch) -> list[np.ndarray]:
        keys, found = ordered(batch.column(0).to_numpy()), []
        for row, text in enumerate(batch.column(1).to_pylist()):
            marks = Marks.of(batch, row, text)
            if marks.settled.all():
                continue
            symbols = Symbols(search.symbols(text))
            at, last = _open_windows(search, symbols, marks)
            if not single:
                at = np.unique(last)
            hashes = search.window_keys(symbols, at) if single else _group_records(
                search, symbols, at - _SMALL_GROUP + 1, _SMALL_GROUP, 0, symbols.n)
            found.append([*hashes, np.full(len(at), keys[row]), (at + text_tag(text)).astype(np.uint64)])
        return [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.uint64)] * width

    return make


def repeated_windows(docs: DataFrame, search: WindowSearch, look: Callable) -> DataFrame:
    """All texts, with the groups of windows in them that occur earlier; read these with ``Marks.of``.

    ``look`` finds the windows that occur earlier among sorted ones, see ``compare_sorted``.
    """
    schema = "doc_key long, position long, span int, settled boolean"
    texts = document_keys(docs)

    def open_texts(marks: DataFrame, last: DataFrame) -> DataFrame:
        keys = last.where("not settled").select(F.col("doc_key").alias("open_key"), _tag_of_mark().alias("open_tag")).distinct()
        own = (F.col("doc_key") == F.col("open_key")) & (_tag_of_text() == F.col("open_tag"))
        return stored(_marked(texts.join(keys, own, "left_semi"), marks), "open-texts")

    wide = stored(compare_sorted(texts, _anchor_records(search), 4, _settle_groups(search, search.reach + 1), schema), "wide-groups")
    small = stored(compare_sorted(open_texts(wide, wide), _open_records(search, 4, False), 4,
                                  _settle_groups(search, _SMALL_GROUP), schema), "small-groups")
    width = len(search.window_keys(Symbols(np.zeros(search.length, np.uint64)), np.array([0]))) + 2
    single = stored(compare_sorted(open_texts(wide.unionByName(small), small), _open_records(search, width, True), width, look, schema), "windows")
    return _marked(texts, wide.unionByName(small).where("settled").unionByName(single))


def covered(search: WindowSearch, size: int, marks: Marks) -> np.ndarray:
    """Which of a document's symbols lie in the windows marked."""
    return marks.inside(size, np.ones(len(marks.position), bool), search.length - 1)
