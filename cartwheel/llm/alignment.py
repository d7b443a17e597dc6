"""Align the tokens of two tokenizers on the same texts, and count how often each pair of ids is linked.

Both tokenizers always end a token before a space that follows other text, so texts are aligned stretch by
stretch between such places, and each worker remembers the stretches it has seen. Within a stretch the character
offsets that both tokenizers report are the cuts; where characters take several bytes, or a tokenizer has spelled
one out byte by byte, the bytes that the tokens stand for place the cuts exactly.

The links between ids are stored once. How many documents hold a pair is then counted over all of them, and the
counts go back to the documents in slices of bounded size: the two vocabularies limit how many slices there can be.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer

from cartwheel.llm.common import map_batches, stored

PAIRS_PER_SLICE = 4_000_000    # counts of id pairs that a task holds at once, 9 bytes each
_TEXTS_AT_ONCE = 200
_MEMORY_BYTES = 160 << 20      # what the remembered stretches of a Python worker may take
_ENTRY_BYTES = 300             # what Python needs for one besides its contents
_PAIRS_AT_ONCE = 8_000_000     # links whose ids a task counts before it passes the counts on

_MARKS, _LETTERS = r"!-/:-@\[-^`{-~", "A-Za-z0-9\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u00FF"
# A word, marks, or else whatever reaches up to the next place where both tokenizers always cut.
_STRETCH = re.compile(rf" ?[{_LETTERS}]+(?=[ {_MARKS}])|[{_MARKS}]+(?= )|.+?(?:(?<=[{_LETTERS}])(?=[ {_MARKS}])|(?<=[{_MARKS}])(?= )|\Z)", re.DOTALL)
_CROSSING = re.compile(rf"[{_LETTERS}][{_MARKS}]|[^\u2581]\u2581")     # pieces that would span such a place
_LINKED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links binary"
_ID_BITS = np.uint32(17)       # of a remembered token's number; the rest is how many bytes it stands for


def _byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: itself if printable, else one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


def _follows_space(stretch: str) -> bool:
    """Whether text follows the stretch's first space, so that b can put this space itself; it adds none to no text."""
    return len(stretch) > 1 and stretch[0] == " "


class Aligner:
    """Aligns texts between a byte-level BPE (a) and a sentencepiece model (b)."""

    def __init__(self, path_a: str, path_b: str):
        self._a = Tokenizer.from_file(path_a)
        self._a.encode_special_tokens = True        # names of special tokens in a text are plain text
        self._b = sentencepiece.SentencePieceProcessor(model_file=path_b)
        letters = _byte_letters()
        self._bytes_a = {i: bytes(letters[c] for c in piece) if all(c in letters for c in piece) else piece.encode()
                         for piece, i in self._a.get_vocab().items()}
        self.size_b = self._b.get_piece_size()
        self._bytes_b = [bytes([int(piece[3:5], 16)]) if self._b.is_byte(i) else piece.replace("▁", " ").encode()
                         for i, piece in enumerate(map(self._b.id_to_piece, range(self.size_b)))]
        named = lambda i: self._b.is_byte(i) or self._b.is_control(i) or self._b.is_unknown(i)
        self._splits = not any(_CROSSING.search(self._b.id_to_piece(i)) for i in range(self.size_b) if not named(i))
        width = len(str(max(len(self._bytes_a), self.size_b))) + 1
        self._texts = {mark: np.array([f"{i}{mark}" for i in range(max(self._bytes_a) + self.size_b)], f"S{width}") for mark in ",|;"}
        self._known: dict[str, tuple | None] = {}
        self._older: dict[str, tuple | None] = {}      # remembered before; those still in use move to the newer ones
        self._size = 0

    def _tokens(self, stretch: str, encoding, pieces: list) -> tuple[bytes, bytes] | None:
        """The tokens of both, each with the number of bytes it stands for; None if they don't add up to the stretch."""
        ids_a, ids_b = encoding.ids, [p.id for p in pieces]
        parts_a, parts_b = [self._bytes_a[i] for i in ids_a], [self._bytes_b[i] for i in ids_b]
        data = stretch.encode()
        if b"".join(parts_a) != data or b"".join(parts_b) != data:
            return None
        if len(data) == len(stretch) and _follows_space(stretch):  # one byte a character: the reported offsets are exact
            sizes_a = [end - start for start, end in encoding.offsets]
            sizes_b = [p.end - p.begin for p in pieces]
            sizes_b[0] += 1                                      # b has put the first space itself
        else:
            sizes_a, sizes_b = map(len, parts_a), map(len, parts_b)
        return tuple(np.array([size << int(_ID_BITS) | i for size, i in zip(sizes, ids)], np.uint32).tobytes()
                     for sizes, ids in ((sizes_a, ids_a), (sizes_b, ids_b)))

    def _look_up(self, stretches: set[str]) -> dict[str, tuple | None]:
        found = {s: self._older[s] for s in stretches if s in self._older}
        new = [s for s in stretches if s not in found]
        if new:
            # b starts every text with a space; behind a line feed, which it spells as a byte, it adds nothing more
            protos = self._b.encode([s[1:] if _follows_space(s) else "\n" + s for s in new], return_type="proto", num_threads=1)
            found.update((s, self._tokens(s, a, b.pieces if _follows_space(s) else b.pieces[2:]))
                         for s, a, b in zip(new, self._a.encode_batch(new, add_special_tokens=False), protos))
        return found

    def _remembered(self, texts: list[str]) -> list[tuple[bytes, bytes] | None]:
        """The tokens of whole texts, put together from those of their stretches."""
        split = [_STRETCH.findall(t) if self._splits else [t] for t in texts]
        found = self._look_up({s for stretches in split for s in stretches if s not in self._known})
        self._known.update(found)
        self._size += sum(_ENTRY_BYTES + len(s) + len(k[0]) + len(k[1]) for s, k in found.items() if k)
        out = []
        for stretches in split:
            parts = [self._known[s] for s in stretches]
            out.append(None if None in parts else (b"".join([a for a, _ in parts]), b"".join([b for _, b in parts])))
        if self._size > _MEMORY_BYTES // 2:
            self._known, self._older, self._size = {}, self._known, 0
        return out

    def align(self, texts: list[str | None]) -> Iterator[tuple]:
        """For each text with a space before it: tokens of a and b, groups, links, digest of the groups, links as pairs."""
        tokens = iter(self._remembered([" " + t for t in texts if t]))
        for text in texts:
            both = next(tokens) if text else None
            yield self._groups(*(np.frombuffer(t, np.uint32) for t in both)) if both else (0, 0, 0, 0, "", b"")

    def _groups(self, a: np.ndarray, b: np.ndarray) -> tuple:
        mask = np.uint32((1 << int(_ID_BITS)) - 1)
        ends_a, ends_b = np.cumsum(a >> _ID_BITS, dtype=np.int64), np.cumsum(b >> _ID_BITS, dtype=np.int64)
        a, b = (a & mask).astype(np.int64), (b & mask).astype(np.int64)
        last_a, last_b = np.isin(ends_a, ends_b, assume_unique=True), np.isin(ends_b, ends_a, assume_unique=True)
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        size_a, size_b = np.bincount(group_a), np.bincount(group_b)
        first_b = np.cumsum(size_b) - size_b
        partners = size_b[group_a]                        # each token of a is linked to all of b in its group
        step = np.arange(partners.sum()) - np.repeat(np.cumsum(partners) - partners, partners)
        links = np.repeat(a * self.size_b, partners) + b[np.repeat(first_b[group_a], partners) + step]
        written = np.empty(len(a) + len(b), self._texts[","].dtype)
        written[np.arange(len(a)) + first_b[group_a]] = np.where(last_a, self._texts["|"][a], self._texts[","][a])
        written[np.arange(len(b)) + np.cumsum(size_a)[group_b]] = np.where(last_b, self._texts[";"][b], self._texts[","][b])
        digest = hashlib.sha256(written.tobytes().translate(None, b"\0")[:-1]).hexdigest()
        return len(a), len(b), len(size_a), len(links), digest, np.sort(links.astype("<u4")).tobytes()


@lru_cache(maxsize=2)
def aligner(path_a: str, path_b: str) -> Aligner:
    """One aligner per pair of files and Python worker, so that tasks share its memory."""
    return Aligner(path_a, path_b)


def link_tokens(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """Each document's numbers of tokens, groups and links, a digest of its groups, and its links as sorted id pairs.

    A pair is one unsigned 32-bit number: a's id times the size of b's vocabulary, plus b's id.
    """
    names = [c.split()[0] for c in _LINKED.split(", ")]

    def link(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for some in (batch.slice(i, _TEXTS_AT_ONCE) for i in range(0, batch.num_rows, _TEXTS_AT_ONCE)):
            found = aligner(path_a, path_b).align(some.column(1).to_pylist())
            rows.extend((doc_id, *figures) for doc_id, figures in zip(some.column(0).to_pylist(), found))
        types = [pa.int64()] * 5 + [pa.string(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return map_batches(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), link, _LINKED)


def count_pairs(linked: DataFrame) -> DataFrame:
    """How many documents hold each pair of ids linked."""
    def counted(held: list[np.ndarray]) -> pa.RecordBatch:
        pairs, counts = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int64)), pa.array(counts)], ["pair", "n_docs"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for links in batch.column(0).to_pylist():
                links = np.frombuffer(links, "<u4")
                if len(links):
                    held.append(links[np.append(True, links[1:] != links[:-1])])
                    size += len(held[-1])
                if size > _PAIRS_AT_ONCE:
                    yield counted(held)
                    held, size = [], 0
        if held:
            yield counted(held)

    return linked.select("links").mapInArrow(count, "pair long, n_docs long").groupBy("pair").agg(F.sum("n_docs").alias("n_docs"))


def weigh_links(linked: DataFrame, counts: DataFrame, size_b: int, pairs_per_slice: int = PAIRS_PER_SLICE) -> DataFrame:
    """Each row's ``n_best`` and ``count_sum``, from the counts of its pairs."""
    spark = linked.sparkSession
    id_a = F.floor(F.col("pair") / size_b)
    best = counts.groupBy(id_a.alias("id_a")).agg(F.max("n_docs").alias("most"))
    rated = stored(counts.join(best, id_a == F.col("id_a")).select("pair", "n_docs", (F.col("n_docs") == F.col("most")).alias("best")), "pair-counts")
    n_slices = max(1, -(-rated.count() // pairs_per_slice))
    cuts = rated.approxQuantile("pair", [i / n_slices for i in range(1, n_slices)], 0.1 / n_slices) if n_slices > 1 else []
    names = [f.name for f in linked.schema if f.name != "links"]

    def weighed(low: int, high: int) -> DataFrame:
        table = rated.where((F.col("pair") >= low) & (F.col("pair") < high)).toArrow().sort_by("pair")
        sent = spark.sparkContext.broadcast((table["pair"].to_numpy().astype(np.uint32), table["n_docs"].to_numpy(), table["best"].to_numpy()))

        def weigh(batch: pa.RecordBatch) -> pa.RecordBatch:
            pairs, n_docs, is_best = sent.value
            rows = []
            for links in batch.column(batch.num_columns - 1).to_pylist():
                links = np.frombuffer(links, "<u4")
                links = links[np.searchsorted(links, low):np.searchsorted(links, high)]
                at = np.searchsorted(pairs, links)
                rows.append((int(is_best[at].sum()), int(n_docs[at].sum())) if len(links) else (0, 0))
            return pa.RecordBatch.from_arrays([*batch.columns[:-1], *map(pa.array, zip(*rows))], [*names, "n_best", "count_sum"])

        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in linked.schema if f.name != "links")
        return map_batches(linked.select(*names, "links"), weigh, f"{columns}, n_best long, count_sum long")

    bounds = [0, *map(int, cuts), 2**32]
    slices = [weighed(low, high) for low, high in zip(bounds, bounds[1:])]
    if len(slices) == 1:
        return slices[0]
    total = slices[0]
    for more in slices[1:]:
        total = total.unionByName(more)
    return total.groupBy(*names).agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def align_documents(docs: DataFrame, path_a: str | None = None, path_b: str | None = None,
                    pairs_per_slice: int = PAIRS_PER_SLICE) -> DataFrame:
    """How the tokens of two tokenizers lie on each other in every document.

    Groups are the shortest runs of tokens of both that cover the same bytes; every token of one is linked to every
    token of the other in its group. ``n_best`` counts the links to the id that most documents link with the first
    tokenizer's id, ties included, and ``count_sum`` adds up how many documents hold each link's ids. Rows keep
    their number: repeated rows count as documents of their own. A text that is null, empty or not given back
    exactly by both tokenizers has no tokens: zeros and an empty digest.

    Paths default to ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR names.
    """
    path_a = path_a or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path_b = path_b or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    size_b = sentencepiece.SentencePieceProcessor(model_file=path_b).get_piece_size()
    linked = stored(link_tokens(docs, path_a, path_b).withColumn("_row", F.monotonically_increasing_id()), "links")
    weighed = weigh_links(linked, count_pairs(linked), size_b, pairs_per_slice)
    return weighed.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
