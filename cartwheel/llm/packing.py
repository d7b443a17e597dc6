"""Pack documents into fixed-length training sequences with little padding.

Documents are tokenized and cut at the window length; what remains of each is packed by
minimum bin slack: the longest remainder opens a sequence, and a subset-sum search over the
lengths still in stock, kept as bits of one integer, finds the multiset that fills the rest
of the window best. The same fill is used again as long as its lengths last. Where long remainders
leave windows underfull, they are cut once more, at half a window.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from cartwheel.llm.common import map_batches, stored
from cartwheel.llm.tokens import word_encoder

WINDOW = 2048
END_OF_DOCUMENT = 1
TEXTS_AT_ONCE = 200         # encoded together, so that memory follows a few texts and not an Arrow batch
PIECES_PER_GROUP = 50_000   # packed together in one task; a larger table has more groups

_PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
_HALVES = "half_crc32 long, rest_crc32 long"   # checksums of a piece's first half window and of what follows it


def cut_documents(docs: DataFrame, tokenizer_path: str, window: int = WINDOW, with_ids: bool = False) -> DataFrame:
    """Tokenize every document, end it with one id, and cut it into pieces of at most ``window`` ids.

    Null texts count as empty: one piece with the end id. Repeated rows are cut one by one.
    ``with_ids`` adds the pieces' ids as little-endian unsigned 32-bit numbers.
    """
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
    names = [c.split()[0] for c in f"{_PIECE}, {_HALVES}, ids binary".split(", ")][:8 if with_ids else 7]

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for some in (batch.slice(i, TEXTS_AT_ONCE) for i in range(0, batch.num_rows, TEXTS_AT_ONCE)):
            encoded = word_encoder(tokenizer_path).encode([t or b"" for t in some.column(1).to_pylist()])
            for doc_id, ids in zip(some.column(0).to_pylist(), encoded):
                ids += end
                total = len(ids) // 4
                for start in range(0, total, window):
                    piece = ids[4 * start:4 * (start + window)]
                    rows.append((doc_id, start, len(piece) // 4, zlib.crc32(piece), total,
                                 zlib.crc32(piece[:2 * window]), zlib.crc32(piece[2 * window:]), piece if with_ids else None))
        return pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if n == "ids" else pa.int64()) for n, c in zip(names, zip(*rows))], names)

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return map_batches(texts, cut, f"{_PIECE}, {_HALVES}" + (", ids binary" if with_ids else ""))


def best_fill(stock: np.ndarray, room: int) -> list[int]:
    """Lengths in stock whose sum comes closest to ``room`` without exceeding it.

    Bit s of ``sums`` says that some multiset of the lengths seen so far adds up to s. Each copy of
    a length adds one step; going back through the steps recovers the copies that were used.
    """
    sums, keep, steps = 1, (1 << (room + 1)) - 1, []
    for length in np.flatnonzero(stock[:room + 1])[::-1].tolist():
        for _ in range(min(int(stock[length]), room // length)):
            more = sums | (sums << length) & keep
            if more == sums:
                break
            steps.append((length, sums))
            sums = more
            if sums >> room:
                break
        if sums >> room:
            break
    left, fill = sums.bit_length() - 1, []
    for length, before in reversed(steps):
        if not before >> left & 1:
            fill.append(length)
            left -= length
    return fill


def pack_lengths(lengths: np.ndarray, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, by minimum bin slack."""
    order = np.argsort(lengths, kind="stable")
    stock = np.bincount(lengths, minlength=window + 1)
    next_of = np.cumsum(stock) - stock      # the next unused piece of each length, in ``order``
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    number, longest = 0, window
    while True:
        while longest and not stock[longest]:
            longest -= 1
        if not longest:
            return sequence, offset
        stock[longest] -= 1
        fill = [longest, *best_fill(stock, window - longest)]
        stock[longest] += 1
        used = np.bincount(fill, minlength=window + 1)
        kinds = np.flatnonzero(used)
        for _ in range(int((stock[kinds] // used[kinds]).min())):
            at = 0
            for length in fill:
                piece = order[next_of[length]]
                next_of[length] += 1
                sequence[piece], offset[piece] = number, at
                at += length
            stock -= used
            number += 1


def cut_and_pack(pieces: pa.Table, window: int = WINDOW) -> pa.Table:
    """Pack pieces; halve the long ones of sequences with more than 1/64 of padding, and pack those again."""
    sequence, offset = pack_lengths(pieces["length"].to_numpy(), window)
    filled = np.bincount(sequence, pieces["length"].to_numpy())
    loose = (filled < window * 63 / 64)[sequence]
    long = loose & (pieces["length"].to_numpy() > window // 2)
    names = [c.split()[0] for c in _PIECE.split(", ")]
    done = pieces.select(names).append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))
    if not long.any():
        return done
    whole, halved = pieces.filter(pa.array(loose & ~long)).select(names), pieces.filter(pa.array(long))
    half = pa.array(np.full(len(halved), window // 2))
    first = pa.table([halved["doc_id"], halved["start"], half, halved["half_crc32"], halved["doc_tokens"]], names)
    rest = pa.table([halved["doc_id"], pc.add(halved["start"], half), pc.subtract(halved["length"], half), halved["rest_crc32"], halved["doc_tokens"]], names)
    again = pa.concat_tables([whole, first, rest])
    sequence, offset = pack_lengths(again["length"].to_numpy(), window)
    again = again.append_column("sequence_id", pa.array(sequence + len(filled))).append_column("offset", pa.array(offset))
    return pa.concat_tables([done.filter(pa.array(~loose)), again])


def pack_pieces(pieces: DataFrame, window: int = WINDOW, pieces_per_group: int = PIECES_PER_GROUP) -> DataFrame:
    """Give every piece its ``sequence_id`` and ``offset``.

    Pieces are dealt by hash to groups of bounded size, which are packed independently.
    """
    groups = max(1, -(-pieces.count() // pieces_per_group))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        rows = pa.Table.from_batches(batches).sort_by([(c, "ascending") for c in ("doc_id", "start", "ids_crc32")])
        packed = cut_and_pack(rows, window)
        packed = packed.set_column(5, "sequence_id", pc.add(packed["sequence_id"], rows["_group"][0].as_py() << 32))
        yield from packed.combine_chunks().to_batches(max_chunksize=10_000)

    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32", "doc_tokens"), F.lit(groups)).cast("int"))
    return dealt.repartitionById(groups, F.col("_group")).mapInArrow(pack, f"{_PIECE}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, window: int = WINDOW) -> DataFrame:
    """Every document's pieces with their places in sequences of at most ``window`` tokens.

    ``tokenizer_path`` defaults to the file ``word_bpe_49k.json`` in the folder TOKENIZER_DIR names.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_pieces(stored(cut_documents(docs, path, window), "pieces"), window)
