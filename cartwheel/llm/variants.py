"""Group spelling variants: words of a corpus that differ by one character from a much more frequent word.

Each word's possible neighbours are tried against a small set of Bloom filters that every task holds, one for
each word length. Hashes of edited words follow from the word's own hash, so no edited word is written out.
What passes the filters goes, as two hashes, to an exact join with the vocabulary. Only deletions and
replacements are tried: a word that lacks a letter is found from the longer one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from cartwheel.llm.common import map_batches, stored

WORD = r"[A-Za-z\u00C0-\u00FF]+"
LEAST_LETTERS = 7
LEAST_COUNT = 2
MUCH_MORE = 10                  # a word's form is at least so many times as frequent
FILTER_BYTES = 64 << 20         # all filters together, at most; a vocabulary beyond that has more false positives, which the join removes
_BITS_PER_WORD = 16
_LONGEST_SHARD = 64             # words of this length and above share a filter
_LETTERS_AT_ONCE = 20_000       # letters whose replacements are tried together

_ALPHABET = np.array([*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)], np.uint8)


def corpus_words(docs: DataFrame) -> DataFrame:
    """One row per occurrence of a word in the whole texts: ``doc_id`` and ``word``, in lower case (A-Z only)."""
    words = docs.select(F.col("doc_id").cast("long"), F.explode(F.regexp_extract_all(F.col("text").cast("string"), F.lit(WORD), 0)).alias("word"))
    return words.withColumn("word", F.translate("word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


@lru_cache(maxsize=1)
def _letter_values() -> np.ndarray:
    return np.random.default_rng(17).integers(0, 2**64, 256, np.uint64)


def _place_values(length: int) -> np.ndarray:
    """One odd factor per position, the same in every process."""
    at = np.arange(1, length + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    at = (at ^ (at >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    at = (at ^ (at >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return (at ^ (at >> np.uint64(31))) | np.uint64(1)


def _mixed(sums: np.ndarray) -> np.ndarray:
    sums = (sums ^ (sums >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return sums ^ (sums >> np.uint64(32))


def _by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions in ``words`` and code points of the words of each length."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for length in np.unique(lengths).tolist():
        at = np.flatnonzero(lengths == length)
        yield at, np.frombuffer("".join([words[i] for i in at]).encode("latin-1"), np.uint8).reshape(len(at), length)


def hash_words(words: list[str]) -> np.ndarray:
    """A 64-bit hash of each word: the sum of a value per letter times a factor per position."""
    out = np.empty(len(words), np.uint64)
    for at, letters in _by_length(words):
        out[at] = _mixed((_letter_values()[letters] * _place_values(letters.shape[1])).sum(1, dtype=np.uint64))
    return out


def _bits(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit block of a filter that each hash belongs to, and the five bits it needs there."""
    bits = np.zeros(len(hashes), np.uint64)
    for k in range(5):
        bits |= np.uint64(1) << ((hashes >> np.uint64(6 * k)) & np.uint64(63))
    return ((hashes >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int64), bits


def _edits(letters: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Words of one length with a letter less, or replaced by a later one: their length, whose edits they are, and hashes."""
    n, length = letters.shape
    values, places = _letter_values()[letters], _place_values(length)
    terms = values * places
    before = np.cumsum(terms, 1, dtype=np.uint64)
    moved = np.zeros((n, length + 1), np.uint64)              # what follows a letter, as it counts when that letter is gone
    moved[:, 1:length] = np.cumsum((values[:, 1:] * places[:-1])[:, ::-1], 1, dtype=np.uint64)[:, ::-1]
    yield length - 1, np.repeat(np.arange(n), length), _mixed((before - terms + moved[:, 1:]).ravel())
    for start in range(0, n * length, _LETTERS_AT_ONCE):
        old = letters.ravel()[start:start + _LETTERS_AT_ONCE]
        at, new = np.nonzero(_ALPHABET > old[:, None])
        change = _letter_values()[_ALPHABET[new]] - _letter_values()[old[at]]
        at += start
        yield length, at // length, _mixed(before[at // length, -1] + change * places[at % length])


def _shard(length):
    return np.minimum(length, _LONGEST_SHARD) if isinstance(length, int) else F.least(length, F.lit(_LONGEST_SHARD))


def hash_vocabulary(words: DataFrame) -> DataFrame:
    """Words long and frequent enough, with ``n``, their occurrences, and ``hash``."""
    counts = (words.where(F.length("word") >= LEAST_LETTERS).groupBy("word").agg(F.count("*").alias("n"))
              .where((F.col("n") >= LEAST_COUNT) & F.col("word").rlike("^[a-z\u00C0-\u00FF]+$")))
    return map_batches(counts, lambda b: b.append_column("hash", pa.array(hash_words(b.column(0).to_pylist()).view(np.int64))),
                       "word string, n long, hash long")


def build_filters(vocabulary: DataFrame, filter_bytes: int = FILTER_BYTES) -> dict[int, np.ndarray]:
    """A Bloom filter of 64-bit blocks for the words of each length; each word sets up to five bits of one block."""
    hashed = vocabulary.select(_shard(F.length("word")).alias("shard"), "hash")
    sizes = {r["shard"]: r["n"] for r in hashed.groupBy("shard").agg(F.count("*").alias("n")).collect()}
    bits_per_word = min(_BITS_PER_WORD, 8 * filter_bytes / max(1, sum(sizes.values())))
    filters = {shard: np.zeros(int(n * bits_per_word) // 64 + 1, np.uint64) for shard, n in sizes.items()}
    if not filters:
        return filters
    blocks = F.element_at(F.create_map(*[F.lit(x) for shard, f in filters.items() for x in (shard, len(f))]), F.col("shard"))
    block = F.shiftright(F.shiftrightunsigned("hash", 32) * blocks, 32)
    bits = [F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned("hash", 6 * k).bitwiseAND(F.lit(63)).cast("int")) for k in range(5)]
    word_bits = bits[0].bitwiseOR(bits[1]).bitwiseOR(bits[2]).bitwiseOR(bits[3]).bitwiseOR(bits[4])
    filled = hashed.select("shard", block.alias("block"), word_bits.alias("bits")).groupBy("shard", "block").agg(F.bit_or("bits").alias("bits")).toArrow()
    shards = filled["shard"].to_numpy()
    for shard, found in filters.items():
        of = shards == shard
        found[filled["block"].to_numpy()[of]] = filled["bits"].to_numpy()[of].view(np.uint64)
    return filters


def probe(words: list[str], hashes: np.ndarray, filters: dict[int, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of words and of edits of theirs that the filters let pass, each pair once."""
    own, edited = [], []
    for at, letters in _by_length(words):
        for length, row, found in _edits(letters):
            held = filters.get(int(_shard(length)))
            if held is not None:
                block, bits = _bits(found, len(held))
                passed = np.flatnonzero(held[block] & bits == bits)
                own.append(hashes[at[row[passed]]])
                edited.append(found[passed].view(np.int64))
    pairs = np.unique(np.stack([np.concatenate(own), np.concatenate(edited)]), axis=1) if own else np.zeros((2, 0), np.int64)
    return pairs[0], pairs[1]


def near_words(vocabulary: DataFrame, filters: dict[int, np.ndarray]) -> DataFrame:
    """All pairs of words that differ by one letter inserted, deleted or replaced, in both directions."""
    sent = vocabulary.sparkSession.sparkContext.broadcast(filters)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in (batch.slice(i, 2_000) for i in range(0, batch.num_rows, 2_000)):
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in probe(some.column(0).to_pylist(), some.column(1).to_numpy(), sent.value)], ["own", "edited"])

    # the exact join: what only the filters took for a word finds none, and words are compared letter by letter
    found = vocabulary.select("word", "hash").mapInArrow(run, "own long, edited long")
    other = vocabulary.select(F.col("hash").alias("edited"), F.col("word").alias("other"), F.col("n").alias("other_n"))
    own = vocabulary.select(F.col("hash").alias("own"), "word", "n")
    pairs = found.join(other, "edited").join(own, "own").where(F.levenshtein("word", "other", 1) == 1)
    return pairs.select(F.explode(F.array(F.struct("word", "n", "other", "other_n"), F.struct(
        F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n")))).alias("p")).select("p.*")


def _follow(forms: DataFrame, most: int) -> DataFrame:
    """``word`` and ``root``, where its forms lead to. Each form is ten times as frequent, which limits the steps."""
    roots, reached = forms.select("word", F.col("form").alias("root")), 1
    while MUCH_MORE ** reached <= most:
        ahead = roots.select(F.col("word").alias("at"), F.col("root").alias("further"))
        roots = stored(roots.join(ahead, F.col("root") == F.col("at"), "left").select("word", F.coalesce("further", "root").alias("root")), "roots")
        reached *= 2
    return roots


def spelling_variants(words: DataFrame, filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """Each word of at least seven letters and two occurrences, with the more frequent spelling it belongs to.

    ``words`` has a row per occurrence in the column ``word``: letters of Latin-1 in lower case (A-Z only); null
    and other words are left out. Words are near if one letter inserted, deleted or replaced makes one the other.
    ``form`` is the most frequent near word, ties going to the first in code-point order, if it is at least ten
    times as frequent; ``root`` is where following the forms ends, the word itself without one.
    """
    vocabulary = stored(hash_vocabulary(words.select("word")), "vocabulary")
    near = near_words(vocabulary, build_filters(vocabulary, filter_bytes))
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best"))
    rated = vocabulary.select("word", "n").join(best, "word", "left")
    is_form = -F.col("best.less") >= MUCH_MORE * F.col("n")
    rated = stored(rated.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.other")).alias("form"),
                                F.when(is_form, -F.col("best.less")).alias("form_n")), "near-words")
    roots = _follow(rated.where(F.col("form").isNotNull()), rated.agg(F.max("n")).first()[0] or 0)
    return rated.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
