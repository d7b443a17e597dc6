"""Join documents whose sets of five-word shingles are at least 75% alike, and group what is linked.

A set's prefix is its first shingles in one order that all sets share. Two sets that are alike
enough have shingles in common within short prefixes, and the longer the prefixes, the more of
them. So prefixes grow only where they lead to candidates:

* Short prefixes of all sets: most find fewer common shingles than required, and are done.
* The prefixes of the others grow to their whole sets, 75% of which must be common shingles.
* The shingles of what remains are ordered by how many candidates each would bring. Sets that
  share one of their first shingles in this order are candidates of each other.

Candidates are verified group by group on their exact sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from cartwheel.llm.common import map_batches, stored
from cartwheel.llm.components import components
from cartwheel.llm.records import changes, compare_sorted, pack_block, unpack_blocks
from cartwheel.llm.repeats import NO_ID, Symbols, document_keys, mix, word_symbols

WORDS = 5
PERCENT = 75
BLOCK_SETS = 1_024          # candidates verified together; a larger group is verified block against block


def shingles(text: bytes, words: int = WORDS) -> np.ndarray:
    """Hashes of a text's distinct shingles in ascending order, A-Z in lower case; one for a text of fewer words."""
    symbols = Symbols(word_symbols(text.lower()))
    if not symbols.n:
        return np.zeros(0, np.uint64)
    if symbols.n < words:
        return mix(symbols.hashes(np.array([0]), np.array([symbols.n])) + np.uint64(symbols.n))
    return np.unique(symbols.all_hashes(words))


def fingerprint(found: np.ndarray) -> int:
    """One number for a whole set."""
    return int(mix(np.array([mix(found).sum(), len(found)], np.uint64)).sum().view(np.int64)) if len(found) else 0


def alike(common, size, other):
    return 100 * common >= PERCENT * (size + other - common)


def _least_common(size: int) -> int:
    """How many shingles a set of this size has in common with any set alike."""
    return -(-size * PERCENT // 100)


def _matches_asked(size: int) -> int:
    """Common shingles required of a short prefix."""
    return max(1, -(-size // 10))


def _short_prefixes(batch: pa.RecordBatch) -> list[np.ndarray]:
    parts, sets = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
    seen = set()
    for text in batch.column(1).to_pylist():
        found = shingles(text)
        name = fingerprint(found)
        if len(found) and name not in seen:
            seen.add(name)
            parts.append(found[:len(found) - _least_common(len(found)) + _matches_asked(len(found))])
            sets.append(np.full(len(parts[-1]), name, np.int64).view(np.uint64))
    return [np.concatenate(parts), np.concatenate(sets)]


def _stored_sets(batch: pa.RecordBatch) -> list[np.ndarray]:
    """Records (shingle, set, set's size) of whole sets."""
    blocks = [np.frombuffer(b.as_buffer(), np.uint64) for b in batch.column(2)]
    sizes = np.array([len(b) for b in blocks], np.int64)
    return [np.concatenate([np.zeros(0, np.uint64), *blocks]), np.repeat(batch.column(0).to_numpy(), sizes).view(np.uint64),
            np.repeat(sizes, sizes).view(np.uint64)]


def _sets_by_shingle(columns: list[np.ndarray], before: tuple | None, after: tuple | None) -> tuple[np.ndarray, np.ndarray]:
    """First of equal records, and how many sets have each record's shingle.

    A shingle at an end of a range may have more sets in the next; it counts as very frequent in all of them.
    """
    new, fresh = changes(columns[:1], before), changes(columns, before)
    run = np.cumsum(new)
    sets = np.bincount(run, fresh)[run].astype(np.uint64) if len(run) else np.zeros(0, np.uint64)
    for bound in (before, after):
        if bound is not None:
            sets[columns[0] == bound[0]] = 2**31
    return fresh, sets


def _count_common(columns: list[np.ndarray], before: tuple | None, after: tuple | None) -> list:
    """For every set, how many of its shingles here other sets have too."""
    fresh, sets = _sets_by_shingle(columns, before, after)
    names, matches = np.unique(columns[1][fresh & (sets > 1)], return_counts=True)
    return [pack_block([names, matches.astype(np.uint64)])]


def _total_matches(columns: list[np.ndarray], before: tuple | None, after: tuple | None) -> list:
    start = np.flatnonzero(changes(columns[:1], before))
    return [columns[0][start].view(np.int64), np.add.reduceat(columns[1], start).astype(np.int64) if len(start) else np.zeros(0, np.int64)]


def _rate_shingles(columns: list[np.ndarray], before: tuple | None, after: tuple | None) -> list:
    """Records (set, number of sets with the shingle and the set's size, shingle) of shingles that several sets have."""
    fresh, sets = _sets_by_shingle(columns[:2], before, after)
    keep = fresh & (sets > 1)
    return [pack_block([columns[1][keep], sets[keep] << np.uint64(32) | columns[2][keep], columns[0][keep]])]


def _rarest_first(columns: list[np.ndarray], before: tuple | None, after: tuple | None) -> list:
    """Prefixes of sets in the order of their shingles' frequency, as records (shingle, set).

    Shingles of one set only come first; if they fill the prefix, or if too few are common, the set has no candidates.
    """
    name, rated, shingle = columns
    start = np.flatnonzero(changes([name], before))
    common = np.diff(np.append(start, len(name)))
    size = (rated[start] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    least = -(-size * PERCENT // 100)
    length = np.where(common >= least, common - least + 1, 0)
    keep = np.arange(len(name)) - np.repeat(start, common) < np.repeat(length, common)
    return [pack_block([shingle[keep], name[keep]])]


def _link_to_first(columns: list[np.ndarray], before: tuple | None, after: tuple | None) -> list:
    """Link every set with a shingle in its prefix to the first set that has it there."""
    new = changes(columns[:1], before)
    start = np.maximum.accumulate(np.where(new, np.arange(len(new)), -1))
    first = columns[1][start]
    if before is not None:
        first[start < 0] = before[1]
    pairs = np.unique(np.stack([columns[1], first])[:, columns[1] != first], axis=1)
    return [pairs[0].view(np.int64), pairs[1].view(np.int64)]


def linked(sets: list[np.ndarray]) -> np.ndarray:
    """For every set of a block, the lowest position among the sets it is linked to, directly or through others."""
    sizes = np.array([len(s) for s in sets])
    values, column, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row, often = np.repeat(np.arange(len(sets)), sizes), seen > 1
    place = np.cumsum(often) - 1
    row, column = row[often[column]], place[column[often[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(often.sum()), 4096):
        a, b = np.searchsorted(column, [start, start + 4096])
        has = np.zeros((len(sets), min(4096, int(often.sum()) - start)), np.float32)
        has[row[a:b], column[a:b] - start] = 1
        common += has @ has.T
    links = alike(common.astype(np.int64), sizes[:, None], sizes[None])
    np.fill_diagonal(links, True)
    label = np.arange(len(sets))
    while True:
        lower = np.where(links, label, len(sets)).min(1)
        lower = lower[lower]
        if (lower == label).all():
            return label
        label = np.minimum(lower, label)


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each run of rows with one key; rows are sorted by it."""
    def edges(names: list[int], sets: list[np.ndarray]) -> list[tuple[int, int]]:
        return [(names[i], names[j]) for i, j in enumerate(linked(sets).tolist()) if i != j] if len(sets) > 1 else []

    def out(found: list[tuple[int, int]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.int64()) for i in (0, 1)], ["a", "b"])

    key, names, sets, found = None, [], [], []
    for batch in batches:
        for own, name, block in zip(zip(*(batch.column(i).to_pylist() for i in range(3))), batch.column(3).to_pylist(), batch.column(4).to_pylist()):
            if own != key:
                found += edges(names, sets)
                key, names, sets = own, [], []
            names.append(name)
            sets.append(np.frombuffer(block, np.uint64))
        if found:
            yield out(found)
            found = []
    yield out(edges(names, sets))


def _verified_links(sets: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs of sets that are alike, enough of them to connect all that are linked within a candidate group."""
    blocks = groups.groupBy(F.col("component").alias("in_group")).agg(F.ceil(F.count("*") / BLOCK_SETS).cast("int").alias("blocks"))
    members = (sets.join(groups, F.col("name") == F.col("node")).join(blocks, F.col("component") == F.col("in_group"))
               .withColumn("own", F.pmod(F.xxhash64("name"), "blocks").cast("int"))
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
               .select("component", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "name", "shingles"))
    key = ["component", "low", "high"]
    return members.repartition(*key).sortWithinPartitions(*key, "name").mapInArrow(_verify, "a long, b long")


def _text_key(text: Column) -> Column:
    """Tells texts under one id apart, and those without an id."""
    return F.xxhash64(text)


def _first_texts(texts: DataFrame, chosen: DataFrame) -> DataFrame:
    """``name`` and ``text`` of the chosen sets.

    A merge join at every size: the candidates grow with the corpus, so they are never broadcast.
    """
    return (texts.join(chosen.hint("merge"), (F.col("doc_key") == F.col("first_doc")) & (_text_key(F.col("text")) == F.col("first_text")))
            .select("name", "text"))


def _grouped_sets(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All texts with their sets, and every distinct set with its ``component`` and the first text that has it.

    A text is named by its ``doc_key`` and ``text_key``. Texts without words have no set among the distinct ones.
    """
    texts = document_keys(docs)

    def summary(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [shingles(t) for t in batch.column(1).to_pylist()]
        return pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array([len(f) for f in found], pa.int64()),
                                           pa.array([fingerprint(f) for f in found], pa.int64())], ["doc_key", "text_key", "n_shingles", "set"])

    rows = stored(map_batches(texts.withColumn("text_key", _text_key(F.col("text"))), summary,
                              "doc_key long, text_key long, n_shingles long, set long"), "set-sizes")
    distinct = (rows.where("n_shingles > 0").groupBy("set", "n_shingles").agg(F.min(F.struct("doc_key", "text_key")).alias("first"))
                .select("set", "n_shingles", F.col("first.doc_key").alias("first_doc"), F.col("first.text_key").alias("first_text")))
    matches = compare_sorted(stored(compare_sorted(texts, _short_prefixes, 2, _count_common, "block binary", together=2), "matches"),
                             unpack_blocks(2), 2, _total_matches, "name long, matches long", together=1, even=True)
    asked = F.greatest(F.lit(1), F.ceil(F.col("n_shingles") / 10))
    chosen = stored(distinct.join(matches, F.col("set") == F.col("name")).where(F.col("matches") >= asked)
                    .select("name", "first_doc", "first_text"), "candidate-sets")

    def whole_set(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [shingles(t) for t in batch.column(1).to_pylist()]
        own = [i for i, (f, name) in enumerate(zip(found, batch.column(0).to_pylist())) if fingerprint(f) == name]
        return pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(own, pa.int64())), pa.array([len(found[i]) for i in own], pa.int64()),
                                           pa.array([found[i].tobytes() for i in own], pa.binary())], ["name", "size", "shingles"])

    sets = stored(map_batches(_first_texts(texts, chosen), whole_set, "name long, size long, shingles binary").dropDuplicates(["name"]), "whole-sets")
    rated = stored(compare_sorted(sets, _stored_sets, 3, _rate_shingles, "block binary", together=2), "rated-shingles")
    prefixes = stored(compare_sorted(rated, unpack_blocks(3), 3, _rarest_first, "block binary", together=1, even=True), "prefixes")
    edges = compare_sorted(prefixes, unpack_blocks(2), 2, _link_to_first, "a long, b long", together=2)
    groups = stored(components(edges), "candidate-groups")
    joined = components(_verified_links(sets, groups))
    return rows, distinct.join(joined, F.col("set") == F.col("node"), "left").select(
        F.col("set").alias("of_set"), F.coalesce("component", "set").alias("component"), "first_doc", "first_text")


def similar_documents(docs: DataFrame) -> DataFrame:
    """Per document: ``n_shingles``, and as ``component_id`` the smallest id that links lead to, its own included.

    Documents are linked if their sets of shingles are alike by 75% or more. Texts without words have
    no shingles and no links. Rows without an id are linked too, but lend no id to their group.
    """
    rows, sets = _grouped_sets(docs)
    of_set = sets.withColumn("first_id", F.when(F.col("first_doc") != NO_ID, F.col("first_doc")))
    lowest = of_set.groupBy(F.col("component").alias("of_component")).agg(F.min("first_id").alias("component_id"))
    named = of_set.join(lowest, F.col("component") == F.col("of_component")).select("of_set", "component_id")
    doc_id = F.when(F.col("doc_key") != NO_ID, F.col("doc_key"))
    return (rows.join(named, (F.col("set") == F.col("of_set")) & (F.col("n_shingles") > 0), "left")
            .select(doc_id.alias("doc_id"), "n_shingles", F.coalesce("component_id", doc_id).alias("component_id")))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of every group of linked ones: that with the smallest id, or any if none has an id.

    Texts without words are in no group and stay. Equal rows become one.
    """
    rows, sets = _grouped_sets(docs)
    first = (sets.groupBy("component").agg(F.min(F.struct("first_doc", "first_text")).alias("first")).select("first.*")
             .unionByName(rows.where("n_shingles = 0").select(F.col("doc_key").alias("first_doc"), F.col("text_key").alias("first_text")).distinct()))
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_doc")
    named = document_keys(docs, row).select("_doc", "doc_key", _text_key(F.col("text")).alias("text_key"))
    kept = named.join(first, (F.col("doc_key") == F.col("first_doc")) & (F.col("text_key") == F.col("first_text")), "left_semi")
    return kept.select("_doc.*").dropDuplicates(["doc_id", "text"])
