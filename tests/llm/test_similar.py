import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartwheel.llm import repeats, similar
from cartwheel.llm.components import components
from tests.llm.corpus import documents, prose
from tests.llm.test_repeats import copied_corpus


def plain_groups(texts):
    """Compare all pairs of sets, and follow the links."""
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    label = list(range(len(texts)))

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                x, y = sorted((root(i), root(j)))
                label[y] = x
    return {i: (i, len(s), root(i)) for i, s in enumerate(sets)}


def near_copies(seed):
    """One large group of near copies with different numbers of changes, among other texts."""
    rng = random.Random(seed)
    base, texts = prose(rng, 100), copied_corpus(seed, 80)
    for _ in range(250):
        words = base.split()
        for _ in range(rng.randint(0, 8)):
            words[rng.randrange(len(words))] = prose(rng, 1)
        texts.append(" ".join(words)[:rng.choice((10_000, 500, 900))].upper() if rng.random() < 0.3 else " ".join(words))
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("seed, block", [(1, 1024), (2, 64)])
def test_groups_equal_all_pairs(spark, monkeypatch, seed, block):
    monkeypatch.setattr(similar, "BLOCK_SETS", block)
    texts = near_copies(seed)
    got = {r["doc_id"]: tuple(r) for r in similar.similar_documents(documents(spark, texts, extra=True)).collect()}
    expected = plain_groups(texts)
    assert {i: (r, expected[i]) for i, r in got.items() if r != expected[i]} == {} and len(got) == len(texts)


def test_odd_rows(spark):
    text = prose(random.Random(3), 40)
    docs = documents(spark, [(5, text), (5, text), (None, text), (2, "a b"), (3, "A  B"), (4, "a"), (6, None), (7, ""), (None, "z"), (5, "used id")])
    rows = sorted(map(str, map(tuple, similar.similar_documents(docs).collect())))
    assert rows == sorted(map(str, [(5, 36, 5), (5, 36, 5), (None, 36, 5), (2, 1, 2), (3, 1, 2), (4, 1, 4), (6, 0, 6), (7, 0, 7), (None, 1, None), (5, 1, 5)]))
    assert similar.similar_documents(documents(spark, [])).count() == 0


def test_different_long_words_are_not_linked(spark):
    letters = ["ab"[i.bit_count() % 2] for i in range(1024)]
    one = "".join(letters)
    rows = similar.similar_documents(documents(spark, [one, one.translate({97: "b", 98: "a"}), one])).collect()
    assert sorted(map(tuple, rows)) == [(0, 1, 0), (1, 1, 1), (2, 1, 0)]


def test_one_document_of_each_group_stays(spark):
    rng = random.Random(4)
    text, other = prose(rng, 60), prose(rng, 60)
    docs = documents(spark, [(9, text), (4, text + " more"), (4, text + " more"), (6, other), (8, None)], extra=True)
    kept = similar.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [4, 6, 8]


def test_one_of_each_group_stays_without_ids_too(spark):
    rng = random.Random(5)
    named, unnamed, single, used = (prose(rng, 60) for _ in range(4))
    docs = documents(spark, [(None, unnamed), (None, unnamed + " more"), (None, unnamed + " again"), (None, single), (None, None),
                             (7, named), (None, named + " more"), (3, used), (7, used + " more")])
    kept = [(r["doc_id"], r["text"]) for r in similar.keep_one_of_each(docs).collect()]
    assert sum((text or "").startswith(unnamed) for _, text in kept) == 1
    assert sorted((k for k in kept if not (k[1] or "").startswith(unnamed)), key=str) == sorted(
        [(None, single), (None, None), (7, named), (3, used)], key=str)


def test_each_set_is_read_from_one_text_without_an_id(spark):
    texts = repeats.document_keys(documents(spark, [(None, f"text {i}") for i in range(20)]))
    chosen = texts.select(F.crc32("text").alias("name"), F.col("doc_key").alias("first_doc"), F.xxhash64("text").alias("first_text"))
    assert similar._first_texts(texts, chosen).count() == 20


def test_components_of_paths_and_stars(spark):
    rng = np.random.default_rng(1)
    names = rng.permutation(200).tolist()
    edges = [(names[i], names[i + 1]) for i in range(120)] + [(names[150], names[i]) for i in range(151, 200)] + [(names[150], names[160])]
    got = {r["node"]: r["component"] for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {n: min(part) for part in (names[:121], names[150:]) for n in part}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0
