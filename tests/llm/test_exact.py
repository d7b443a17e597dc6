import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from cartwheel.llm.exact import deduplicate, deduplicate_halves, screen, take_snapshot
from cartwheel.llm.fuse import build_filter, may_contain
from tests.llm.corpus import ODD_TEXTS, documents, prose


def expected_rows(docs):
    """Every document's kept copy by plain grouping; which of several rows with the kept id stays is left open."""
    groups = defaultdict(list)
    rows = [(r["doc_id"], re.sub(r"[\x20\x09-\x0D]+", " ", r["text"] or "")) for r in docs.collect()]
    for doc_id, text in rows:
        groups[text].append(doc_id)
    least = {t: min((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    return [(i, least[t], len(groups[t]), hashlib.sha256(t.encode()).hexdigest()) for i, t in rows]


def check(found, docs):
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found), key=str) == sorted(expected_rows(docs), key=str)
    kept = [r for r in found if r.kept]
    assert len(kept) == len({r.text_sha256 for r in found}) == len({r.text_sha256 for r in kept})
    assert all(r.doc_id == r.keep_id for r in kept)


def test_copies_equal_plain_grouping(spark):
    rng = random.Random(3)
    base = [prose(rng, 12) for _ in range(30)]
    texts = [*base, *ODD_TEXTS, *(rng.choice(base).replace(" ", rng.choice([" ", "\n\t", "  "])) for _ in range(60)),
             *["hot  text"] * 50, *[(None, "hot text")] * 20, "long " * 200_000, "long\n" * 200_000]
    docs = documents(spark, texts, extra=True)
    check(deduplicate_halves(docs).collect(), docs)


def test_batch_with_lower_ids_than_the_snapshot(spark):
    old, new = documents(spark, [(7, "a b"), (8, "c"), (9, None)]), documents(spark, [(1, "a  b"), (2, "d"), (3, ""), (4, "d")])
    check(deduplicate(take_snapshot(old), new).collect(), old.union(new))


@pytest.mark.parametrize("old, new", [([], []), ([], ["a", "a"]), (["a", "a"], [])])
def test_empty_sides(spark, old, new):
    docs = [documents(spark, old), documents(spark, new)]
    check(deduplicate(take_snapshot(docs[0]), docs[1]).collect(), docs[0].union(docs[1]))


def test_filters_rule_out_new_texts(spark):
    snapshot = take_snapshot(documents(spark, [f"text {i}" for i in range(3000)]), keys_per_filter=500)
    assert snapshot.filters.count() == 6
    fresh = take_snapshot(documents(spark, [f"text {i}" for i in range(2900, 6000)])).groups
    assert 100 <= screen(fresh, snapshot, keys_per_filter=100).count() < 150


@pytest.mark.parametrize("n", [0, 1, 2, 3, 50, 5_000, 60_000])
def test_fuse_filter_holds_every_key_and_few_others(n):
    keys = np.random.default_rng(n).integers(-2**63, 2**63 - 1, n)
    data = build_filter(np.concatenate([keys, keys[:5]]))
    assert may_contain(data, keys).all()
    assert may_contain(data, np.random.default_rng(n + 1).integers(-2**63, 2**63 - 1, 20_000)).mean() < 0.01
