import random

from cartwheel.llm import mixing
from tests.llm.corpus import ODD_TEXTS, documents, prose


def fair_targets(sizes, weights=(5, 2, 1), budget=1.5):
    """Share by weight, cap at twice the size, share what is left again until no source is above its cap."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    target, open_, left = {}, set(names), budget * sum(sizes.values())
    while open_:
        share = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        full = {s for s in open_ if share[s] >= 2 * sizes[s]}
        if not full:
            return target | share
        for s in full:
            target[s] = 2 * sizes[s]
            left -= target[s]
        open_ -= full
    return target


def test_every_source_comes_near_its_fair_target(spark):
    rng = random.Random(6)
    texts = ODD_TEXTS + [prose(rng, rng.randint(1, 60)) for _ in range(600)]
    sources = [rng.choice(["a", "a", "a", "a", "B", "é", "z", None, "small"]) if i % 90 else "tiny" for i in range(len(texts))]
    docs = documents(spark, texts, sources, extra=True)
    rows = mixing.mix_report(docs).collect()
    assert len(rows) == len(texts)
    sizes, taken, target = {}, {}, {}
    for r in rows:
        s = r["source"]
        sizes[s] = sizes.get(s, 0) + r["size"]
        taken[s] = taken.get(s, 0) + r["taken"]
        target[s] = r["target"]
        assert r["taken"] in (0, r["size"], 2 * r["size"])
    expected = fair_targets(sizes)
    for s in sizes:
        assert abs(target[s] - expected[s]) < 1e-6 * max(1, expected[s])
        assert abs(taken[s] - target[s]) <= 130, s
    again = mixing.mix_report(docs.repartition(5)).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))


def test_mixed_documents_repeat_as_reported(spark):
    rng = random.Random(7)
    docs = documents(spark, [prose(rng, 20) for _ in range(90)], extra=True)
    report = {r["doc_id"]: r["taken"] // r["size"] for r in mixing.mix_report(docs).collect()}
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    count = {r["doc_id"]: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert count == {k: v for k, v in report.items() if v}
    assert mixing.mix_report(documents(spark, [])).count() == 0
    assert mixing.mix_documents(documents(spark, [None, ""])).count() == 0
