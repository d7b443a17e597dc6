import numpy as np

from cartwheel.llm import neighbours


def brute_force(rows, query, count=5):
    name, v = query
    v = np.array(v, float)
    found = []
    for i, x in rows:
        if i != name:
            x = np.array(x, float)
            found.append((-float((x * v).sum() / np.sqrt((x * x).sum()) / np.sqrt((v * v).sum())), i))
    return [(i, -s) for s, i in sorted((round(s, 12), i) for s, i in found)[:count]]


def test_finds_most_true_neighbours_with_exact_scores(spark):
    rng = np.random.default_rng(3)
    middle = rng.standard_normal((12, 24))
    data = [(int(i), [float(x) for x in (middle[i % 12] + 0.6 * rng.standard_normal(24)).astype("f4")]) for i in range(2500)]
    data += [(i, data[50][1]) for i in range(2500, 2900)]   # a common vector
    odd = [(9001, None), (9050, [0.0] * 24), (9100, [None] + [1.0] * 23), (9150, [float("nan")] * 24), (9200, [float("inf")] + [1.0] * 23), (None, [1.0] * 24), (9250, [1.0])]
    df = spark.createDataFrame(data + odd + data[:100], "vec_id long, embedding array<float>").selectExpr("*", "1 as list", "2 as ids")
    rows = neighbours.nearest(df).collect()
    got = {}
    for r in sorted(rows, key=lambda r: r["rank"]):
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert set(got) == {i for i, _ in data if i % 50 == 0}
    hits = 0
    for query in data:
        if query[0] in got:
            truth = brute_force(data, query)
            assert len(got[query[0]]) == 5
            hits += len({i for i, _ in truth} & {i for i, _ in got[query[0]]})
            score = dict(brute_force(data, query, len(data)))
            assert all(abs(score[i] - s) < 1e-12 for i, s in got[query[0]])
    assert hits >= 0.95 * 5 * len(got)
    assert [i for i, _ in got[50]] == [2500, 2501, 2502, 2503, 2504]


def test_few_or_no_vectors(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 2.0]), (7, [3.0, 3.0])], "vec_id long, embedding array<float>")
    assert [(r["query_id"], r["rank"], r["vec_id"]) for r in neighbours.nearest(df).collect()] == [(0, 1, 7), (0, 2, 1)]
    assert neighbours.nearest(df.limit(0)).count() == 0
    assert neighbours.nearest(df.where("vec_id = 0")).count() == 0


def test_a_query_far_from_a_common_vector_still_gets_five(spark):
    rng = np.random.default_rng(4)
    common = [1.0] + [0.0] * 7
    far = [(i, [-1.0] + [float(x) for x in 0.01 * rng.standard_normal(7)]) for i in (0, 50)]
    df = spark.createDataFrame(far + [(i, common) for i in range(1001, 2999)], "vec_id long, embedding array<float>")
    found = neighbours.nearest(df, probe_share=0.0).where("query_id in (0, 50)").collect()
    assert sorted((r["query_id"], r["rank"]) for r in found) == [(q, k) for q in (0, 50) for k in range(1, 6)]
