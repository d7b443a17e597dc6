import random

import corpus_pipeline
from tests.llm.corpus import documents, prose


def test_all_stages(spark, tmp_path):
    rng = random.Random(1)
    texts = [prose(rng, 60) for _ in range(90)]
    texts[1] = texts[0] + " again"
    texts[2] = "write to anna.b@example.com " + texts[2]
    texts += ["*** ".join(prose(rng, 60).split()) for _ in range(60)]
    docs = documents(spark, texts)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(i < 90), 0) for i in range(0, 150, 2)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    names = set()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, str(tmp_path)), name)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        names.add(name)
        kept = {r["doc_id"]: r["text"] for r in docs.collect()}
        assert len([i for i in kept if i < 90]) >= 80 or name == "mix"
        assert len([i for i in kept if i >= 90]) <= 3
        assert "near_copies" not in names or 1 not in kept
        assert "private_values" not in names or not any("anna.b@" in t for t in kept.values())
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.count() == docs.count()
