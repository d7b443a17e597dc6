import random
from collections import Counter

from cartwheel.llm import quality
from tests.llm.corpus import ODD_TEXTS, documents, prose


def plain_measures(text):
    """The same measurements, the slow and obvious way."""
    text, words = text or "", []
    for c in text:
        if c in " \t\n\v\f\r":
            words.append("")
        else:
            words = (words or [""])[:-1] + [(words or [""])[-1] + c]
    words = [w for w in words if w]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    count = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if x.strip(" \t\n\v\f\r")]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
            sum(x in lines[:i] for i, x in enumerate(lines)), len(repeated))


def test_ledger_equals_plain_counting(spark):
    rng = random.Random(5)
    texts = ODD_TEXTS[:7] + [prose(rng, 80), prose(rng, 30) + "\n" + prose(rng, 3) * 4, "a b a b a b a", "## 5% ##\n## 5% ##"]
    texts += [" ".join(rng.choice("abc") for _ in range(60)) for _ in range(20)]
    docs = documents(spark, texts, extra=True)
    got = {r["doc_id"]: r for r in quality.keep_documents(docs).collect()}
    for i, text in enumerate(texts):
        n, chars, symbols, lines, repeats = plain_measures(text)
        row = got[i]
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == (n, chars, symbols, lines, repeats)
        assert row["base_failed"] == (n < 50 or 100 * repeats > 50 * n)
        assert not (row["base_failed"] and row["kept"])


def test_prose_is_kept_and_junk_is_not(spark):
    rng = random.Random(1)
    texts = [prose(rng, 100), " | ".join(prose(rng, 100).split()), "\n".join([prose(rng, 9)] * 2 + [prose(rng, 90)])]
    kept = [r["kept"] for r in quality.keep_documents(documents(spark, texts)).orderBy("doc_id").collect()]
    assert kept == [True, False, False] or kept == [True, False, True]
    assert quality.keep_documents(documents(spark, [])).count() == 0


def test_ablation_counts_rules_from_the_ledger(spark):
    ledger = spark.createDataFrame([(0,), (1,), (1,), (3,), (4,)], "failures long")
    rows = {r["rule"]: (r["n_failed"], r["n_only_this_rule"]) for r in quality.ablate_rules(ledger).collect()}
    assert rows["too_few_words"] == (3, 2)
    assert rows["repeated_words"] == (1, 0)
    assert rows["too_many_symbols"] == (1, 1)
    assert rows["shouting"] == (0, 0)
