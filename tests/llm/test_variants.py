import random
from collections import Counter

import pytest

from cartwheel.llm.variants import corpus_words, spelling_variants
from tests.llm.corpus import ODD_TEXTS, documents, prose


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i:] == b[i + 1:] if len(a) < len(b) else a[i + 1:] == b[i + 1:]


def expected_rows(words):
    counts = {w: n for w, n in Counter(words).items() if len(w) >= 7 and n >= 2}
    near = {w: sorted((-counts[o], o) for o in counts if one_edit(w, o)) for w in counts}
    form = {w: near[w][0][1] if near[w] and -near[w][0][0] >= 10 * counts[w] else None for w in counts}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), counts[w], len(near[w]), counts[form[w]] if form[w] else None) for w in counts}


@pytest.mark.parametrize("filter_bytes", [1 << 20, 8])
def test_variants_equal_a_comparison_of_all_pairs(spark, filter_bytes):
    rng = random.Random(8)
    # made-up words with chains of ever rarer spellings, ties, repeated letters, and letters outside ASCII
    words = ["spelling"] * 400 + ["speling"] * 40 + ["spelin"] * 4 + ["spellinq", "spellinr"] * 30 + ["aaaaaaaa"] * 30 + ["aaaaaaa", "aaaaaaaaa"] * 3
    words += ["éclairà"] * 20 + ["éclairá", "eclairà", "clairà"] * 2 + ["longword" * 40] * 25 + ["longword" * 39 + "longwrd"] * 2 + ["short", "once"] * 3 + ["onlyonce"]
    for w in prose(rng, 60).replace("ß", "s").split():
        words += [w] * rng.randint(1, 30) + [w[:3] + rng.choice("abcé") + w[4:]] * rng.randint(0, 3)
    found = spelling_variants(spark.createDataFrame([(w,) for w in [*words, None, "漢字漢字漢字漢字", "漢字漢字漢字漢字"]], "word string"), filter_bytes).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == expected_rows(words)


def test_words_of_whole_texts(spark):
    docs = documents(spark, [*ODD_TEXTS, "Don't ÉTÉ-été, x1y\nŒuf ÿ×÷"], extra=True)
    words = [r["word"] for r in corpus_words(docs).collect()]
    assert words[-8:] == ["don", "t", "ÉtÉ", "été", "x", "y", "uf", "ÿ×÷"]
    assert words.count("line") == 300 and "x" * 30_000 in words
    assert spelling_variants(corpus_words(documents(spark, []))).collect() == []
