import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest

from cartwheel.llm.alignment import aligner, align_documents
from tests.llm.corpus import ODD_TEXTS, documents, prose

# Invented texts whose spaces, marks, scripts and bytes the two tokenizers cut in different places.
TEXTS = ["a  b", "a\n  b \n", "  lead", "x▁y", "a\x1c b", "<s> </s> <|endoftext|> <0x0A>", "tab\t\tx  ", "a  b", "a　　 b",
         "it's  I'LL  ..  5,0", "٣٤ हिन्दी", "f(x)_{2}, ². no!!", "é́ ﬁ (café).", "ends in a space ", "a ", "!! ", " ", "8 ÷'ll", "3×-4 ×.5"]


@pytest.fixture(scope="module")
def paths():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def plain_groups(paths, text):
    """Groups of one whole text, token by token, or none."""
    tool = aligner(*paths)
    if not text:
        return []
    a, b = tool._a.encode(" " + text, add_special_tokens=False).ids, tool._b.encode(text)
    parts = [[tool._bytes_a[i] for i in a], [tool._bytes_b[i] for i in b]]
    if any(b"".join(p) != (" " + text).encode() for p in parts):
        return []
    groups, left, right, end_a, end_b = [], [], [], 0, 0
    queues = [list(zip(a, parts[0]))[::-1], list(zip(b, parts[1]))[::-1]]
    while queues[0] or queues[1]:
        if end_a <= end_b and queues[0]:
            token, part = queues[0].pop()
            left.append(token)
            end_a += len(part)
        else:
            token, part = queues[1].pop()
            right.append(token)
            end_b += len(part)
        if end_a == end_b:
            groups.append((left, right))
            left, right = [], []
    return groups


@pytest.mark.parametrize("pairs_per_slice", [4_000_000, 40])
def test_alignment_equals_a_plain_count(spark, paths, pairs_per_slice):
    rng = random.Random(5)
    texts = [*ODD_TEXTS, *TEXTS, *(prose(rng, rng.randint(1, 80)) for _ in range(20))]
    docs = documents(spark, texts, extra=True)
    grouped = [(r["doc_id"], plain_groups(paths, r["text"])) for r in docs.collect()]
    counts, best = Counter(), defaultdict(int)
    for _, groups in grouped:
        counts.update({(a, b) for left, right in groups for a in left for b in right})
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    expected = []
    for doc_id, groups in grouped:
        links = [(a, b) for left, right in groups for a in left for b in right]
        written = ";".join(f"{','.join(map(str, left))}|{','.join(map(str, right))}" for left, right in groups)
        expected.append((doc_id, sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), len(links),
                         sum(counts[p] == best[p[0]] for p in links), sum(counts[p] for p in links),
                         hashlib.sha256(written.encode()).hexdigest() if groups else ""))
    found = [tuple(r) for r in align_documents(docs, *paths, pairs_per_slice=pairs_per_slice).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_no_documents(spark, paths):
    assert align_documents(documents(spark, []), *paths).collect() == []
