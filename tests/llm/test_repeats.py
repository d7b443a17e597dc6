import random
from hashlib import sha256

import numpy as np
import pytest

from cartwheel.llm import records, repeats
from cartwheel.llm.passages import remove_passages
from cartwheel.llm.substrings import remove_repeats
from tests.llm.corpus import ODD_TEXTS, documents, prose


def plain_substrings(texts, length):
    """Look up every window of every document in a table of all earlier ones."""
    seen, out = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for s in range(len(data) - length + 1):
            window = data[s:s + length]
            if window in seen:
                gone[s:s + length] = True
            seen.add(window)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(gone[j] and (j == 0 or not gone[j - 1]) for j in range(len(data)))
        out[i] = (i, len(data), len(data) - len(kept), spans, sha256(kept).hexdigest())
    return out


def plain_passages(texts, length):
    seen, out = set(), {}
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        windows = [tuple(words[s:s + length]) for s in range(len(words) - length + 1)]
        gone = {s + k for s, w in enumerate(windows) if w in seen for k in range(length)}
        seen.update(windows)
        kept = [w for j, w in enumerate(words) if j not in gone]
        out[i] = (i, len(words), len(words) - len(kept), sha256(b" ".join(kept)).hexdigest())
    return out


def copied_corpus(seed, n=220):
    """Texts with exact and near copies, shared passages, repeats inside a text, and runs of one word."""
    rng = random.Random(seed)
    passages, texts = [prose(rng, rng.randint(20, 90)) for _ in range(6)], list(ODD_TEXTS[:8])
    base = prose(rng, 130)
    for _ in range(n):
        kind, words = rng.randrange(8), prose(rng, rng.randint(1, 150)).split()
        if kind == 0:
            words = rng.choice(texts[8:] or [base]).split()
        elif kind in (1, 2):
            words = base.split()
            for _ in range(rng.randint(0, 4)):
                words[rng.randrange(len(words))] = rng.choice(["x", "yy"])
        elif kind == 3:
            words[rng.randrange(len(words)):1] = rng.choice(passages).split()
        elif kind == 4:
            words = words + rng.choice(passages).split() + words
        elif kind == 5:
            words = [rng.choice("ab")] * rng.randint(1, 130)
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("seed", [1, 2])
def test_substrings_equal_a_table_of_all_windows(spark, seed):
    texts = copied_corpus(seed)
    got = {r["doc_id"]: tuple(r) for r in remove_repeats(documents(spark, texts, extra=True)).collect()}
    expected = plain_substrings(texts, 100)
    assert {i: r for i, r in got.items() if r != expected[i]} == {} and len(got) == len(texts)


@pytest.mark.parametrize("seed", [3, 4])
def test_passages_equal_a_table_of_all_windows(spark, seed):
    texts = copied_corpus(seed)
    got = {r["doc_id"]: tuple(r) for r in remove_passages(documents(spark, texts, extra=True)).collect()}
    expected = plain_passages(texts, 50)
    assert {i: r for i, r in got.items() if r != expected[i]} == {} and len(got) == len(texts)


def test_repeated_rows_null_ids_and_empty_tables(spark):
    text = prose(random.Random(5), 60)
    docs = documents(spark, [(1, text), (1, text), (None, text), (2, None), (1, "other")])
    for remove in (remove_repeats, remove_passages):
        rows = [(r["doc_id"], r["n_removed"]) for r in remove(docs).collect()]
        removed = 60 if remove is remove_passages else len(text.encode())
        assert sorted(rows, key=str) == sorted([(1, 0), (1, 0), (1, 0), (2, 0), (None, removed)], key=str)
        assert remove(documents(spark, [])).count() == 0


def test_texts_without_an_id_get_only_their_own_marks(spark):
    texts = [f"text {i}".encode() for i in range(20)]
    marks = spark.createDataFrame([(repeats.NO_ID, repeats.text_tag(t) + k, 1, True) for t in texts for k in range(3)],
                                  "doc_key long, position long, span int, settled boolean")
    rows = repeats._marked(repeats.document_keys(documents(spark, [(None, t.decode()) for t in texts])), marks).collect()
    assert sorted((bytes(r["text"]), sorted(r["position"])) for r in rows) == sorted((t, [repeats.text_tag(t) + k for k in range(3)]) for t in texts)


def test_kept_text(spark):
    text = prose(random.Random(6), 70)
    rows = remove_passages(documents(spark, [text, f"before  {text}\n after"]), with_text=True).orderBy("doc_id").collect()
    assert [r["kept"] for r in rows] == [text, "before after"]
    rows = remove_repeats(documents(spark, [text, f"{text}é!"]), with_text=True).orderBy("doc_id").collect()
    assert bytes(rows[1]["kept"]).decode() == "é!"


def test_multikey_order_sorts_by_all_columns():
    rng = np.random.default_rng(1)
    columns = [rng.integers(0, 4, 500).astype(np.uint64) for _ in range(4)]
    order = records.multikey_order(columns)
    rows = list(zip(*(c[order].tolist() for c in columns)))
    assert rows == sorted(rows)


def test_word_symbols_follow_white_space():
    words = repeats.word_symbols(b" ab\tc\x0b\x0cab\r\n\xc2\x85 ")
    assert len(words) == 4 and words[0] == words[2] and len(set(words.tolist())) == 3


def test_different_long_words_have_different_hashes():
    """Words in which two letters alternate so that all their differences cancel out in sums modulo a power of two."""
    letters = ["ab"[i.bit_count() % 2] for i in range(1024)]
    one, other = "".join(letters), "".join("ba"["ab".index(c)] for c in letters)
    words = repeats.word_symbols(f"x {one} {other} x {one}\n".encode()).tolist()
    assert len(set(words)) == 3 and words[0] == words[3] and words[1] == words[4]


def test_words_of_a_long_text_are_those_of_its_pieces():
    words = [b"w%d" % (i % 999) if i % 50 else b"long" * (i % 31) for i in range(60_000)]
    single = {w: repeats.word_symbols(w) for w in set(words)}
    assert (repeats.word_symbols(b" \n".join(words)) == np.concatenate([single[w] for w in words])).all()
    assert len(repeats.word_symbols(b"y" * 200_000 + b" z")) == 2
