import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from cartwheel.llm import packing
from cartwheel.llm.tokens import WordEncoder
from tests.llm.corpus import ODD_TEXTS, documents, prose


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


TRICKY = ["it's WE'LL don't", "<|endoftext|> x<|endoftext|>y <|startoftext|>", "Σίσυφος ΣΑΣ ΣΑΣ", "é ́x a b c\x85d\x1ce", "1234 5,6!!  \r\n\t z",
          "İstanbul ǅ ﬁ", "End. it's, x., 5, é, é. A.B. c.,d ,. 7.", "<|ENDOFTEXT|> <|EndOfText|>.", "😀😀 漢字かな"]


def test_word_by_word_ids_equal_whole_text_ids(tokenizer_path):
    rng = random.Random(2)
    texts = [t[1] if isinstance(t, tuple) else t or "" for t in ODD_TEXTS] + TRICKY + [prose(rng, 50) for _ in range(20)]
    whole = Tokenizer.from_file(tokenizer_path)
    encoder = WordEncoder(tokenizer_path)
    for _ in range(2):  # new words, then remembered ones
        for text, ids in zip(texts, encoder.encode([t.encode() for t in texts])):
            assert np.frombuffer(ids, "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_pieces_cover_documents_and_fill_sequences(spark, tokenizer_path):
    rng = random.Random(3)
    texts = ODD_TEXTS + [prose(rng, rng.choice((3, 40, 300, 900))) for _ in range(150)]
    docs = documents(spark, texts, extra=True)
    rows = packing.pack_documents(docs, tokenizer_path).collect()
    whole = Tokenizer.from_file(tokenizer_path)
    left = defaultdict(list)
    for r in rows:
        left[str(r["doc_id"]), r["doc_tokens"]].append((r["start"], r["length"], r["ids_crc32"]))
    for i, t in enumerate(texts):
        doc_id, text = t if isinstance(t, tuple) else (i, t)
        ids = np.array(whole.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        pieces, at = left[str(doc_id), len(ids)], 0
        while at < len(ids):   # pieces follow each other without gaps, and each holds the document's ids
            piece = next(p for p in pieces if p[0] == at and p[2] == zlib.crc32(ids[at:at + p[1]].tobytes()))
            pieces.remove(piece)
            at += piece[1]
    assert not any(left.values())
    sequences = defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 2048
    assert len(sequences) <= -(-sum(r["length"] for r in rows) // 2048) + 1
    assert packing.pack_documents(documents(spark, []), tokenizer_path).count() == 0


def test_best_fill_is_the_closest_sum():
    rng = random.Random(4)
    for _ in range(200):
        lengths = [rng.randint(1, 40) for _ in range(rng.randint(0, 9))]
        room = rng.randint(0, 90)
        stock = np.bincount(lengths, minlength=200) if lengths else np.zeros(200, int)
        fill = packing.best_fill(stock, room)
        assert all(fill.count(x) <= stock[x] for x in fill)
        sums = {0}
        for x in lengths:
            sums |= {s + x for s in sums}
        assert sum(fill) == max(s for s in sums if s <= room)
