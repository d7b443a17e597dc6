"""Small corpora that the tests build, with odd rows among ordinary ones."""

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "té", "vo", "zu", "ba") for b in ("n", "rs", "la", "ti", "ß", "mo", "pe", "du")]


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(WORDS) for _ in range(n))


def documents(spark: SparkSession, texts: list, sources: list | None = None, extra: bool = False) -> DataFrame:
    """A documents table of (id, text) pairs or plain texts; ``extra`` adds columns whose names operators use themselves."""
    pairs = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
    rows = [(i, t, "xx", sources[k] if sources else f"s{k % 3}", len(t or "")) for k, (i, t) in enumerate(pairs)]
    df = spark.createDataFrame(rows, SCHEMA)
    if extra:
        for name in ("length", "words", "position", "size", "source_size", "target", "list", "part", "kept", "n", "last_0", "found"):
            df = df.selectExpr("*", f"'x' as {name}")
    return df


ODD_TEXTS = [None, "", " \t\n ", "one", "a b c", "\x00  x\x1cy ́", "Ünï çødé 漢字 😀 \x85 end", "x" * 30_000, (None, "text without an id"),
             (3, "one"), (3, "another text under a used id"), "line\n" * 300]
