"""Small document tables, made up for the tests, with odd rows among them."""

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, shard int, bucket string"
WORDS = {
    "en": "the and of with their house where going think water mother never light under street".split(),
    "de": "der und nicht eine über straße wasser mädchen schön immer zwischen gegenüber früh haus".split(),
}


def prose(rng: random.Random, n: int, lang: str = "en") -> str:
    return " ".join(rng.choice(WORDS[lang]) + rng.choice(["", "", "s", "er", ","]) for _ in range(n))


def documents(spark, texts, langs=None):
    """One row per text with ids from 0, and extra columns whose names operators use themselves."""
    langs = langs or ["en"] * len(texts)
    rows = [(i, t, langs[i], "made up", None, 1, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts(seed: int = 1) -> list:
    rng = random.Random(seed)
    long = "\n".join(prose(rng, 40) for _ in range(400))
    same = prose(rng, 60)
    return [None, "", " ", "\n\n", "A", "ÉÀ ß", "x y", same, same, same.upper(), "a b\x1cc  d  ", "😀 " * 30, "0" * 5000, long,
            *(prose(rng, rng.randint(1, 80), rng.choice(["en", "de"])) for _ in range(40))]
