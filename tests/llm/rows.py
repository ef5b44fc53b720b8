"""Small made-up tables for the tests of the corpus operators."""

import random

WORDS = "river stone cloud amber light forest quiet signal harbour winter copper field lantern meadow thunder velvet".split()


def prose(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + r.choice(["", "", "", ",", "."]) + str(r.randrange(50)) for _ in range(n))


def odd_documents(spark, more=()):
    """Ordinary, empty, blank, null, repeated and very long texts, with columns named like those of results."""
    texts = [(1, prose(1, 60)), (2, prose(1, 60)), (3, ""), (4, None), (5, " \t\n "), (6, "one two"), (7, prose(2, 40000)),
             (8, "日本語のテキスト。 été Ω"), (9, "<|endoftext|> don't we'll  x"), (10, prose(3, 60)), (10, prose(3, 60)), (None, "no id"),
             (12, "!!! ???"), *more]
    rows = [(i, t, "en" if i is None or i % 2 else None, None, None, "x", 1) for i, t in texts]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, node string, shard int")


def no_documents(spark):
    return odd_documents(spark).limit(0)
