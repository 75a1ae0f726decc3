"""Small document tables made up for the tests, odd rows included."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_text(rng: random.Random, words: int, lines: int = 1) -> str:
    out = ["".join(rng.choice("abdeilmnorstu") for _ in range(rng.randint(2, 9))) for _ in range(words)]
    for _ in range(lines - 1):
        out[rng.randrange(len(out))] += "\n"
    return " ".join(out)


def odd_documents(spark, n: int = 120, seed: int = 3, words: int = 200):
    """Random documents with nulls in every column, empty and long texts, copies and repeated rows."""
    rng = random.Random(seed)
    rows = [(i, made_up_text(rng, rng.randint(1, words), rng.randint(1, 12)), rng.choice(["en", "de", None]),
             rng.choice(["hot", "hot", "hot", "b", None]), None) for i in range(n)]
    rows += [(n, None, "en", "hot", 0), (n + 1, "", "en", "b", 0), (n + 2, " \t\n", None, None, None),
             (n + 3, made_up_text(rng, 9000, 40), "de", "hot", None), (None, "a text without an id", "en", "b", 5)]
    rows += [(n + 10 + i, rows[i % 4][1], "en", "hot", None) for i in range(30)]
    rows += [rows[5], rows[5]]
    rng.shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA).repartition(5)
