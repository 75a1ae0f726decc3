import random
import re

from fairgauge.llm.licenses import MENTIONS, NOTICES, scan
from tests.llm.rows import SCHEMA, odd_documents


def brute_force(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)

    def places(phrase):
        phrase = phrase.split()
        return [i for i in range(len(words)) if words[i:i + len(phrase)] == phrase]

    base = {label: places(key) for label, key, _ in MENTIONS}
    at = sorted(i for p in base.values() for i in p)
    base_labels = {label for label, p in base.items() if p}
    labels = base_labels | {label for label, key, _ in NOTICES if places(key)}
    return (len(words), len(at), at[0] if at else None, at[-1] if at else None,
            ",".join(sorted(base_labels)), ",".join(sorted(labels)))


def test_equals_brute_force(spark):
    rng = random.Random(4)
    filler = ["mit", "license", "License,", "the", "general", "public", "apache", "cc", "by", "nc", "é", "GNU", "0", "\n"]
    phrases = [passage or key for _, key, passage in MENTIONS + NOTICES]
    rows = []
    for i in range(400):
        parts = [rng.choice(filler) for _ in range(rng.randint(0, 30))]
        for _ in range(rng.randint(0, 3)):
            words = rng.choice(phrases).split()
            if rng.random() < 0.3:
                words[rng.randrange(len(words))] = "other"
            parts.insert(rng.randint(0, len(parts)), rng.choice([" ", "-", ".\n"]).join(words).upper())
        rows.append((i, " ".join(parts), None, None, None))
    rows += [(400, None, None, None, None), (401, "", "en", None, 1), (402, "MIT License " * 5000, "en", None, 1),
             (403, "MIT", None, None, None), (403, "MIT", None, None, None), (None, "the mit license", None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumnRenamed("lang", "words").withColumnRenamed("source", "id")
    got = scan(docs).collect()
    assert len(got) == len(rows)
    expected = sorted((brute_force(text) + (i,) for i, text, *_ in rows), key=repr)
    assert sorted(((*r[1:7], r.doc_id) for r in got), key=repr) == expected
    assert all((r.score > 0) == (r.labels != "") and 0 <= r.score < 1 for r in got)


def test_fuller_notices_score_higher_and_tables_without_notices_work(spark):
    full = "Redistribution and use in source and binary forms, with or without modification, are permitted"
    docs = spark.createDataFrame([(1, full, "", "", 0), (2, "redistribution and use in source and binary forms", "", "", 0)], SCHEMA)
    score = {r.doc_id: r.score for r in scan(docs).collect()}
    assert score[1] > score[2] > 0
    plain = odd_documents(spark)
    assert scan(plain).where("n_base = 0 AND labels = '' AND score = 0").count() == plain.count()
    assert scan(plain.limit(0)).count() == 0
