"""Finding licence notices by their rarest words and where those stand.

Every notice is a short passage with a key phrase that must be there word for word. The index
lists each notice under the two words of its key phrase that are rarest in the corpus (highest
inverse document frequency), with their positions. Every place of such a word in a file says where
the notice would start; a start on which both words agree is a candidate, and it counts once the
whole key phrase stands in its place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairgauge.llm.common import text_or_empty

# Label, key phrase, and the passage around it where that is longer, as the licences themselves put it.
MENTIONS = [
    ("mit", "mit license", ""),
    ("apache", "apache license", ""),
    ("gpl", "general public license", ""),
]
NOTICES = [
    ("agpl", "affero general public license", "gnu affero general public license"),
    ("apache", "you may not use this file except in compliance with the license",
     "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license"),
    ("bsd", "redistribution and use in source and binary forms",
     "redistribution and use in source and binary forms with or without modification are permitted provided that the "
     "following conditions are met"),
    ("cc", "creative commons attribution", "licensed under a creative commons attribution 4 0 international license"),
    ("cc-by", "cc by 4 0", "licensed under cc by 4 0"),
    ("cc-by-nc", "cc by nc", "licensed under cc by nc 4 0"),
    ("cc-by-sa", "cc by sa", "licensed under cc by sa 4 0"),
    ("cc0", "cc0 1 0", "cc0 1 0 universal"),
    ("epl", "eclipse public license", "eclipse public license v 2 0"),
    ("gpl", "redistribute it and or modify it under the terms of the gnu general public license",
     "this program is free software you can redistribute it and or modify it under the terms of the gnu general public "
     "license as published by the free software foundation"),
    ("isc", "with or without fee is hereby granted",
     "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("lgpl", "lesser general public license", "gnu lesser general public license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy",
     "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
     "documentation files the software to deal in the software without restriction"),
    ("mpl", "mozilla public license", "subject to the terms of the mozilla public license v 2 0"),
    ("unlicense", "free and unencumbered software", "this is free and unencumbered software released into the public domain"),
]


def words(text_col: str) -> Column:
    """The words of a text in lower case: runs of letters, digits and characters beyond ASCII."""
    split = F.split(F.lower(text_or_empty(text_col)), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.array_remove(split, "")


def strings(values: list[str]) -> Column:
    return F.array(*map(F.lit, values))


def document_frequencies(texts: DataFrame, vocabulary: list[str]) -> dict[str, int]:
    """In how many documents each word of the notices occurs, over all ``words``."""
    seen = texts.select(F.explode(F.array_intersect(strings(vocabulary), "words")).alias("word"))
    return {r["word"]: r["count"] for r in seen.groupBy("word").count().collect()}


def index_entry(label: str, key: str, passage: str, mention: bool, rarity: dict[str, int]) -> Column:
    """A notice as a literal: its words in place, its key phrase with the offset, and the two rarest words of that."""
    place, phrase = (passage or key).split(), key.split()
    rarest = sorted(set(phrase), key=lambda w: (rarity.get(w, 0), w))
    offset = next(i for i in range(len(place)) if place[i:i + len(phrase)] == phrase)
    return F.struct(F.lit(label).alias("label"), F.lit(mention).alias("mention"), strings(place).alias("place"),
                    strings(phrase).alias("phrase"), F.lit(offset).alias("offset"),
                    F.lit(rarest[0]).alias("rare"), F.lit(rarest[min(1, len(rarest) - 1)]).alias("next_rare"))


def starts(word: str) -> str:
    """SQL: where notice ``t`` would start, by every place of ``word`` in the text and in the notice."""
    def places(of: str) -> str:
        return f"filter(transform({of}, (w, i) -> IF(w = {word}, i, NULL)), i -> i IS NOT NULL)"

    return f"flatten(transform({places('words')}, p -> transform({places('t.place')}, q -> p - q)))"


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``n_words``, ``n_base``, ``first_word``, ``last_word``, ``base_labels``, ``labels``, ``score``.

    ``n_base`` counts the places that name the MIT, Apache or GNU General Public License;
    ``first_word`` and ``last_word`` are the first and last of these places (words from 0; null
    without any) and ``base_labels`` their licences. ``labels`` adds the licences of all other
    notices found. Labels are distinct, sorted and joined by commas. ``score`` is w / (w + 4),
    where w words of the best notice stand in place; 0 without a notice.

    A null text is empty: no words, no labels. Rows repeated whole give equal rows; an empty
    table gives none. Other columns are not read.
    """
    listed = [(*n, True) for n in MENTIONS] + [(*n, False) for n in NOTICES]
    vocabulary = sorted({w for _, key, passage, _ in listed for w in (passage or key).split()})
    rarity = document_frequencies(docs.select(words(text_col).alias("words")), vocabulary)
    index = F.array(*[index_entry(*n, rarity) for n in listed])

    split = docs.select(F.col(id_col).alias("id"), words(text_col).alias("words"))
    known = split.withColumn("known", F.array_intersect(strings(vocabulary), "words"))
    likely = known.withColumn("index", index).withColumn("likely", F.expr(
        "IF(size(known) = 0, slice(index, 1, 0), filter(index, t -> size(array_except(t.phrase, known)) = 0))"))
    agreed = f"array_intersect({starts('t.rare')}, {starts('t.next_rare')})"
    there = "s + t.offset >= 0 AND slice(words, s + t.offset + 1, size(t.phrase)) = t.phrase"
    match = """s -> named_struct('label', t.label, 'mention', t.mention, 'at', s,
        'fit', size(filter(transform(t.place, (w, i) -> w <=> get(words, s + i)), same -> same)))"""
    found = likely.withColumn("found", F.expr(
        f"flatten(transform(likely, t -> transform(filter({agreed}, s -> {there}), {match})))"))
    mentions = found.select("id", F.size("words").cast("long").alias("n_words"), "found",
                            F.expr("filter(found, f -> f.mention)").alias("base"))
    return mentions.select(
        F.col("id").alias(id_col), "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min("base.at").cast("long").alias("first_word"), F.array_max("base.at").cast("long").alias("last_word"),
        F.expr("array_join(array_sort(array_distinct(base.label)), ',')").alias("base_labels"),
        F.expr("array_join(array_sort(array_distinct(found.label)), ',')").alias("labels"),
        F.expr("coalesce(array_max(found.fit) / (array_max(found.fit) + 4D), 0D)").alias("score"))
