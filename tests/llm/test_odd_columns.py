"""Text operators on columns, ids and settings that could get in their way. All rows are made up."""

from pyspark.sql import functions as F

from fairgauge.llm.language import predict_languages
from fairgauge.llm.line_dedup import drop_repeated_passages
from fairgauge.llm.mixing import mix
from fairgauge.llm.near_dedup import near_duplicates

CLASHING = ["id", "mark", "own", "key", "n", "first", "passes", "last_place", "rest", "leaf", "place", "cell", "weight"]
PASSAGE = "The first sentence is here. A second one follows it. The third one ends it."


def documents(spark, ids=(1, 2, 3)):
    rows = [(ids[0], PASSAGE, "en"), (ids[1], f"Something new. {PASSAGE} And more.\nA last line.", "en"), (ids[2], None, None)]
    docs = spark.createDataFrame(rows, f"doc_id {'string' if isinstance(ids[0], str) else 'long'}, text string, lang string")
    return docs.select("*", *[F.lit(c).alias(c) for c in CLASHING])


def test_line_dedup_keeps_columns_of_any_name(spark):
    docs = documents(spark)
    cut = {r.doc_id: r for r in drop_repeated_passages(docs).collect()}
    assert (cut[2].text, cut[2].n_removed_lines, cut[2].id, cut[2].mark) == ("Something new. And more.\nA last line.", 1, "id", "mark")
    renamed = docs.drop("id").withColumnRenamed("doc_id", "id")
    assert {r.id: r.text for r in drop_repeated_passages(renamed, id_col="id").collect()} == {i: r.text for i, r in cut.items()}


def test_mixing_keeps_columns_of_any_name(spark):
    docs = documents(spark).where("text IS NOT NULL")
    mixed = mix(docs, ["lang"], {}, max_epochs=1)
    assert set(mixed.columns) == {*docs.columns, "epoch", "tokens"}
    assert {(r.doc_id, r.passes, r.last_place) for r in mixed.collect()} == {(i, "passes", "last_place") for i in (1, 2)}


def test_near_dedup_takes_text_ids_and_low_thresholds(spark):
    words = [f"w{i}" for i in range(40)]
    rows = [("b", " ".join(words)), ("a", " ".join(words[:36])), ("c", "short text"), ("d", "short text"), ("e", "quite another one")]
    docs = spark.createDataFrame(rows, "doc_id string, text string")
    for percent in (80, 50):
        found = {r.doc_id: (r.component_id, r.kept) for r in near_duplicates(docs, percent, 3).collect()}
        assert found == {"a": ("a", True), "b": ("a", False), "c": ("c", True), "d": ("c", False), "e": ("e", True)}


def test_numbers_and_fractions_are_no_letters(spark):
    docs = spark.createDataFrame([(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de"), (3, "½ ² 12 _", None)],
                                 "doc_id long, text string, lang string")
    found = {r.doc_id: (r.lang_pred, r.score) for r in predict_languages(docs, F.lit(True)).collect()}
    assert found[3] == ("und", 0.0) and found[1][0] in ("en", "de")
