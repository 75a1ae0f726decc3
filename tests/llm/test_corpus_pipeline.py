import random

from corpus_pipeline import STAGES, run
from tests.llm.rows import SCHEMA, made_up_text, odd_documents


def test_stages_keep_clean_documents_once(spark, tmp_path):
    rng = random.Random(8)
    clean = [(i, made_up_text(rng, 60, 4), "en", "a", None) for i in range(300)]
    copies = [(1000 + i, clean[i][1], "en", "a", None) for i in range(40)]
    near = [(2000 + i, clean[i][1].replace("\n", " ", 3) + " end", "en", "a", None) for i in range(20)]
    junk = [(3000 + i, clean[i][1].replace(" ", "### "), "en", "a", None) for i in range(20)]
    docs = spark.createDataFrame(clean + copies + near + junk, SCHEMA)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    left = []
    for name, stage in STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        left.append({r.doc_id for r in docs.collect()})
    assert left[0] == {r[0] for r in clean + copies + near}
    assert left[1] == {r[0] for r in clean + near}
    assert left[2] == {r[0] for r in clean}
    packed = run(spark, str(tmp_path)).groupBy("sequence_id").sum("length").collect()
    assert packed and max(r[1] for r in packed) <= 2048


def test_odd_rows_pass_through(spark, tmp_path):
    odd_documents(spark, 300).write.parquet(str(tmp_path / "documents.parquet"))
    assert run(spark, str(tmp_path)).count() > 0


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert run(spark, str(tmp_path)).count() == 0
