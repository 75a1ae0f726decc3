import random

from hypothesis import given, settings, strategies as st

from fairgauge.llm.quality import judge, quality_report, repeated_window_words, text_counts
from tests.llm.rows import SCHEMA, made_up_text, odd_documents


@settings(deadline=None, max_examples=200)
@given(st.lists(st.sampled_from("ab"), max_size=40), st.integers(1, 4))
def test_repeated_windows_equal_brute_force(words, copies):
    words = words * copies
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    assert repeated_window_words(words) == len(covered)


def test_counts_of_a_text():
    text = "A b# é\xa0x\n\n A b\nA b\r\nA b\n \t\nA b\nWHAT?!"
    assert text_counts(text) == (12, 20, 1, 1, 0, 6, 9, 2)
    assert text_counts("") == (0,) * 8


def test_junk_fails_by_the_rule_it_breaks_and_clean_rows_stay(spark):
    rng = random.Random(5)
    clean = [(i, made_up_text(rng, 60, 3), "en", "a", None) for i in range(300)]
    junk = [(1000, " ".join(w + "###" for w in clean[0][1].split()), "en", "a", None),
            (1001, clean[1][1].upper(), "en", "a", None), (1002, clean[2][1][:40], "en", "a", None),
            (1003, "one phrase of exactly eight words said again " * 9, "en", "a", None),
            (1004, " ".join(clean[3][1].split()[:5] * 1), "en", "rare", None), (1005, None, "en", "a", None)]
    docs = spark.createDataFrame(clean + junk, SCHEMA)
    report = {r.doc_id: r for r in quality_report(docs).collect()}
    assert sum(not report[i].kept for i in range(300)) == 0
    assert [report[i].failed_rule for i in range(1000, 1006)] == [
        "symbols_per_word", "capitals_share", "base", "base", "base", "base"]
    judged = {r.doc_id: r.quality.kept for r in judge(docs).collect()}
    assert judged == {i: r.kept for i, r in report.items()}


def test_odd_rows(spark):
    docs = odd_documents(spark)
    assert quality_report(docs).count() == judge(docs).count() == docs.count()
    assert judge(docs).columns == [*docs.columns, "quality"]
    assert quality_report(spark.createDataFrame([], SCHEMA)).count() == 0
