from fairgauge.llm.preferences import format_preferences

SCHEMA = "pair_id long, side string, turn long, role string, text string, extra int"


def test_common_turns_are_the_prompt_and_the_rest_is_masked(spark):
    # Chat turns made up for the test.
    rows = [(1, s, 0, "user", "hello", 1) for s in ("chosen", "rejected")]
    rows += [(1, "chosen", 1, "assistant", "good", 1), (1, "chosen", 2, None, None, 1),
             (1, "rejected", 1, "assistant", "bad", 1), (1, "rejected", 1, "assistant", "bad", 2)]
    rows += [(2, s, 0, "user", "same", 1) for s in ("chosen", "rejected")]
    rows += [(3, "chosen", 0, "user", "alone", 1), (None, "chosen", 0, "user", "x", 1), (4, "other", 0, "user", "x", 1)]
    got = {r.pair_id: r for r in format_preferences(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got.keys() == {1, 2, 3}
    first = got[1]
    assert (first.prompt_turns, first.prompt) == (1, "<|user|>\nhello<|end|>\n")
    assert first.chosen == "<|assistant|>\ngood<|end|>\n<|user|>\n<|end|>\n"
    assert first.rejected == "<|assistant|>\nbad<|end|>\n"
    assert [(p.text, p.learn) for p in first.chosen_pieces] == [
        ("<|assistant|>\n", 0), ("good<|end|>\n", 1), ("<|user|>\n", 0), ("<|end|>\n", 0)]
    assert "".join(p.text for p in first.rejected_pieces) == first.rejected
    assert (got[2].prompt_turns, got[2].chosen, got[2].rejected) == (1, "", "")
    assert (got[3].prompt, got[3].chosen, got[3].rejected) == ("", "<|user|>\nalone<|end|>\n", "")


def test_empty_table(spark):
    assert format_preferences(spark.createDataFrame([], SCHEMA)).count() == 0
