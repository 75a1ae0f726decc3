from fairgauge.llm.line_dedup import drop_repeated_passages
from tests.llm.rows import SCHEMA, odd_documents


def brute(rows):
    """Cut repeats by keeping every window ever seen, in order of id."""
    first, out = {}, []
    docs = sorted({(r.doc_id is not None, r.doc_id or 0, r.text) for r in rows if r.text is not None})
    cut = {}
    for has, doc, text in docs:
        lines = text.split("\n")
        content = [(i, s) for i, line in enumerate(lines) if (s := line.strip(" \t\r"))]
        gone = set()
        for n in range(len(content) - 2):
            key = tuple(s for _, s in content[n:n + 3])
            at = first.setdefault(key, (has, doc, n))
            if at != (has, doc, n):
                same = at[:2] == (has, doc)
                gone |= {content[n + k][0] for k in range(3) if not same or n + k >= at[2] + 3}
        cut[has, doc, text] = "\n".join(line for i, line in enumerate(lines) if i not in gone)
    for r in rows:
        out.append((r.doc_id, None if r.text is None else cut[r.doc_id is not None, r.doc_id or 0, r.text]))
    return out


def test_equals_brute_force(spark):
    shared = "a first shared line\n\n second shared line \nthird\tshared line\nfourth"
    rows = [(1000, f"start\n{shared}\nend", None, None, None), (1001, f"other\n{shared}", None, None, None),
            (1002, "x\nx\nx\nx\nx\ny", None, None, None), (1003, f"{shared}\n{shared}", None, None, None),
            (1004, "third\tshared line\nfourth", None, None, None)]
    docs = odd_documents(spark).union(spark.createDataFrame(rows, SCHEMA))
    got = drop_repeated_passages(docs)
    assert got.columns == [*docs.columns, "n_removed_lines"]
    result = got.collect()
    assert sorted(((r.doc_id, r.text) for r in result), key=str) == sorted(brute(docs.collect()), key=str)
    text = {r.doc_id: r.text for r in result}
    assert text[1001] == "other\n" and text[1002] == "x\nx\nx\ny" and text[1004] == rows[4][1]


def test_passages_inside_lines_are_cut(spark):
    passage = "The mill stood by the river. Nobody had used it for years! \"Who owns it?\" asked the boy."
    texts = [f"One start. {passage} One end.", f"Another start. {passage} Another end.\nLast line.", passage,
             f"Third start.\n{passage.replace('! ', '!' + chr(10))}\nThird end.",
             "\"Who owns it?\" asked the boy."]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: (r.text, r.n_removed_lines) for r in drop_repeated_passages(docs).collect()}
    assert got == {0: (texts[0], 0), 1: ("Another start. Another end.\nLast line.", 1), 2: ("", 1),
                   3: ("Third start.\nThird end.", 2), 4: (texts[4], 0)}


def test_empty_table(spark):
    assert drop_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0
