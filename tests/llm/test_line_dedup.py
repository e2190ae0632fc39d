"""Template lines: variable fields, single lines and odd rows."""

from __future__ import annotations

from shoplens.llm.line_dedup import drop_template_lines


def run(documents, rows, **options):
    return {r.doc_id: (r.text, r.dropped) for r in drop_template_lines(documents(rows), dropped_col="dropped", **options).collect()}


def test_recurring_templates_stay_once(documents):
    own = lambda i: " ".join(chr(97 + k) * (i + 1) for k in range(i % 3 + 5))
    name = "alpha beta gamma delta epsilon zeta eta theta iota kappa".split()
    rows = [(i, f"{own(i)}\nPosted on 2024-01-{i + 10} by {name[i]} in the news section\nmenu\n\n{own(i + 50)}") for i in range(10)]
    rows += [(100 + i, "All rights reserved by the site owners") for i in range(3)]
    got = run(documents, rows, min_docs=5)
    assert got[0] == (rows[0][1], 0)
    for i in range(1, 10):
        assert got[i] == (f"{own(i)}\n\n{own(i + 50)}", 2)
    for i in range(3):
        assert got[100 + i][1] == 0
    got = run(documents, rows, min_docs=3)
    assert [got[100 + i] for i in range(3)] == [(rows[10][1], 0), ("", 1), ("", 1)]


def test_copies_and_odd_rows(documents):
    text = "one two three four\nfive six seven eight\none two three four"
    got = run(documents, [(i, text) for i in range(4)] + [(9, None), (10, ""), (11, "\n\n")], min_docs=3)
    assert got == {0: (text, 0), 1: ("", 3), 2: ("", 3), 3: ("", 3), 9: ("", 0), 10: ("", 0), 11: ("\n\n", 0)}
    assert run(documents, []) == {}
    rows = documents([(None, text), (None, text), (3, text), (4, text + "!")])
    assert sorted(r.text for r in drop_template_lines(rows, min_docs=2).collect()) == ["", "", text, "one two three four!"]


def test_fields_with_digits_match_whatever_their_value(documents):
    rows = [(i, f"Page {i + 1} of {i * 7 % 90 + 3} in the printed edition\nPrinted on {i % 9 + 1}/{i % 4 + 1} in the main hall") for i in range(80)]
    got = run(documents, rows)
    assert got == {i: (rows[0][1], 0) if i == 0 else ("", 2) for i in range(80)}


def word(n):
    return "".join(chr(97 + int(d)) for d in str(n))


def test_templates_do_not_depend_on_the_number_of_lines(documents):
    for n in (400, 4000):
        rows = [(i, f"This story was written by {word(i % 100)} {word(i * 37 // 100 % 100)} for the evening paper") for i in range(n)]
        # Rare among the lines that start alike, but always the same.
        rows += [(n + i, "This story was taken from another site with their kind permission") for i in range(12)]
        got = run(documents, rows)
        assert sorted(i for i, (_, dropped) in got.items() if not dropped) == [0, n]


def test_different_sentences_with_a_common_opening_stay(documents):
    rows = [(i, f"It is the {word(i)} {word(i + 5000)}\nIt is the {word(i)}") for i in range(100)]
    assert run(documents, rows) == {i: (text, 0) for i, text in rows}


def test_short_lines_take_part(documents):
    rows = [(i, f"All rights reserved.\nLes.\n\n{word(i)} {i}\nPage {i}") for i in range(12)]
    assert run(documents, rows) == {i: (text, 0) if i == 0 else (f"\n{word(i)} {i}\nPage {i}", 2) for i, text in rows}
