"""Line removal against comparing every line with every earlier one."""

from __future__ import annotations

import random

from ratecraft.llm.line_dedup import drop_repeated_lines, one_edit_apart


def edits(a: list[str], b: list[str]) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(last + (x != y), row[j] + 1, row[j - 1] + 1)
    return row[-1]


def plain(docs: list[tuple[int, str | None]]) -> dict[int, str | None]:
    seen, out = [], {}
    for i, text in sorted(docs):
        kept = []
        for line in (text or "").split("\n"):
            words = line.split()
            near = [s for s in seen if min(len(s), len(words)) >= 5]
            if not words or not (words in seen or any(edits(words, s) <= 1 for s in near)):
                kept.append(line)
                seen.append(words)
        out[i] = None if text is None else "\n".join(kept)
    return out


def test_random_lines(spark):
    rng = random.Random(4)
    base = [[rng.choice("abcdefgh") * 3 for _ in range(rng.randint(3, 12))] for _ in range(25)]

    def line() -> str:
        words = list(rng.choice(base))
        for _ in range(rng.choice([0, 0, 1, 1, 2, 3])):
            i = rng.randrange(len(words) + 1)
            kind = rng.randrange(3)
            words[i : i + (kind != 0)] = [] if kind == 1 else [rng.choice("xyzab") * 3]
        return rng.choice([" ", "  "]).join(words)

    docs = [(i * 7 % 101, "\n".join(line() for _ in range(rng.randint(0, 6)))) for i in range(100)]
    docs += [(200, None), (201, ""), (202, "\n\n"), (203, "long " * 300), (204, "long " * 299 + "word"), (205, "a b c d\na b c d")]
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in docs] + [(None, docs[0][1], "y", 2)], "doc_id long, text string, line string, gone int")
    rows = drop_repeated_lines(table.repartition(4)).collect()
    assert len(rows) == len(docs) + 1
    assert {r["doc_id"]: r["text"] for r in rows if r["doc_id"] is not None} == plain(docs)
    assert next(r for r in rows if r["doc_id"] is None)["text"] == docs[0][1]


def test_every_removed_line_has_a_near_copy_that_stays(spark):
    # Each line differs from the one before by one word, the last from the first by all.
    steps = [" ".join(["new"] * i + ["old"] * (6 - i)) for i in range(7)]
    docs = spark.createDataFrame([(i, s) for i, s in enumerate(steps)], "doc_id long, text string")
    left = sorted(r["doc_id"] for r in drop_repeated_lines(docs).where("text <> ''").collect())
    assert left == [0, 2, 4, 6]


def test_short_lines_repeat_only_if_equal(spark):
    docs = spark.createDataFrame([(1, "Read more\n\nRead  more\n\nRead less\nHome"), (2, "Home\nHome page\n \n")], "doc_id long, text string")
    found = {r["doc_id"]: (r["text"], r["removed_lines"]) for r in drop_repeated_lines(docs).collect()}
    assert found == {1: ("Read more\n\n\nRead less\nHome", 1), 2: ("Home page\n \n", 1)}


def test_one_edit_apart():
    for a, b in [("a b", "a b"), ("a b", "a"), ("a b", "a c"), ("a b c", "a c"), ("a", "b"), ("a b", "b a"), ("a b c", "b c d"), ("a b c", "x b y"), ("", "a"), ("", "a b")]:
        expected = edits(a.split(), b.split()) <= 1
        assert one_edit_apart(a.encode(), b.encode()) == one_edit_apart(b.encode(), a.encode()) == expected


def test_empty_table(spark):
    assert drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
