"""Suggested file names against plain comparison of every pair."""

import random

from tests.tables import write_table
from wordtide.operators.near_names import nearest_names
from wordtide.plans import usage


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def folded(name):
    return "".join(c.lower() if c.isascii() else c for c in name)


def edited(rng, name, edits):
    for _ in range(edits):
        at, kind = rng.randrange(len(name) + 1), rng.randrange(3)
        name = name[:at] + ("" if kind == 0 else rng.choice("abÉé ")) + name[at + (kind != 1) :]
    return name


def test_nearest_names_equal_comparing_every_pair(spark):
    # made-up names of all lengths around the border between the two kinds of keys
    rng = random.Random(11)
    known = {"", "a", "ab", "a" * 15, "a" * 17, "é" * 16, "inbox/😀.txt"}
    known |= {"".join(rng.choice("abcdE") for _ in range(rng.randrange(1, 24))) for _ in range(120)}
    known |= {f"inbox/000/report {n:05d}.txt" for n in range(60)}
    wanted = {edited(rng, name, rng.randrange(4)) for name in sorted(known) for _ in range(3)} | {"nothing like it at all", "inbox/x.txt"}
    want = set()
    for name in wanted:
        found = [(distance(folded(name), folded(other)), other) for other in known]
        least = min(found)[0]
        want |= {(name, other, d) for d, other in found if d == least <= 2}
    sides = (spark.createDataFrame([(n,) for n in sorted(names)], "name string") for names in (wanted, known))
    assert len(want) > 300
    assert {tuple(r) for r in nearest_names(*sides).collect()} == want


def test_requests_without_a_file_get_suggestions(spark, scratch_dir):
    files = [("inbox/notes.txt", "x"), ("inbox/café.txt", "x"), ("inbox/notes.tx", None), ("inbox/other.txt", "")]
    write_table(spark.createDataFrame(files, "path string, content string"), scratch_dir, "text_files")
    asked = ["inbox/NOTES.TXT", "inbox/notes.txt ", "inbox/CAFÉ.txt", "inbox/notes.txt", "inbox/notes.tx", None, "far away", "inbox/NOTES.TXT"]
    write_table(spark.createDataFrame(list(enumerate(asked)), "request_id bigint, file_name string"), scratch_dir, "keyword_requests")
    got = {tuple(r) for r in usage.missing_file_suggestions(spark, scratch_dir).collect()}
    assert got == {(0, "inbox/notes.txt", 0), (1, "inbox/notes.txt", 1), (2, "inbox/café.txt", 1), (7, "inbox/notes.txt", 0)}
