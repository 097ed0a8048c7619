"""Jobs without reference SQL, checked against direct Python computations."""

import os
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wordtide.functions.text import normalize, words
from wordtide.plans import approx, feed

# letters of several scripts, digits, punctuation, controls and look-alikes
# such as the Kelvin sign and dotted capital I, which lower-case to ASCII
ALPHABET = st.sampled_from(list("aZq Mz09 \t\n\r.,;'-_—“”") + ["é", "ß", "K", "İ", "Ω", "ж", "中", "\U0001F600", "﻿"])


@settings(max_examples=10, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=40), min_size=1, max_size=30))
def test_normalize_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "value string")
    got = [tuple(r) for r in df.select(normalize(F.col("value")), words(normalize(F.col("value")))).collect()]
    want = []
    for t in texts:
        n = re.sub(r"[^a-zA-Z ]", "", t).lower()
        want.append((n, [w for w in n.split(" ") if w]))
    assert got == want


def test_approx_top_words_within_bounds(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    true = {r.word: r.cnt for r in feed.cumulative_keywords(spark, tables).collect()}
    n = sum(true.values())
    ranked = sorted(true.items(), key=lambda kv: (-kv[1], kv[0]))
    t = ranked[min(99, len(ranked) - 1)][1]
    got = approx.approx_cumulative_top_words(spark, tables).collect()
    assert len(got) <= 100
    assert [r.rank for r in got] == list(range(1, len(got) + 1))
    assert all(abs(r.cnt - true.get(r.word, 0)) <= 0.001 * n for r in got)
    present = {r.word for r in got}
    assert all(w in present for w, c in true.items() if c >= t + 0.002 * n)
    assert all(true.get(w, 0) >= t - 0.002 * n for w in present)
    order = [(-r.cnt, r.word) for r in got]
    assert order == sorted(order)
