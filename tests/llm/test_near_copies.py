"""Groups of near copies larger than a long list, against every pair compared."""

import random

import pyarrow as pa
from pyspark.sql import functions as F

from tests.compare import plan_of
from wordtide.llm import batches, near_duplicates
from wordtide.llm.near_duplicates import link_near_duplicates


def shingles(text):
    words = text.split()
    return {tuple(words[i : i + 4]) for i in range(len(words) - 3)}


def components_by_brute_force(texts):
    sets = [shingles(text) for text in texts]
    component = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) and component[i] != component[j]:
                low, high = sorted((component[i], component[j]))
                component = [low if c == high else c for c in component]
    return dict(enumerate(component))


def components(spark, texts):
    rows = link_near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    return {r.doc_id: r.component_id for r in rows}


def test_large_group_of_near_copies_matches_brute_force(spark):
    # made-up copies of one text with up to eleven replaced words
    rng = random.Random(5)
    base = [f"w{rng.randrange(5000)}" for _ in range(150)]
    texts = []
    for _ in range(300):
        words = list(base)
        for _ in range(rng.randrange(12)):
            words[rng.randrange(150)] = f"x{rng.randrange(10**6)}"
        texts.append(" ".join(words))
    assert components(spark, texts) == components_by_brute_force(texts)


def test_two_large_groups_joined_by_one_pair_only(spark):
    # made-up: twelve replaced words part the groups, and two texts between them are the only bridge
    base = [f"w{i}" for i in range(200)]

    def text(replaced, own=None):
        words = list(base)
        for n in range(replaced):
            words[8 * n + 4] = f"r{n}"
        if own is not None:
            words[110 + own] = f"own{own}"
        return " ".join(words)

    groups = [text(0, i) for i in range(60)] + [text(12, i) for i in range(60)]
    expected = components_by_brute_force(groups)
    assert set(expected.values()) == {0, 60}
    assert components(spark, groups) == expected
    joined = [*groups, text(4), text(8)]
    assert set(components_by_brute_force(joined).values()) == {0}
    assert set(components(spark, joined).values()) == {0}


def test_documents_that_share_a_template_only_are_not_all_compared(spark, monkeypatch):
    # made-up: 120 words of template and 60 own ones; the last two texts copy own words of others as well
    template = [f"t{i}" for i in range(120)]
    texts = [" ".join(template + [f"own{n}x{i}" for i in range(60)]) for n in range(200)]
    texts += [texts[7] + " more", texts[90].replace("t50 ", "changed ")]
    placed, compared = near_duplicates._placed, []

    def recorded(*args):
        compared.append(placed(*args))
        return compared[-1]

    monkeypatch.setattr(near_duplicates, "_placed", recorded)
    assert components(spark, texts) == components_by_brute_force(texts)
    assert compared[0].filter("stray").count() > 100
    assert compared[-1].filter("stray").count() == 0


def test_strays_of_a_crowd_are_compared_in_blocks(spark, monkeypatch):
    # made-up: every text replaces its own words in a tenth of a common text, so most pairs are just not similar
    monkeypatch.setattr(near_duplicates, "CROWD_BLOCK", 16)
    rng = random.Random(3)
    texts = []
    for n in range(150):
        words, at = [f"w{i}" for i in range(200)], rng.randrange(170)
        words[at : at + 17 + n % 12] = [f"own{n}x{i}" for i in range(17 + n % 12)]
        texts.append(" ".join(words))
    expected = components_by_brute_force(texts)
    assert len(set(expected.values())) > 20
    assert components(spark, texts) == expected


def test_texts_outside_the_pairs_are_not_moved(spark, capsys):
    texts = spark.createDataFrame([(i, f"text {i}") for i in range(9)], "id bigint, text string")
    pairs = spark.createDataFrame([(1, 2), (1, 5)], "a bigint, b bigint")
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        found = near_duplicates._texts_of(pairs, texts)
        assert sorted(r.id for r in found.collect()) == [1, 2, 5]
        assert "hashpartitioning" not in plan_of(found, capsys)
    finally:
        spark.conf.set(limit, before)


def test_python_functions_get_small_batches_of_long_texts(spark):
    def sizes(parts):
        for batch in parts:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], names=["size"])

    texts = spark.range(0, 40, 1, 1).select(F.repeat(F.lit("text"), 1 << 18).alias("text"))
    before = spark.conf.get(batches.BATCH_SETTING)
    found = [row.size for row in batches.written(texts.mapInArrow(sizes, "size bigint"), "sizes").collect()]
    assert sum(found) >= 40 << 20
    assert max(found) < 2 * batches.BATCH_BYTES
    assert spark.conf.get(batches.BATCH_SETTING) == before
