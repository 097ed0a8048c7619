"""The manifest against a tree built by plain recursion."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from wordtide.llm.manifest import document_manifest, fold_proof, merkle_manifest, siblings_digest


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(leaves: list[str], fanout: int) -> tuple[str, list[str]]:
    """Root, and for every leaf the siblings on its way up, joined."""
    nodes, below, paths = leaves, [[i] for i in range(len(leaves))], [""] * len(leaves)
    while len(nodes) > 1:
        runs = [range(i, min(i + fanout, len(nodes))) for i in range(0, len(nodes), fanout)]
        for run in runs:
            for i in run:
                for leaf in below[i]:
                    paths[leaf] += "".join(nodes[k] for k in run if k != i)
        nodes, below = ["".join(nodes[i] for i in run) for run in runs], [[leaf for i in run for leaf in below[i]] for run in runs]
        nodes = [sha(node) for node in nodes]
    return nodes[0], paths


def plain_manifest(rows: list[tuple], fanout: int) -> dict[tuple, tuple]:
    groups: dict = {}
    for group, key, digest in rows:
        groups.setdefault(group, []).append((key is not None, key or 0, digest, key))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {name: plain_tree([d for _, _, d, _ in sorted(groups[name])], fanout) for name in names}
    root, paths = plain_tree([trees[name][0] for name in names], fanout)
    found = {}
    for name, path in zip(names, paths, strict=True):
        for (_, _, digest, key), own in zip(sorted(groups[name]), trees[name][1], strict=True):
            found[name, key, digest] = (trees[name][0], root, sha(own + path))
    return found


@pytest.mark.parametrize(("fanout", "levels"), [(2, 1), (3, 2), (16, 3)])
def test_manifest_equals_a_plain_tree(spark, fanout, levels):
    sizes = {None: 5, "": 1, "é": 47, "hot": 121, "b": 27, "Z": 2, "one": 9}
    rows = [(g, k, sha(f"{g} {k}")) for g, n in sizes.items() for k in range(n)]
    rows += [("b", None, sha("x")), ("b", 3, sha("b 3")), ("b", 3, sha("other"))]
    random.Random(1).shuffle(rows)
    df = spark.createDataFrame([(*r, "old") for r in rows], "source string, doc_id bigint, leaf string, root string")
    got = merkle_manifest(df, "leaf", "doc_id", "source", fanout, levels)
    got = got.withColumns({"siblings": siblings_digest(F.col("proof")), "folded": fold_proof(F.col("leaf"), F.col("proof"))}).collect()
    want = plain_manifest(rows, fanout)
    assert len(got) == len(rows)
    assert {(r.source, r.doc_id, r.leaf): (r.subroot, r.root, r.siblings) for r in got} == want
    assert all(r.folded == r.root for r in got)


def test_tampered_documents_fail(spark, tmp_path):
    # made-up documents, nulls in every column but the key
    rows = [(i, f"Text {i}" if i % 7 else None, "en" if i % 3 else None, f"s{i % 4}" if i % 4 else None, i if i % 5 else None) for i in range(200)]
    rows += [(200, "no capitals", "en", "s1", 1), (201, "", "en", "lone", 0)]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in document_manifest(spark, str(tmp_path)).collect()}
    assert len(got) == len(rows)
    import zlib

    for doc_id, text, lang, source, n_chars in rows:
        fields = [str(doc_id), source, lang, None if n_chars is None else str(n_chars), text]
        assert got[doc_id].leaf == sha("".join("-" if f is None else f"{len(f.encode())}:{f}" for f in fields))
        changed = zlib.crc32(str(doc_id).encode()) % 5 == 0 and text is not None and text != text.lower()
        assert got[doc_id].verified == (not changed)


def test_empty_table(spark):
    assert merkle_manifest(spark.createDataFrame([], "s string, k int, d string"), "d", "k", "s").collect() == []
