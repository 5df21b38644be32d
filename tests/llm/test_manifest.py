import hashlib

import pytest
from pyspark.sql import functions as F

from kerbside.llm import manifest
from kerbside.llm.places import numbered

COLUMNS = "doc_id long, source string, lang string, n_chars long, text string, steps int"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def tree_of(digests):
    """Root of a hash tree and, per leaf, the digests before and after it on each level."""
    paths, under = [[] for _ in digests], [[i] for i in range(len(digests))]
    while len(digests) > 1:
        for start in range(0, len(digests), 2):
            run = digests[start:start + 2]
            for k in range(len(run)):
                for leaf in under[start + k]:
                    paths[leaf].append(("".join(run[:k]), "".join(run[k + 1:])))
        under = [sum(under[i:i + 2], []) for i in range(0, len(under), 2)]
        digests = [digest("".join(digests[i:i + 2])) for i in range(0, len(digests), 2)]
    return digests[0], paths


def expected(rows):
    langs = sorted({r[2] for r in rows}, key=lambda lang: (lang is not None, (lang or "").encode()))
    groups = [sorted((r for r in rows if r[2] == lang), key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r))) for lang in langs]
    trees = [tree_of([leaf_of(r) for r in group]) for group in groups]
    root, tops = tree_of([subroot for subroot, _ in trees])
    return sorted((str(r[0]), leaf_of(r), subroot, root, digest("".join(a + b for a, b in path + top)))
                  for group, (subroot, paths), top in zip(groups, trees, tops) for r, path in zip(group, paths))


def found(spark, rows, **keep):
    return manifest.manifest(spark.createDataFrame(rows, COLUMNS), keep)


@pytest.mark.parametrize("levels", [2, 10])
def test_manifest_equals_trees_built_one_by_one(spark, levels):
    rows = [(i, "a", "en", i, f"text {i}", 0) for i in range(19)] + [(i, None, "de", None, "ü" * i, 0) for i in range(40, 45)]
    rows += [(99, "b", None, 5, None, 0), (98, "b", "é", 5, "", 0), (7, "twice", "en", 7, "text", 0), (None, None, None, None, None, 0),
             (97, "long", "fr", 9, "long " * 50_000, 0)]
    out = manifest.manifest(spark.createDataFrame(rows, COLUMNS), levels=levels).withColumn("proof", manifest.proof_digest(F.col("steps")))
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, r.proof) for r in out.collect()) == expected(rows)


def test_a_proof_holds_for_its_own_leaf_only(spark):
    rows = [(i, "a", "en" if i % 3 else "de", i, f"text {i}", 0) for i in range(20)]
    changed = F.when(F.col("doc_id") == 4, F.lit("other")).otherwise(F.col("text"))
    other = manifest.leaf_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), changed)
    out = found(spark, rows, other=other).withColumn("folded", manifest.fold(F.col("other"), F.col("steps")))
    assert [r.doc_id for r in out.where("folded <> root").collect()] == [4]


def test_one_document_is_the_root_and_none_gives_no_rows(spark):
    rows = [(1, "a", "en", 1, "x", 0)]
    row = found(spark, rows).first()
    assert row.leaf == row.subroot == row.root == leaf_of(rows[0]) and row.steps == []
    assert found(spark, rows[:0]).count() == 0


def test_places_go_on_across_ranges(spark):
    rows = spark.range(5000).select((F.col("id") % 7 == 0).alias("rare"), F.when(F.col("id") % 2 == 0, F.col("id")).alias("value"))
    placed = numbered(rows, ["rare"], ["value"]).collect()
    for rare in (True, False):
        own = sorted((r for r in placed if r.rare == rare), key=lambda r: r.place)
        assert [r.place for r in own] == list(range(len(own))) and {r.size for r in own} == {len(own)}
        assert [r.value is not None for r in own] == sorted(r.value is not None for r in own)
        values = [r.value for r in own if r.value is not None]
        assert values == sorted(values)
