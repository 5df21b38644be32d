import hashlib
import math

from kerbside.llm import copies, mixing


def test_the_largest_id_of_equal_texts_stays(texts):
    rows = ["a", "b", "a", None, "", "é" * 70_000, "A", "a", "é" * 70_000, "a "]
    found = {r.doc_id: r for r in copies.mark_copies(texts(rows)).collect()}
    groups = {}
    for i, text in enumerate(rows):
        groups.setdefault(text or "", []).append(i)
    for i, text in enumerate(rows):
        group = groups[text or ""]
        assert (found[i].keep_id, found[i].group_size, found[i].kept) == (max(group), len(group), i == max(group))
        assert found[i].text_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_no_documents_no_groups(texts):
    assert copies.mark_copies(texts([])).count() == 0


def test_state_keeps_what_earlier_deliveries_left(spark, texts, tmp_path):
    schema = "digest string, n_bytes int, doc_id long"
    places = [str(tmp_path / name) for name in ("arrivals", "state", "seen")]
    for delivery in ([("x", 1, 1), ("y", 1, 2)], [("x", 1, 5)]):
        spark.createDataFrame(delivery, schema).write.mode("append").parquet(places[0])
        state = copies.run_keyed_state(spark, places[0], schema, places[1], places[2])
    assert {tuple(r) for r in state.collect()} == {("x", 1, 5, 2), ("y", 1, 2, 1)}


def brute_targets(sizes, weights, most):
    """Share out word by word of what is left until no source is above its limit."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full = {}
    while True:
        left = sum(sizes.values()) - sum(full.values())
        share = {s: left * weight[s] / sum(weight[t] for t in order if t not in full) for s in order if s not in full}
        over = {s: most * sizes[s] for s in share if share[s] >= most * sizes[s]}
        if not over:
            return full | share
        full |= over
        if len(full) == len(order):
            return full


def test_targets_follow_weights_up_to_the_limit(spark):
    sizes = {"a": 10, "b": 1000, "c": 4000, "d": 50, "e": 0, "é": 700, None: 300}
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    found = {r.source: r.target for r in mixing.source_targets(table).collect()}
    expected = brute_targets(sizes, (5, 2, 1), 3)
    assert found.keys() == expected.keys()
    assert all(math.isclose(found[s], expected[s], abs_tol=1e-6) for s in found)


def test_draws_come_near_their_targets_and_repeat(texts):
    rows = [" \n".join(["w\u00a0x"] * (i % 37)) for i in range(900)] + [None, "", " ", " a b\t"]
    docs = texts(rows, sources=("a", "a", "a", "b", "c", None))
    drawn = mixing.draw_copies(docs).collect()
    assert len(drawn) == len(rows)
    assert {r.doc_id: r["size"] for r in drawn} == {i: len([w for w in (t or "").replace("\u00a0", "_").split()]) for i, t in enumerate(rows)}
    for source in ("a", "b", "c", None):
        own = [r for r in drawn if r.source == source]
        assert abs(sum(r["size"] * r.copies for r in own) - own[0].target) <= 2 * 37
        assert max(r.copies for r in own) <= 3
    assert {tuple(r) for r in mixing.draw_copies(docs.repartition(7)).collect()} == {tuple(r) for r in drawn}
    copies_of = {r.doc_id: r.copies for r in drawn if r.copies}
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    assert {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()} == copies_of


def test_nothing_to_mix(texts):
    assert mixing.draw_copies(texts([])).count() == 0


def test_a_long_document_does_not_carry_its_source_away_from_the_target(texts):
    docs = texts(["w " * (400 if i < 9 else 40 + i % 8) for i in range(900)], sources=tuple("abcdefghi"))
    drawn = mixing.draw_copies(docs).collect()
    for source in "abcdefghi":
        own = [r for r in drawn if r.source == source]
        assert abs(sum(r["size"] * r.copies for r in own) / own[0].target - 1) < 0.1
