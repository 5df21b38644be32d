"""Secret and personal-data spans against Python's own matcher.  All credentials and addresses are made up."""

import random
import re

import pytest
from pyspark.sql import functions as F

from kerbside.llm import personal, secrets, spans

ASSIGN = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def luhn(digits):
    twice = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(t - 9 if t > 9 else t for t in twice) % 10 == 0


def brute_secrets(text):
    spans = [("assign", m) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    spans += [("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return {(kind, *m.span()) for kind, m in spans}


def brute_personal(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    spans = [("email", m) for m in EMAIL.finditer(text)]
    spans += [("ip", m) for m in IP.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
    spans += [("card", m) for m in CARD.finditer(text) if 13 <= len(digits(m)) <= 19 and luhn(digits(m))]
    spans += [("phone", m) for m in PHONE.finditer(text) if 9 <= len(digits(m)) <= 15]
    return {(kind, *m.span()) for kind, m in spans}


def noise(pieces, seed, n=300):
    rng = random.Random(seed)
    return ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 40))) for _ in range(n)]


SECRET_PIECES = ["password", "Token", "api_key", "apikey", "SECRET", "=", ":", " ", "  ", '"', "'", "abc", "x1", "AKIA", "ABCD1234",
                 "0123456789abcdef", "deadbeef", "é", "\U0001F600", "\n", ".", "/", "Zq9"]
PERSONAL_PIECES = ["a", "b.c", "@", "x-y", ".", "com", "%", "+", "12", "255", "256", "007", "4111111111111111", "5500 0000 0000 0004",
                   "-", " ", "  ", "(", ")", "1", "9", "é", "\U0001F600", "\n", "_"]


@pytest.mark.parametrize("find, brute, pieces", [(secrets.find_secrets, brute_secrets, SECRET_PIECES),
                                                 (personal.find_personal_data, brute_personal, PERSONAL_PIECES)])
def test_base_spans_equal_python_matches(texts, find, brute, pieces):
    rows = noise(pieces, 1) + ["".join(noise(pieces, 2)), None, "", "x" * 50_000, "1 2 " * 5_000, "a@" + "b." * 3_000 + "c"]
    found = {r.doc_id: {(s.kind, s.start, s.end) for s in r.base} for r in find(texts(rows)).collect()}
    assert len(found) == len(rows)
    assert found == {i: brute(text or "") for i, text in enumerate(rows)}


def test_spans_of_long_texts_know_what_stands_before_them(texts):
    # Made-up addresses.
    text = "é ".join(f"write {'to ' * (i % 40)}u{i}@example.org" for i in range(1000))
    [row] = personal.find_personal_data(texts([text])).collect()
    assert len(row.base) == 1000
    assert all(s.value == text[s.start:s.end] and s.before == text[max(0, s.start - 64):s.start] for s in row.base)


def test_spans_apart_from_known_ones(spark):
    rng = random.Random(6)
    some = lambda n, most: [(a, a + rng.randint(1, most), "k", "", "") for a in (rng.randrange(20_000) for _ in range(n))]
    rows = [(some(700, 9), some(900, 30)), (some(5, 9), []), ([], some(5, 9))]
    found = spark.createDataFrame(rows, f"own {spans.SPAN}, known {spans.SPAN}").select(spans.apart(F.col("own"), F.col("known")).alias("free"))
    assert sorted([tuple(s) for s in r.free] for r in found.collect()) == sorted(
        [s for s in own if not any(k[0] < s[1] and k[1] > s[0] for k in known)] for own, known in rows)


def test_copied_credentials_are_examples_and_owned_ones_live(spark):
    shared, own = "token = 'exampleExample123'", "secret: onlyHere98765"
    rows = [(i, shared, f"owner{i}") for i in range(5)] + [(9, own, "owner1"), (9, own, "owner1")]
    found = secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert len(found) == 7
    assert {(r.doc_id == 9, s.live, s.owners) for r in found for s in r.found} == {(False, False, 5), (True, True, 1)}


def test_bare_tokens_count_while_they_are_live(spark):
    token = "Zk3hQ9xLm2Vb7RtYw5Pn"
    rows = [(1, f"see {token} here", "a"), (2, f"see {token[::-1]} here", "a"), (3, f"and {token[::-1]}", "b")]
    rows += [(4 + i, f"see {token[5:] + token[:5]}", owner) for i, owner in enumerate("abc")]
    found = secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {r.doc_id: [(s.kind, s.start, s.end) for s in r.found] for r in found} == \
        {1: [("token", 4, 24)], 2: [("token", 4, 24)], 3: [("token", 4, 24)], 4: [], 5: [], 6: []}


def test_cues_of_known_entities_discover_new_identifiers(texts):
    seeds = [f"write to contact: person{i}@example.org today" for i in range(8)]
    rows = seeds + ["write to contact: user#4471x today", "price: 4471x", "no cue 4471y"]
    found = {r.doc_id: [s.value for s in r.found if s.kind == "id"] for r in personal.find_personal_data(texts(rows)).collect()}
    assert found == {i: (["user#4471x"] if i == 8 else []) for i in range(len(rows))}


def test_cues_of_plain_words_discover_new_identifiers(texts):
    # Made-up addresses and account names.
    rows = [f"{word} call me at person{i}@example.org" for i, word in enumerate("so then now please just or and but".split())]
    rows += ["you can call me at user4471x", *[f"we met at {hour}pm" for hour in range(1, 9)]]
    found = {r.doc_id: [s.value for s in r.found if s.kind == "id"] for r in personal.find_personal_data(texts(rows)).collect()}
    assert found == {i: (["user4471x"] if i == 8 else []) for i in range(len(rows))}


def test_learnt_identifiers_teach_new_cues_and_count_everywhere(texts):
    # Made-up addresses and account names.
    rows = [f"please write to person{i}@example.org" for i in range(30)]
    rows += [f"please write to user{i}x or page account user{i}x" for i in range(6)]
    rows += ["page account user77x", "then user77x, left", "user3x", "then user78x left"]
    found = {r.doc_id: [s.value for s in r.found if s.kind == "id"] for r in personal.find_personal_data(texts(rows)).collect()}
    assert found == {i: [] for i in range(30)} | {30 + i: [f"user{i}x"] * 2 for i in range(6)} | \
        {36: ["user77x"], 37: ["user77x,"], 38: ["user3x"], 39: []}


def test_empty_tables_give_empty_results(texts):
    assert secrets.find_secrets(texts([])).count() == 0
    assert personal.find_personal_data(texts([])).count() == 0
