"""The phrase index against a plain search of every window.  Texts are made up."""

import random
import re

import pytest

from kerbside.llm import phrases

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute(text, items, window):
    words, hit, found = words_of(text), set(), set()
    for name, item in items:
        own = words_of(item)
        for i in range(max(1, len(own) - window + 1) if own else 0):
            phrase = own[i:i + window]
            for at in range(len(words) - len(phrase) + 1):
                if words[at:at + len(phrase)] == phrase:
                    hit |= set(range(at, at + len(phrase)))
                    found.add(name)
    return len(words), len(hit), sorted(n for n in found if n is not None)


@pytest.mark.parametrize("block_bytes", [1 << 20, 60])
def test_hits_equal_a_plain_search(spark, texts, block_bytes):
    rng = random.Random(3)
    say = lambda n, letters="abcd": " ".join(rng.choice(letters) for _ in range(n))
    items = [("10", "A, b! c"), ("9", say(12)), ("é", "É x é"), (None, say(6)), ("0", None), ("00", " . "), ("9", say(7)), ("2", "a a a a a a")]
    rows = [None, "", "...", "a", "É x é é", "É-x é!", "a " * 400] + [say(rng.randint(0, 60), "abcd,e") for _ in range(60)]
    table = spark.createDataFrame(items, "item_id string, text string")
    docs = texts(rows).withColumnRenamed("row", "found")
    found = phrases.find_phrases(docs, table, window=5, block_bytes=block_bytes).collect()
    assert len(found) == len(rows)
    for r in found:
        own = brute(rows[r.doc.doc_id], items, 5)
        assert (r.found.n_words, r.found.n_hit, r.found["items"]) == own
        assert sum(s.end - s.start for s in r.found.spans) == own[1]
    kept = phrases.without_leaks(docs, table, window=5)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r.doc.doc_id for r in found if not r.found.n_hit}


def test_nothing_to_search(spark, texts):
    none = spark.createDataFrame([], "item_id long, text string")
    assert [r.found.n_hit for r in phrases.find_phrases(texts(["a b"]), none).collect()] == [0]
    assert phrases.find_phrases(texts([]), none).count() == 0
