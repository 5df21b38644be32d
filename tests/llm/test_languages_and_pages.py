"""Held-out accuracy of the language and page models.  Texts and pages are made up."""

import random

import pytest

from kerbside.llm import languages, pages
from kerbside.llm.labelled_pages import labelled_pages

SOUNDS = {"en": ["the", "and", "th", "ing", "er", "on"], "de": ["der", "und", "sch", "ung", "keit", "ü"],
          "fr": ["les", "eau", "eux", "é", "tion", "ou"], "es": ["los", "ción", "ñ", "mente", "que", "ado"]}


def sentence(rng, lang, n):
    return " ".join("".join(rng.choices(SOUNDS[lang], k=rng.randint(1, 3))) for _ in range(n))


def test_languages_of_texts_never_seen(spark):
    rng = random.Random(1)
    rows = [(i, sentence(rng, lang, rng.choice((3, 30, 300))), lang if i % 9 else None, i) for i in range(600) for lang in [rng.choice(list(SOUNDS))]]
    truth = {i: lang or "" for i, _, lang, _ in rows}
    rows += [(600 + i, text, "en", i) for i, text in enumerate([None, "", "12 34 % ½ ²", "x" * 100_000])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score long")
    found = {r.doc_id: r for r in languages.identify(docs).collect()}
    assert len(found) == len(rows)
    assert [found[600 + i].lang_pred for i in range(3)] == ["und"] * 3
    assert all(0 <= r.score <= 1 for r in found.values())
    unseen = [i for i in truth if found[i].held_out and truth[i]]
    assert len(unseen) > 100
    assert sum(found[i].lang_pred == truth[i] for i in unseen) >= 0.97 * len(unseen)
    kept = languages.with_language(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len(rows) - 3


def test_relatives_are_told_apart_in_pairs():
    rng = random.Random(3)
    texts = [(lang, sentence(rng, lang, 40)) for lang in SOUNDS for _ in range(30)]
    model = languages.LanguageModel.learn([t for _, t in texts], [lang for lang, _ in texts], dict.fromkeys(SOUNDS, "one"))
    assert len(model.within["one"].weights) == 6
    assert all(model.predict(sentence(rng, lang, 40))[0] == lang for lang in SOUNDS for _ in range(10))


def test_no_labels_no_language(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert [r.lang_pred for r in languages.identify(docs).collect()] == ["und"]
    assert languages.identify(docs.limit(0)).count() == 0


def test_documents_stay_where_none_is_labelled(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, "12 34", None), (3, None, None)], "doc_id long, text string, lang string")
    assert [r.doc_id for r in languages.with_language(docs).collect()] == [1]


def test_blocks_of_layouts_never_seen():
    field, right, blocks = pages.trained_field(), 0, 0
    for page, main in labelled_pages(150, seed=99):
        own = pages.leaf_blocks(page)
        labels = field.best([pages.describe(b) for b in own])
        right += sum(label == (b.text in main) for b, label in zip(own, labels))
        blocks += len(own)
    assert right >= 0.97 * blocks


@pytest.mark.parametrize("page, text", [
    (None, ""), ("", ""), ("<nav><a href='/'>Home</a></nav>", ""),
    ("<html><head><title>T</title><script>var t='</p>';</script></head><body><nav><ul><li><a>Home</a></ul></nav><article><h1>A &amp; B</h1>"
     "<p><b>One\n  two.<br>Thr<i>ee</i>.<p>Four.<!-- <p>no</p> --></article><section class='comments'><p>Nice!</p></section>"
     "<footer>&copy; me</footer>", "A & B One two. Three. Four."),
    ("<main><p title=\"a > b\">Whole text here.</p><pre>x\n\ty</pre></main><script>let open = 1;", "Whole text here. x y"),
])
def test_main_text(spark, page, text):
    table = spark.createDataFrame([(1, "u", page, 0)], "page_id long, url string, html string, text int")
    assert [tuple(r) for r in pages.extract(table).collect()] == [(1, "u", text)]


BODY = "<h1>A title</h1><p>One sentence here, long enough to read.</p><p>And one more of them.</p>"


@pytest.mark.parametrize("page", [
    f"<body>{BODY}</body>",
    f"<body><nav><a href=/>Home</a></nav><div class='col-md-8'>{BODY}</div><footer><p>me</p></footer></body>",
    f"<div id=x1><div class=zq7>{BODY}</div></div><div class=sidebar><p>More to read elsewhere.</p></div>",
    f"<body><svg/><script src='a.js' /><select-box></select-box>{BODY}<button>Send</button></body>",
    BODY.replace("p>", "text-card>"),
])
def test_articles_without_a_telling_wrapper(page):
    assert pages.main_text(page, pages.trained_field()) == "A title One sentence here, long enough to read. And one more of them."


def test_deeply_nested_and_cut_off_pages():
    field = pages.trained_field()
    assert pages.main_text("<article><p>Start. " + "<b>" * 20_000 + "end." + "</i>" * 20_000, field) == "Start. end."
    assert pages.main_text("<article><p>All of it. <a href='", field).startswith("All of it.")


@pytest.mark.parametrize("left_open", ["<tr><td>cell", "<font>word "])
def test_closing_tags_reach_elements_at_any_depth(left_open):
    page = "<aside><table>" + left_open * 300 + "</table></aside><article><p>" + "<i>" * 30 + "One.<p>Two.</article>"
    one, two = pages.leaf_blocks(page)[-2:]
    assert (one.text, two.text) == ("One.", "Two.")
    assert one.above == {"article", "p", "i"} and two.above == {"article", "p"}
