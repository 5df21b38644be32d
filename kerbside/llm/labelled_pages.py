"""Labelled pages to train the extraction of main text on: common layouts, filled with made-up sentences."""

from __future__ import annotations

import random

#: Layouts: wrappers from the outside in, and whether what they hold is main text.  A number asks for that many paragraphs.
MAIN = ["article", "main", "main/article", "div.content/article", "div.post-content", "div#main-content", "section.article-body", "div.entry",
        "article/section", "div.page/main/section", "article.post/div.text", "div.story", "div.wrapper/article",
        # Wrappers that say nothing, and none at all.
        "", "", "", "div", "div", "div/div", "section", "div.row/div.col", "table/tr/td"]
BEFORE = ["nav/ul/li/a", "nav/a", "nav", "div.navbar/a", "header/h1", "header/p", "div.menu/a", "div.nav/ul/li/a", "div.cookie-notice/p", "div.ad", "div.banner", "div.header/p",
          "ul.breadcrumb/li/a", "div.notice", "form.search/label", "div.advert/p", "div.consent/p", "div.topbar/span", "div.alert/p",
          "aside/p", "div.subscribe-popup/p"]
AFTER = ["footer", "footer/p", "aside/ul/li/a", "aside/p", "div.sidebar/p", "section.comments/p", "div.comment/p", "div.comments/article/p",
         "div.related/ul/li/a", "form/p", "form/label", "div.ads/p", "div.footer/p", "div.newsletter/p", "ol.comments-list/li/p",
         "div.share/a", "div.sponsored/p", "div.widget/p", "section#comments/div.comment/p", "aside.sidebar/div/p", "div.promo",
         "form.comment-form/p", "div#disqus/p", "div.reviews/p", "div.social/a", "div.legal/p", "div.ad"]
INSIDE = ["aside/p", "div.ad", "nav/a", "div.advert/p", "form/p", "div.newsletter/p", "aside.related/a", "div.share/a", "section.comments/p",
          "div.comments/p", "footer/p", "header/nav/a", "div.notice/p", "div.cookie/p", "div.promo/p"]
KINDS = ["p", "p", "p", "p", "h2", "ul/li", "blockquote/p", "h3", "pre", "table/tr/td", "div", "figure/figcaption", "ol/li", "section/p", "header/h1"]


def _wrap(path: str, inner: str) -> str:
    for step in reversed(path.split("/") if path else []):
        for mark, attribute in ((".", "class"), ("#", "id")):
            if mark in step:
                tag, name = step.split(mark)
                inner = f'<{tag} {attribute}="{name}">{inner}</{tag}>'
                break
        else:
            inner = f"<{step}>{inner}</{step}>"
    return inner


def labelled_pages(count: int = 250, seed: int = 5) -> list[tuple[str, set[str]]]:
    """Pages and the texts of their main blocks; every text is unique in its page."""
    rng = random.Random(seed)
    pages = []
    for _ in range(count):
        used = 0

        def text(short: bool) -> str:
            nonlocal used
            used += 1
            n = rng.choice((1, 2, 4, 8)) if short else rng.choice((1, 3, 8, 20, 60))
            end = rng.choice(("", ".", ".")) if short else rng.choice((".", ".", ".", "", ":"))
            return " ".join([f"w{used}", *("".join(rng.choices("aeionrst", k=5)) for _ in range(n))]) + end

        def others(paths: list[str], most: int) -> str:
            return "".join(_wrap(path, ("© " if "foot" in path and rng.random() < 0.5 else "") + text(rng.random() < 0.6))
                           for path in rng.sample(paths, rng.randint(0, most)) for _ in range(rng.choice((1, 1, 3))))

        main, body = set(), []
        for kind in ["h1"] * rng.randint(0, 1) + [rng.choice(KINDS) for _ in range(rng.choice((1, 2, 5, 12)))]:
            block = text(kind[0] == "h")
            main.add(block)
            body.append(_wrap(kind, block))
            if rng.random() < 0.08:
                body.append(others(INSIDE, 1))
        page = others(BEFORE, 4) + _wrap(rng.choice(MAIN), "".join(body)) + others(AFTER, 4)
        pages.append((f"<html><body>{page}</body></html>", main))
    return pages
