"""Labelled pages for training the main-text extractor.

No public table says which parts of a page are its article, so pages are laid out here from the
building blocks that sites commonly use, with words drawn at random. Elements of the article carry the
attribute ``data-main``, which the extractor never sees as a feature. All content is made up.
"""

from __future__ import annotations

import random

ARTICLE_NAMES = ["article", "content", "post", "entry", "story", "main", "article-body", "post-content", "text", "entry-content"]
BOILERPLATE = {
    "menu": (["nav", "ul", "div"], ["nav", "menu", "navbar", "breadcrumb", "topnav", "main-menu", "navigation", "toc"]),
    "header": (["header", "div"], ["header", "masthead", "site-header", "top", "banner", "logo"]),
    "footer": (["footer", "div"], ["footer", "site-footer", "copyright", "bottom", "legal"]),
    "sidebar": (["aside", "div"], ["sidebar", "side", "widget", "related", "related-posts", "recommended", "trending"]),
    "notice": (["div", "section"], ["cookie", "cookie-banner", "notice", "consent", "gdpr", "popup", "modal", "newsletter", "alert"]),
    "advert": (["div", "aside", "section"], ["ad", "ads", "advert", "advertisement", "promo", "sponsored", "sponsor", "ad-slot"]),
    "form": (["form"], ["search", "login", "subscribe", "signup", "form", "contact"]),
    "comments": (["section", "div", "ol"], ["comments", "comment-list", "comment", "discussion", "replies", "disqus", "responses"]),
    "share": (["div", "ul"], ["share", "social", "tags", "meta", "author-box", "pagination"]),
}


def _words(rng: random.Random, low: int, high: int) -> str:
    parts = ["".join(rng.choice("abcdefghilmnoprstu") for _ in range(rng.randrange(2, 10))) for _ in range(rng.randint(low, high))]
    return " ".join(parts).capitalize() + rng.choice([".", ".", ".", "", "!", "?"])


def _named(rng: random.Random, tag: str, names: list[str], inside: str, chance: float = 0.85, more: str = "") -> str:
    name = f' {rng.choice(["class", "class", "id"])}="{rng.choice(names)}"' if rng.random() < chance else ""
    return f"<{tag}{name}{more}>{inside}</{tag}>"


def _boilerplate(rng: random.Random, kind: str) -> str:
    tags, names = BOILERPLATE[kind]
    tag = rng.choice(tags)
    links = "".join(f"<li><a href='/{i}'>{_words(rng, 1, 3)}</a></li>" for i in range(rng.randint(2, 8)))
    prose = "".join(f"<p>{_words(rng, 3, 40)}</p>" for _ in range(rng.randint(1, 4)))
    inside = {
        "menu": links if tag == "ul" else f"<ul>{links}</ul>",
        "header": f"<a href='/'>{_words(rng, 1, 3)}</a>" + rng.choice(["", f"<h1>{_words(rng, 1, 4)}</h1>", f"<p>{_words(rng, 2, 8)}</p>"]),
        "footer": rng.choice([f"&copy; {_words(rng, 2, 12)}", f"<p>{_words(rng, 3, 14)}</p><ul>{links}</ul>"]),
        "sidebar": f"<h3>{_words(rng, 1, 3)}</h3>" + rng.choice([f"<ul>{links}</ul>", prose]),
        "notice": rng.choice([_words(rng, 4, 30), prose]) + f"<button>{_words(rng, 1, 2)}</button>",
        "advert": rng.choice([_words(rng, 2, 20), prose, f"<a href='/x'>{_words(rng, 2, 9)}</a>"]),
        "form": f"<label>{_words(rng, 1, 4)}</label><input name='q'><button>{_words(rng, 1, 2)}</button>",
        "comments": f"<h3>{_words(rng, 1, 2)}</h3>" + "".join(f"<div class='comment'><b>{_words(rng, 1, 1)}</b><p>{_words(rng, 3, 50)}</p></div>" for _ in range(rng.randint(1, 5))),
        "share": f"<a href='/s'>{_words(rng, 1, 2)}</a> <span>{_words(rng, 1, 3)}</span>",
    }[kind]
    plain = tag in ("nav", "header", "footer", "aside", "form")
    return _named(rng, tag, names, inside, 0.5 if plain else 1.0)


def _article(rng: random.Random) -> str:
    parts = [f"<h1 data-main>{_words(rng, 2, 10)}</h1>"] if rng.random() < 0.8 else []
    for _ in range(rng.choice([1, 2, 4, 8, 14])):
        parts.append(
            rng.choices(
                [
                    f"<p data-main>{_words(rng, 1, 90)}</p>",
                    f"<p data-main>{_words(rng, 1, 3)}</p>",
                    f"<p data-main><b data-main>{_words(rng, 2, 30)}</b></p>",
                    f"<p data-main>{_words(rng, 3, 20)} <a href='/r' data-main>{_words(rng, 1, 4)}</a> {_words(rng, 1, 20)}</p>",
                    f"<h2 data-main>{_words(rng, 1, 6)}</h2>",
                    "<ul data-main>" + "".join(f"<li data-main>{_words(rng, 2, 15)}</li>" for _ in range(rng.randint(1, 5))) + "</ul>",
                    f"<blockquote data-main><p data-main>{_words(rng, 5, 40)}</p></blockquote>",
                    f"<div data-main>{_words(rng, 3, 40)}</div>",
                    f"<table data-main><tr data-main><td data-main>{_words(rng, 1, 4)}</td><td data-main>{_words(rng, 1, 4)}</td></tr></table>",
                    _boilerplate(rng, rng.choice(["advert", "share", "notice", "sidebar"])),
                ],
                [10, 3, 2, 3, 2, 1, 1, 1, 1, 2],
            )[0]
        )
    tag = rng.choice(["article", "article", "main", "div", "section"])
    body = _named(rng, tag, ARTICLE_NAMES, "".join(parts), 0.4 if tag in ("article", "main") else 0.9, " data-main")
    return f"<div class='{rng.choice(['container', 'wrapper', 'page', 'row'])}' data-main>{body}</div>" if rng.random() < 0.3 else body


def _bare_page(rng: random.Random) -> str:
    """Nothing but an article of a few plain blocks, as notes and old pages have it."""
    tags = [rng.choice(["p", "div", "div", "h1"]) for _ in range(rng.choice([1, 1, 2, 4]))]
    text = "".join(f"<{t} data-main>{_words(rng, 1, rng.choice([3, 12, 60]))}</{t}>" for t in tags)
    return f"<html><body data-main>{text}</body></html>"


def training_pages(count: int, seed: int = 5) -> list[str]:
    """``count`` pages with an article and a random choice of everything else around it, and a fifth as many
    bare ones."""
    rng = random.Random(seed)
    pages = []
    for _ in range(count):
        before = [_boilerplate(rng, k) for k in ("header", "menu", "notice", "advert", "form", "share", "sidebar") if rng.random() < 0.4]
        after = [_boilerplate(rng, k) for k in ("comments", "sidebar", "advert", "share", "form", "notice", "menu", "footer") if rng.random() < 0.45]
        pages.append(f"<html><body data-main>{''.join(before)}{_article(rng)}{''.join(after)}</body></html>")
    return pages + [_bare_page(rng) for _ in range(count // 5)]
