"""Main text of pages laid out for the tests, and of broken or empty ones."""

import time

from pyspark.sql import functions as F

from wayfarer.llm.main_text import fit_main_text, main_text, read_page
from wayfarer.llm.page_layouts import training_pages

PAGE = """<html><head><title>No</title><style>p{}</style></head><body>
<header class="site-header"><a href="/">Home</a></header><nav><ul><li><a href="/a">A menu entry</a></li><li><a>More</a></li></ul></nav>
<div class="cookie-banner">We use cookies.<button>Fine</button></div>
<main><h1>Title &amp; more</h1><p>First   block,
on two lines.<p>Second <b>bold</b> &eacute;<br>end.<script>var x = "</p>";</script>
<aside class="ad">Buy this now.</aside><p>Es.</p></main>
<section class="comments"><div class="comment"><p>I liked this text a lot, thank you for writing it.</p></div></section>
<form class="search"><label>Search</label><input></form><footer>&copy; somebody</footer></body></html>"""


def test_page_parts(spark):
    rows = [(1, PAGE), (2, None), (3, ""), (4, "<p>only"), (5, "<div></span></div>")]
    df = spark.createDataFrame(rows, "page_id int, html string").select("page_id", main_text(F.col("html"), spark).alias("t"))
    got = {r.page_id: r.t for r in df.collect()}
    assert got[1] == "Title & more\nFirst block, on two lines.\nSecond bold é end.\nEs."
    assert (got[2], got[3], got[5]) == ("", "", "")


def test_optional_head_tags():
    seen = lambda html: " ".join("".join(text for _, _, text in read_page(html).pieces).split())
    head = "<html><head><meta charset=utf-8><title>No <b> here</title><noscript><img src=x></noscript><style>p{}</style>"
    assert seen(f"{head}</head><body><p>Text</p></body></html>") == "Text"
    assert seen(f"{head}<body><p>Text</p></body></html>") == "Text"
    assert seen(f"{head}<p>Text</p>") == "Text"
    assert seen(f"{head}\nText") == "Text"
    assert seen("<title>No</title><p>Text</p>") == "Text"
    model = fit_main_text()
    assert model.extract([read_page(PAGE.replace("</head>", ""))]) == model.extract([read_page(PAGE)]) != [""]


def test_held_out_layouts():
    model = fit_main_text()
    right = total = 0
    for page in map(read_page, training_pages(100, seed=77)):
        kept = model.kept(page, model.trees.log_odds(model.features(page)))
        assert all(kept[e.parent] or not k for e, k in zip(page.elements[1:], kept[1:]))
        right += sum(e.chars for e, k in zip(page.elements, kept) if k == e.main)
        total += sum(e.chars for e in page.elements)
    assert right / total > 0.97


def test_bare_and_short_pages():
    model = fit_main_text()
    pages = {"<body><div>Short note.</div></body>": "Short note.", "<p>One.</p><p>Two words.</p>": "One.\nTwo words."}
    assert model.extract([read_page(html) for html in pages]) == list(pages.values())


def test_deeply_nested_page_takes_linear_time():
    start = time.perf_counter()
    page = read_page("<b>x</i>" * 60_000)
    assert len(page.elements) == 60_001 and time.perf_counter() - start < 10
