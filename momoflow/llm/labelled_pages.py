"""Hand-labelled page layouts from which the main-text extractor learns.

Elements marked `data-main` hold the article. The wording is invented: before use,
each {n} becomes a run of about n invented words, so that layouts teach structure
and not vocabulary.
"""

from __future__ import annotations

import random
import re

LAYOUTS = [
    # News page with semantic elements.
    """<html><head><title>{8}</title></head><body><header><a href="/">{2}</a><nav><ul><li><a href="/a">{1}</a><li><a href="/b">{1}</a><li><a href="/c">{1}</a></ul></nav></header>
    <div class="ad">{9}</div><article><h1 data-main>{8}</h1><p data-main>{60}</p><p data-main>{4}</p><p data-main>{90}</p><aside><h3>{2}</h3><a href="/x">{7}</a></aside><p data-main>{40}</p><p data-main>{1}</p></article>
    <section class="comments"><h3>{2}</h3><div class="comment"><b>{1}</b><p>{30}</p></div><div class="comment"><p>{12}</p></div><form><label>{2}</label><button>{1}</button></form></section>
    <footer>&copy; 2021 {3} <a href="/p">{2}</a></footer></body></html>""",
    # A short article and a plain footer.
    """<nav><ul><li><a href="/a">{1}</a></li><li><a href="/b">{1}</a></li></ul></nav><div class="ad">{12}</div><article><h1 data-main>{4}</h1><p data-main><b>{3}<br></article><footer>&copy; {2} &middot; {12}</footer>""",
    """<nav><a href="/b">{1}</a></nav><div class="ad">{6}</div><article><h1 data-main>{2}</h1><p data-main>{2}</p><p data-main>{25}</p></article><footer>&copy; {2} &middot; {30}<p>{9}</p></footer>""",
    # Blog in plain division elements.
    """<body><div id="header"><div class="logo">{2}</div><div class="menu"><a href="/">{1}</a> <a href="/">{1}</a></div></div><div id="cookie-notice">{18} <button>{1}</button></div>
    <div class="content"><div class="post-body"><h2 data-main>{6}</h2><div data-main>{80}</div><div data-main>{50}</div><blockquote data-main>{20}</blockquote><ul><li data-main>{8}</li><li data-main>{5}</li></ul><div data-main>{6}</div></div>
    <div class="share"><a href="/s">{1}</a><a href="/s">{1}</a></div><div class="related"><h4>{2}</h4><p><a href="/r">{8}</a></p><p><a href="/r">{9}</a></p></div></div>
    <div id="sidebar"><h4>{2}</h4><p>{25}</p><ul><li><a href="/1">{4}</a></li><li><a href="/2">{5}</a></li></ul></div><div id="comments"><p>{35}</p><p>{14}</p></div><div id="footer"><p>{12}</p></div></body>""",
    # Article inside a main element, with a newsletter form and an advert in the text.
    """<body><header><h1>{2}</h1><form action="/search"><input><button>{1}</button></form></header><main><h1 data-main>{7}</h1><p data-main>{70}</p><div class="advert"><p>{15}</p></div><p data-main>{45}</p>
    <div class="newsletter-signup"><p>{14}</p><form><label>{2}</label></form></div><h2 data-main>{3}</h2><p data-main>{66}</p><table><tr><td data-main>{2}</td><td data-main>{2}</td></tr></table><pre data-main>{12}</pre></main>
    <aside class="sidebar"><h3>{3}</h3><p>{40}</p></aside><footer><ul><li><a href="/">{1}</a></li></ul><p>{20}</p></footer></body>""",
    # Notices before and inside the article, comments inside it.
    """<body><div role="alert" class="notice"><p>{22}</p></div><nav class="breadcrumb"><a href="/">{1}</a> <a href="/">{2}</a></nav><article class="entry"><header><h1 data-main>{9}</h1></header><div class="notice"><p>{16}</p></div>
    <p data-main>{35}</p><figure><figcaption data-main>{9}</figcaption></figure><p data-main>{75}</p><section id="comments"><h2>{1}</h2><article class="comment"><p>{45}</p></article><article class="comment"><p>{5}</p></article></section></article><footer><p>{8}</p></footer></body>""",
    # Old page laid out in tables.
    """<body><table><tr><td class="nav"><a href="/">{1}</a><br><a href="/">{2}</a></td><td class="main"><h1 data-main>{5}</h1><p data-main>{95}<p data-main>{55}<p data-main>{8}</td><td class="right"><div class="banner">{10}</div></td></tr></table><div class="copyright">&copy; {5}</div></body>""",
    # Names of the template on outer elements; the article is in a column named after its side.
    """<body class="page header-fixed menu-open sidebar-right"><div class="header"><a href="/">{3}</a></div><div class="right content-column"><h1 data-main>{6}</h1><p data-main>{50}</p><p data-main>{9}</p></div><div class="left menu-column"><p>{12}</p><ul><li><a href="/a">{3}</a></li></ul></div></body>""",
    """<div class="sidebar-layout"><div class="left"><article><h1 data-main>{5}</h1><p data-main>{40}</p><p data-main>{3}</p></article></div><div class="right"><h4>{2}</h4><p>{20}</p></div></div><div class="bottom footer"><p>{8}</p></div>""",
    # Sections with headings in the article; more sections after it.
    """<header><div>{4}</div></header><main><article><header><h1 data-main>{6}</h1><p data-main>{20}</p></header><section><h3 data-main>{3}</h3><p data-main>{40}</p></section><section><h3 data-main>{2}</h3><ol><li data-main>{9}</li><li data-main>{3}</li></ol></section></article>
    <section class="recommended"><h3>{3}</h3><ul><li><a href="/1">{9}</a></li></ul></section></main><aside><p>{15}</p></aside><footer><a href="/">{1}</a></footer>""",
    # Articles without any names, between a menu and a footer.
    """<nav><a href="/">{1}</a></nav><div><h1 data-main>{4}</h1><p data-main>{40}</p><h2 data-main>{3}</h2><p data-main>{60}</p></div><footer><p>{10}</p></footer>""",
    # A single paragraph beside a short article.
    """<header><a href="/">{1}</a></header><article><h1 data-main>{3}</h1><p data-main>{20}</p></article><div class="widget"><p>{6}</p></div>""",
    """<div class="content"><h1 data-main>{3}</h1><p data-main>{40}</p><p data-main>{20}</p></div><div id="side"><p>{14}</p></div><div class="legal"><p>{5}</p></div>""",
    # Table cells whose names tell them apart, without links in the last one.
    """<table><tr><td id="left-menu"><a href="/">{1}</a></td><td class="text"><h2 data-main>{3}</h2><p data-main>{30}<p data-main>{12}</td><td class="promo">{4}</td></tr><tr><td class="legal">{9}</td></tr></table>""",
]

_SYLLABLES = "ba co der en fi gla hou im ja ke lo mi na or pe qui ra so ter un va wi xe yo zu ção ß é ли ка но".split()


def _wording(words: int, draw: random.Random) -> str:
    count = max(1, round(words * draw.uniform(0.4, 1.8)))
    found = ["".join(draw.choices(_SYLLABLES, k=draw.randint(1, 4))) + draw.choice(["", "", "", "", "", ",", "."]) for _ in range(count)]
    return " ".join(found).capitalize() + (draw.choice([".", ".", "", "!"]) if words > 5 else "")


def labelled_pages(copies: int = 30, seed: int = 3) -> list[str]:
    """Every layout `copies` times with wording of its own. Some pages go without class
    names, others repeat or shorten the article, as pages do."""
    draw = random.Random(seed)
    pages = []
    for layout in LAYOUTS:
        for _ in range(copies):
            page = re.sub(r"\{(\d+)\}", lambda found: _wording(int(found[1]), draw), layout)
            if draw.random() < 0.15:
                page = re.sub(r' class="(?!comment|ad)[^"]*"', "", page)
            if draw.random() < 0.4:
                more = "".join(f"<p data-main>{_wording(draw.choice([2, 10, 50, 120]), draw)}</p>" for _ in range(draw.randint(1, 25)))
                page = re.sub(r"(<p data-main>)", lambda found: more + found[1], page, count=1)
            pages.append(page)
    return pages
