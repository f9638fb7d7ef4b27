"""Article text of page layouts that the extractor hasn't learned from. All pages are made up.

`[...]` marks a block of the article, `{...}` text that must go.
"""

from __future__ import annotations

import re
from itertools import product

import numpy as np
import pytest

from momoflow.llm import main_text
from momoflow.llm.chain_field import best_labels, good_marginals

LONG = "The river rose for three days, and nobody in the lower town slept much before the water fell again."
MORE = "Boats were tied to the church door, while bakers carried their bread across planks laid over chairs."

LAYOUTS = {
    "template words on the body": f"""<body class="has-header has-menu has-sidebar single-post"><div class="menu"><a href="/">{{Start}}</a> <a href="/x">{{Towns}}</a></div>
        <article><h1>[High water]</h1><p>[{LONG}]</p><p>[{MORE}]</p></article><div class="sidebar"><p>{{Also read about bridges.}}</p></div></body>""",
    "column named left": f"""<div class='left main-column'><article><h2>[High water]</h2><p>[{LONG}]</p><p>[{MORE}]</p></article></div>
        <div class='right side-column'><h3>{{Most read}}</h3><ul><li><a href=/1>{{Ten old bridges}}</a></li><li><a href=/2>{{A mill for sale}}</a></li></ul></div>""",
    "wrapper named after header and footer": f"""<div id="page" class="with-header with-footer"><div id="top"><a href="/">{{The Gazette}}</a></div><div id="main"><div class="story"><h1>[High water]</h1><p>[{LONG}]</p><p>[{MORE}]</p></div></div>
        <div id="footer"><p>{{© 2020 The Gazette, all rights reserved.}}</p></div></div>""",
    "no names at all": f"""<body><nav><a href="/a">{{Home}}</a><a href="/b">{{News}}</a></nav><main><h1>[High water]</h1><p>[{LONG}]</p><ul><li>[Three bridges closed]</li><li>[No one hurt]</li></ul><p>[{MORE}]</p></main><footer><p>{{© The Gazette}}</p></footer></body>""",
    "blog with reader comments": f"""<div class="wrapper"><div class="masthead"><a href="/">{{My river diary}}</a></div><div class="entry-content"><h2>[High water]</h2><p>[{LONG}]</p><blockquote>[We shall rebuild, said the miller.]</blockquote><p>[{MORE}]</p></div>
        <ol class="comment-list"><li><div class="comment-body"><p>{{I remember that flood well, my cellar was full of fish for a week.}}</p></div></li><li><div class="comment-body"><p>{{Great text!}}</p></div></li></ol></div>""",
    "advert and sign-up inside the article": f"""<article class="post"><h1>[High water]</h1><p>[{LONG}]</p><div class="sponsored"><p>{{Buy rubber boots at half the price, today only.}}</p></div><p>[{MORE}]</p>
        <div class="newsletter"><p>{{Get our letter every Monday.}}</p><form><label>{{Your address}}</label><button>{{Send}}</button></form></div><p>[{LONG}]</p></article>""",
    "related links between article and footer": f"""<header><p>{{The Gazette}}</p></header><section class="content"><h1>[High water]</h1><p>[{LONG}]</p><p>[{MORE}]</p></section>
        <section class="related"><h2>{{More on this}}</h2><p><a href="/m">{{What a mill costs to repair after a flood}}</a></p></section><footer><a href="/i">{{Imprint}}</a></footer>""",
    "cookie notice first": f"""<div id="cookie-banner" role="dialog"><p>{{We use cookies to count visits, and you may refuse them at any time.}}</p><button>{{Fine}}</button></div>
        <div role="main"><h1>[High water]</h1><p>[{LONG}]</p><p>[{MORE}]</p></div><div role="contentinfo"><p>{{Printed in the lower town.}}</p></div>""",
    "article header with navigation before it": f"""<div class="breadcrumbs"><a href="/">{{Home}}</a> <a href="/n">{{News}}</a></div><article><header><h1>[High water]</h1></header><section><h2>[The first night]</h2><p>[{LONG}]</p></section><section><h2>[The second night]</h2><p>[{MORE}]</p></section></article>
        <aside><h3>{{Weather}}</h3><p>{{Rain until Sunday, then dry.}}</p></aside>""",
    "table layout with menus on both sides": f"""<table><tr><td class="menu"><a href="/">{{Home}}</a><br><a href="/k">{{Maps}}</a></td><td id="content"><h1>[High water]</h1><p>[{LONG}]<p>[{MORE}]</td><td class="sidebar">{{Old maps for sale}}</td></tr></table>""",
}


def article(html: str) -> str:
    blocks = main_text.page_blocks(html)
    weights, moves = main_text.train_blocks()
    scores = np.column_stack([np.zeros(len(blocks)), main_text.block_features(blocks) @ weights])
    keep = best_labels(scores, moves, np.array([0, len(blocks)]))
    return "\n".join(block[0] for block, kept in zip(blocks, keep) if kept)


@pytest.mark.parametrize("name", LAYOUTS)
def test_article_of_an_unseen_layout(name):
    page = LAYOUTS[name]
    assert article(re.sub(r"[\[\]{}]", "", page)) == "\n".join(re.findall(r"\[(.*?)\]", page))


def test_labels_and_marginals_equal_listing_all_labellings():
    draw = np.random.default_rng(4)
    first = np.array([0, 1, 6, 6, 9])
    scores, moves = draw.normal(size=(9, 2)), draw.normal(size=(2, 2))
    best, (marginals, _) = best_labels(scores, moves, first), good_marginals(scores, moves, first)
    for start, end in zip(first[:-1], first[1:]):
        ways = list(product((0, 1), repeat=int(end - start)))
        total = np.array([sum(scores[start + i, x] for i, x in enumerate(way)) + sum(moves[a, b] for a, b in zip(way, way[1:])) for way in ways])
        assert tuple(best[start:end]) == ways[total.argmax()]
        share = np.exp(total) / np.exp(total).sum()
        assert np.allclose(marginals[start:end, 1], share @ np.array(ways).reshape(len(ways), -1))
