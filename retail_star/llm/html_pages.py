"""Labelled example pages that train the main-text model.

Every page puts an article into one of several layouts, with menus, headers,
footers, sidebars, notices, adverts, forms and reader comments around and inside
it. Each block of the article carries the attribute ``data-main``. The texts are
meaningless words: the model learns from markup and from the shape of text only.
"""

from __future__ import annotations

import random

# {} takes the article.
ARTICLES = (
    "<article>{}</article>",
    "<main>{}</main>",
    "<main><article class='post'>{}</article></main>",
    "<div class='content'>{}</div>",
    "<div id='main-content'><div class='text'>{}</div></div>",
    "<div class='post-body entry'>{}</div>",
    "<section class='story'>{}</section>",
    "<div class='wrapper'><div>{}</div></div>",
    "<table><tr><td>{}</td></tr></table>",
    "{}",
)

# Blocks of an article: H a heading, P a paragraph, S a short sentence.
BLOCKS = (
    "<p data-main>P</p>", "<p data-main>P</p>", "<p data-main>P</p>", "<p data-main>P</p>",
    "<p data-main>S</p>", "<h2 data-main>H</h2>", "<h3 data-main>H</h3>", "<p data-main><b>P<br>",
    "<blockquote data-main>P</blockquote>", "<ul><li data-main>S</li><li data-main>S</li></ul>",
    "<ol><li data-main>P</li><li data-main>S</li></ol>", "<div data-main>P</div>", "<pre data-main>S</pre>",
    "<p data-main>P <a href='/x'>W</a> P</p>", "<table><tr><td data-main>S</td><td data-main>S</td></tr></table>",
    "<p data-main>L</p>", "<ul><li data-main>L</li><li data-main>L</li><li data-main>S</li></ul>", "<p data-main><a href='/x'>S</a></p>",
)

# Whole pages that are hardly more than a text.
BARE = ("<body data-main>P</body>", "<p data-main>P</p>", "<html><body><p data-main>P</p></body></html>", "<body data-main>S</body>",
        "<html><head><title>x</title></head><body><div data-main>P</div></body></html>", "<p data-main>S</p>")

# What is not the article; L is a linked word.
BEFORE = (
    "<nav><ul><li>L</li><li>L</li><li>L</li><li>L</li></ul></nav>", "<div class='menu'>L L L L L</div>",
    "<ul id='navigation'><li>L</li><li>L</li><li>L</li></ul>", "<header><h1>H</h1><p>S</p></header>",
    "<div class='header'><div class='logo'>H</div>S</div>", "<div class='breadcrumb'>L &gt; L &gt; H</div>",
    "<header><a href='/'>H</a><nav>L L L</nav></header>",
)
ANYWHERE = (
    "<div class='ad'>P</div>", "<div class='ad'>S</div>", "<div class='advert banner'><p>P</p></div>",
    "<div class='sponsored'><h4>H</h4><p>P</p></div>", "<aside class='promo'>S</aside>",
    "<div class='cookie-notice'><p>P</p><button>W</button></div>", "<div class='notice' role='alert'>S</div>",
    "<div id='consent'><p>P</p><p>L</p></div>", "<form action='/s'><label>W</label><input><p>S</p><button>W</button></form>",
    "<form class='newsletter'><h3>H</h3><p>P</p><input></form>", "<div class='share'>L L L</div>",
    "<aside><h3>H</h3><p>P</p></aside>", "<noscript>S</noscript>",
)
AFTER = (
    "<aside><h3>H</h3><ul><li>L</li><li>L</li></ul><p>P</p></aside>", "<div class='sidebar'><h3>H</h3><p>P</p><p>L</p></div>",
    "<div id='sidebar-right'><ul><li>L S</li><li>L S</li></ul></div>", "<div class='related'><h3>H</h3><p>L</p><p>L</p></div>",
    "<section class='comments'><h2>H</h2><div class='comment'><b>W</b><p>P</p></div><div class='comment'><p>S</p></div></section>",
    "<ol class='commentlist'><li><p>P</p></li><li><p>P</p></li></ol>", "<div id='comments'><p>P</p><p>S</p><p>P</p></div>",
    "<div class='replies'><article class='comment'><p>P</p></article><article class='comment'><p>S</p></article></div>",
)
FOOTERS = (
    "<footer>&copy; W.example &middot; P</footer>", "<footer><p>S</p><p>L L L</p></footer>",
    "<div class='footer'>&copy; 2020 H. S</div>", "<div id='footer'><ul><li>L</li><li>L</li></ul><p>P</p></div>",
)


def _word(draw: random.Random) -> str:
    return "".join(draw.choices("aeinorstluhd", k=draw.randint(2, 9)))


def _fill(template: str, draw: random.Random) -> str:
    def words(low: int, high: int) -> str:
        return " ".join(_word(draw) for _ in range(draw.randint(low, high)))

    def text(slot: str) -> str:
        if slot == "L":
            return f"<a href='/{_word(draw)}'>{words(1, 3)}</a>"
        if slot == "P":
            return " ".join(words(3, 18).capitalize() + "." for _ in range(draw.randint(1, 8)))
        return {"W": _word(draw), "H": words(1, 8).capitalize(), "S": words(1, 9).capitalize() + "."}[slot]

    # slots are single capitals between markup or spaces
    out, inside = [], False
    for i, c in enumerate(template):
        inside = c == "<" or (inside and c != ">")
        alone = not template[i - 1:i].isalnum() and not template[i + 1:i + 2].isalnum()
        out.append(text(c) if c in "LPHSW" and not inside and alone else c)
    return "".join(out)


def labelled_pages(n: int = 400, seed: int = 7) -> list[str]:
    """``n`` pages, the same for equal arguments."""
    draw = random.Random(seed)
    pages = []
    for _ in range(n):
        if draw.random() < 0.08:
            pages.append(_fill(draw.choice(BARE), draw))
            continue
        some = lambda parts, most: draw.sample(parts, draw.randint(0, most))
        blocks = draw.choices(BLOCKS, k=draw.randint(0, 12))
        for extra in some(ANYWHERE, 1) + (some(AFTER, 1) if draw.random() < 0.2 else []):
            blocks.insert(draw.randint(0, len(blocks)), extra)
        title = draw.choice(("<h1 data-main>H</h1>", "<h1 data-main>H</h1>", "<header><h1 data-main>H</h1></header>", ""))
        article = draw.choice(ARTICLES).format(title + "".join(blocks))
        body = some(BEFORE, 2) + some(ANYWHERE, 2) + [article] + some(ANYWHERE, 1) + some(AFTER, 2) + some(FOOTERS, 1)
        pages.append("<html><head><title>x</title></head><body>" + _fill("".join(body), draw) + "</body></html>")
    return pages
