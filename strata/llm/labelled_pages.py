"""Labelled web pages that the extraction model learns from.

The pages are made up: common layouts put together from parts. Every element
with the attribute `main` belongs to the article, as do the elements inside it
up to one marked `other`.
"""

from __future__ import annotations

import random
import re

_WORDS = "lorem ipsum dolor sit amet consectetur adipiscing elit sed do eiusmod tempor incididunt ut labore et dolore magna aliqua".split()

#: What surrounds an article. TEXT is a sentence or more, LINKS a list of links.
AROUND = (
    "<nav>LINKS</nav>", "<nav class='menu'><ul>ITEMS</ul></nav>", "<div class='nav navigation'>LINKS</div>", "<div id='menu'><ul>ITEMS</ul></div>",
    "<header><h1>WORDS</h1>LINKS</header>", "<header class='header'><p>TEXT</p></header>", "<div id='header'><h2>WORDS</h2><p>TEXT</p></div>",
    "<div class='topbar'>WORDS</div>", "<div class='breadcrumb breadcrumbs'>LINKS</div>", "<div class='ad'>TEXT</div>", "<div class='ad'><p>TEXT</p></div>",
    "<div class='ads advert'>TEXT</div>", "<div class='advertisement'><p>TEXT</p><p>TEXT</p></div>", "<section class='sponsored sponsor promo'><h3>WORDS</h3><p>TEXT</p></section>",
    "<div class='banner'>TEXT</div>", "<aside><p>TEXT</p>LINKS</aside>", "<aside class='sidebar'><h3>WORDS</h3><p>TEXT</p></aside>", "<div id='sidebar' class='widget'><p>TEXT</p><ul>ITEMS</ul></div>",
    "<div class='cookie notice'><p>TEXT</p></div>", "<div class='cookies consent banner'>TEXT</div>", "<div class='alert notice'>TEXT</div>", "<div role='alert' class='popup modal'><p>TEXT</p></div>",
    "<section class='newsletter subscribe signup'><h3>WORDS</h3><p>TEXT</p></section>", "<form><p>TEXT</p></form>", "<div class='login search form'>WORDS</div>",
)
AFTER = (
    "<footer>TEXT</footer>", "<footer><p>TEXT</p>LINKS</footer>", "<div id='footer' class='footer'><p>TEXT</p></div>", "<div class='copyright legal'>TEXT</div>",
    "<section class='comments'><h3>WORDS</h3><div class='comment'><p>TEXT</p></div><div class='comment'><p>TEXT TEXT</p></div></section>",
    "<div id='comments'><ul><li><p>TEXT</p></li><li><p>TEXT TEXT</p></li></ul></div>", "<ol class='commentlist replies'><li class='comment reply'>TEXT</li><li class='comment reply'>TEXT</li></ol>",
    "<div class='related recommended'><h3>WORDS</h3><ul>ITEMS</ul></div>", "<div class='related'><p>TEXT</p></div>", "<div class='share social'>LINKS</div>", "<div class='pagination pager'>LINKS</div>", "<div class='disqus responses discussion'><p>TEXT</p></div>",
)
#: Elements that hold an article.
HOLDERS = ("article", "article", "article", "main", "article class='post'", "div class='content'", "div id='content' class='main'", "div class='article-body body'",
           "section class='entry post'", "div class='story text'", "div role='main'", "div class='x7'", "td", "div", "div", "main", "main")
#: What an article consists of, and what stands between its paragraphs without belonging to it.
INSIDE = ("<p>TEXT</p>", "<p>TEXT TEXT TEXT</p>", "<p>TEXT TEXT</p>", "<p>WORDS</p>", "<h2>WORDS</h2>", "<h3>WORDS</h3>", "<ul><li>TEXT</li><li>WORDS</li></ul>", "<ol><li>TEXT</li><li>TEXT</li></ol>",
          "<blockquote><p>TEXT</p></blockquote>", "<blockquote>TEXT</blockquote>", "<div>TEXT TEXT</div>", "<pre>WORDS</pre>", "<table><tr><td>WORDS</td><td>WORDS</td></tr></table>", "<figure><figcaption>WORDS</figcaption></figure>", "<section><h2>WORDS</h2><p>TEXT</p></section>")
BETWEEN = ("<div class='ad'>TEXT</div>", "<aside><p>TEXT</p></aside>", "<div class='share social'>LINKS</div>", "<div class='related'><ul>ITEMS</ul></div>", "<nav>LINKS</nav>", "<div class='newsletter promo'><p>TEXT</p></div>", "<footer>WORDS</footer>")
#: Words that say nothing about what an element holds; names are often put together with one of them.
NEUTRAL = "site page box block wrap wrapper inner outer container section area item module region left right top bottom row col grid layout slot bar global primary main".split()


def labelled_pages(n: int = 450, seed: int = 5) -> list[str]:
    """So many pages, the same for the same seed."""
    rng = random.Random(seed)
    words = lambda low, high: " ".join(rng.choices(_WORDS, k=rng.randint(low, high)))

    def filled(part: str) -> str:
        for mark, make in (("ITEMS", lambda: "".join(f"<li><a href='#'>{words(1, 3)}</a></li>" for _ in range(rng.randint(2, 6)))),
                           ("LINKS", lambda: " ".join(f"<a href='#'>{words(1, 3)}</a>" for _ in range(rng.randint(2, 6)))),
                           ("TEXT", lambda: words(3, 40).capitalize() + "."), ("WORDS", lambda: words(1, 9))):
            while mark in part:
                part = part.replace(mark, make(), 1)
        return part

    def compound(name: re.Match) -> str:
        """A class or id, often joined with a neutral word in one of the usual ways."""
        words = name[2].split()
        for i, word in enumerate(words):
            other = rng.choice(NEUTRAL)
            words[i] = rng.choice((word, word, f"{other}-{word}", f"{word}-{other}", f"{other}__{word}", f"{other}{word.capitalize()}", f"{word}{other.capitalize()}"))
        return f"{name[1]}='{' '.join(words)}'"

    def page() -> str:
        inside = ["<h1>WORDS</h1>"] * rng.randint(0, 1) + rng.choices(INSIDE, k=rng.choice((1, 1, 2, 3, 4, 6, 9, 12)))
        if rng.random() < 0.3:  # a short notice or note without a heading
            inside = ["<p>WORDS</p>"] * rng.randint(1, 3)
        for _ in range(rng.choice((0, 0, 1, 2))):
            inside.insert(rng.randint(1, len(inside)), _other(rng.choice(BETWEEN)))
        holder, around, after = rng.choice(HOLDERS), AROUND, AROUND + AFTER + AFTER
        if rng.random() < 0.2:  # a page without any names
            holder = rng.choice(("div", "div", "section"))
            around, after = ([part for part in parts if "='" not in part] for parts in (around, after))
        body = "".join(rng.sample(around, rng.randint(1, min(5, len(around))))) + f"<{holder} main>{''.join(inside)}</{holder.split()[0]}>" + "".join(rng.sample(after, rng.randint(1, 5)))
        if rng.random() < 0.4:
            body = f"<div class='wrapper page container'>{body}</div>"
        elif rng.random() < 0.3:
            body = f"<div class='{rng.choice(NEUTRAL)}'>{body}</div>"
        return f"<html><body>{filled(re.sub("(class|id)='([^']*)'", compound, body))}</body></html>"

    return [page() for _ in range(n)]


def _other(part: str) -> str:
    """Mark a part's outer element as no part of the article."""
    end = part.index(">")
    return f"{part[:end]} other{part[end:]}"
