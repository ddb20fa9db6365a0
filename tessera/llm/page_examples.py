"""Labelled web pages that the page-text model is trained on.

They are made up: the usual parts of a page, each marked as main text (``data-main``) or not
(``data-other``), put together in the usual ways.
"""

from __future__ import annotations

_SENTENCE = "The river had risen over night, and nobody in the village could remember a spring as wet as this one. "
_LONG = [f"<p>{_SENTENCE * n}</p>" for n in (2, 4, 7)]
_SHORT = ["<p>Nobody knew.</p>", "<p>So it went on | for a while.</p>", "<p>Yes.</p>", "<h2>The next morning</h2>"]
_TEXT = "<h1>A wet spring in the village</h1>" + _LONG[0] + _SHORT[0] + _LONG[1] + _SHORT[3] + _SHORT[1] + _LONG[2] + _SHORT[2]
_RICH = _TEXT + "<ul><li>First the bridge.</li><li>Then the mill, which had stood for two hundred years.</li></ul>" \
    f"<blockquote>{_SENTENCE}</blockquote><table><tr><td>March</td><td>210 mm</td></tr></table><pre>x = 1</pre><figure><figcaption>The bridge</figcaption></figure>"

#: Elements that hold the main text.
MAIN = ("article", "main", 'div id="content"', 'div class="post-body"', 'div class="entry-content"', 'section class="article-text"', 'div class="story"',
        'div role="main"', 'div itemprop="articleBody"')
_LINKS = "".join(f'<li><a href="/{x}">{x}</a></li>' for x in ("Home", "News", "Weather", "About us"))
#: What surrounds it.
AROUND = (
    f"<nav data-other><ul>{_LINKS}</ul></nav>", f'<ul class="menu" data-other>{_LINKS}</ul>', f'<div class="navigation" data-other>{_LINKS}</div>',
    f'<header data-other><div class="logo">The Daily River</div><p>{_SENTENCE}</p></header>', '<div class="header" data-other><p>The Daily River</p></div>',
    f'<div class="breadcrumb" data-other>{_LINKS}</div>', f'<aside data-other><h3>Most read</h3><p>{_SENTENCE}</p><ul>{_LINKS}</ul></aside>',
    f'<div class="sidebar" data-other><h3>Most read</h3><p>{_SENTENCE}</p></div>', f'<div id="sidebar" class="widget" data-other><p>{_SENTENCE * 2}</p></div>',
    f'<div class="ad" data-other>{_SENTENCE}</div>', '<div class="ad" data-other>Buy now.</div>', f'<div class="advert" data-other><p>{_SENTENCE * 2}</p></div>',
    f'<div class="advertisement banner" data-other><p>{_SENTENCE}</p></div>', f'<div class="sponsored promo" data-other><p>{_SENTENCE}</p></div>',
    f'<div class="cookie-notice" data-other><p>{_SENTENCE}</p><button>Accept</button></div>', '<div id="cookie-consent" class="notice" role="dialog" data-other>We use cookies.</div>',
    f'<div class="popup modal" data-other><p>{_SENTENCE}</p></div>', '<form data-other><label>Name</label><input><select><option>One</option></select><button>Send</button></form>',
    f'<form class="newsletter subscribe" data-other><p>{_SENTENCE}</p><button>Subscribe</button></form>',
    f'<section class="comments" data-other><h3>2 comments</h3><div class="comment"><p>{_SENTENCE}</p></div><div class="comment"><p>Me too.</p></div></section>',
    f'<div id="comments" data-other><ol><li class="comment"><p>{_SENTENCE * 3}</p></li><li class="reply"><p>No.</p></li></ol></div>',
    f'<div class="related" data-other><h3>Related</h3><ul>{_LINKS}</ul></div>', '<div class="share social" data-other><a href="#">Share</a></div>',
    f'<footer data-other>&copy; The Daily River &middot; {_SENTENCE}</footer>', f'<footer data-other><p>{_SENTENCE}</p><ul>{_LINKS}</ul></footer>',
    f'<div class="footer" data-other><p>{_SENTENCE}</p></div>', '<div class="copyright" data-other><p>All rights reserved.</p></div>',
)


def labelled_pages() -> list[str]:
    """Every kind of main element with several surroundings, before, after and inside it."""
    pages = []
    for i in range(len(AROUND) * 8):
        part = [AROUND[(i + k * (7 + i // len(AROUND))) % len(AROUND)] for k in range(5)]
        main = MAIN[i % len(MAIN)]
        body = f"{part[0]}{part[1]}<{main} data-main>{_RICH if i % 3 == 0 else _TEXT}{part[2] if i % 2 else ''}</{main.split()[0]}>{part[3]}{part[4]}"
        if i % 4 == 0:
            body = f'<div class="wrapper">{body}</div>'
        pages.append(f"<!DOCTYPE html><html><head><title>A wet spring</title></head><body>{body}</body></html>")
    return pages
