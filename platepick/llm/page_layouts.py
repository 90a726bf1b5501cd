"""Labelled pages to train the main-text extractor on.

The pages are made up: common layouts of news sites, blogs and shops, with
random words, so that only structure and the shape of text can be learned. Each
comes with the set of its article blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from random import Random

#: Class words of page parts that are not article text, by the tag such parts often use.
OTHER_PARTS = {
    "nav": ("menu", "navigation", "navbar", "breadcrumb", "pagination", "toc"),
    "header": ("header", "masthead", "topbar", "branding", "banner"),
    "footer": ("footer", "copyright", "legal", "bottom", "colophon"),
    "aside": ("sidebar", "widget", "related", "recommended", "popular", "trending"),
    "form": ("form", "search", "newsletter", "subscribe", "signup", "login", "contact"),
    "div": ("ad", "ads", "advert", "advertisement", "sponsored", "promo", "cookie", "consent", "notice", "alert", "popup", "modal",
            "share", "social"),
    "section": ("comments", "comment", "replies", "respond", "discussion", "reviews"),
}
ARTICLE_PARTS = ("article", "content", "post", "entry", "story", "main", "text", "body")
PROSE, LINKS, SHORT = "prose", "links", "short"
STYLE = {"nav": (LINKS,), "header": (LINKS, SHORT, PROSE), "footer": (SHORT, LINKS, PROSE), "aside": (LINKS, PROSE, SHORT),
         "form": (SHORT, PROSE), "div": (PROSE, SHORT, LINKS), "section": (PROSE, PROSE, SHORT)}


def words(random: Random, count: int) -> str:
    return " ".join("".join(random.choice("aeioulnrstdmkp") for _ in range(random.randint(2, 9))) for _ in range(count))


def prose(random: Random) -> str:
    """Sentences, now and then a very short or a very long paragraph."""
    count = random.choice((1, 1, 1, 2, 3, 5, 12))
    return " ".join(words(random, random.choice((1, 3, 8, 15, 25))).capitalize() + random.choice("....,?!") for _ in range(count))


def other_part(random: Random, tag: str) -> str:
    """A page part outside the article, as its own tag or as a named division."""
    name = random.choice(OTHER_PARTS[tag])
    style = random.choice(STYLE[tag])
    mark = random.choice(("© ", "")) if tag == "footer" else ""
    if style == LINKS:
        inner = "<ul>" + "".join(f'<li><a href="/">{words(random, random.randint(1, 3))}</a></li>' for _ in range(random.randint(2, 8))) + "</ul>"
    elif style == SHORT:
        inner = f"{mark}{words(random, random.randint(1, 5))} <a href='/'>{words(random, 1)}</a>"
    elif random.random() < 0.5:
        inner = mark + prose(random)
    else:
        inner = "".join(f"<p>{mark}{prose(random)}</p>" for _ in range(random.randint(1, 5)))
    if random.random() < 0.5:
        return f"<{tag}>{inner}</{tag}>" if tag not in ("div", "section") else f'<{tag} class="{name}">{inner}</{tag}>'
    other = random.choice(("div", "section", tag))
    return f'<{other} {random.choice(("class", "id"))}="{random.choice(("", "site-", "page-"))}{name}">{inner}</{other}>'


def article(random: Random, kept: set[str]) -> str:
    """Headings, paragraphs, lists and quotes; adds their texts to ``kept``. Adverts may stand between them."""
    def own(text: str) -> str:
        kept.add(text)
        return text

    parts = [f"<h1>{own(words(random, random.randint(1, 12)).capitalize())}</h1>"] if random.random() < 0.8 else []
    for _ in range(random.choice((1, 2, 4, 8, 16))):
        kind = random.random()
        if kind < 0.75:
            end = random.choice(("</p>", "</p>", "</p>", "<br>"))
            parts.append(f"<p>{random.choice(('', '', '<b>'))}{own(prose(random))}{end}")
        elif kind < 0.83:
            parts.append(f"<h2>{own(words(random, random.randint(1, 6)).capitalize())}</h2>")
        elif kind < 0.9:
            parts.append("<ul>" + "".join(f"<li>{own(words(random, random.randint(1, 12)))}</li>" for _ in range(3)) + "</ul>")
        elif kind < 0.95:
            parts.append(f"<blockquote>{own(prose(random))}</blockquote>")
        else:
            parts.append(other_part(random, random.choice(("div", "form", "aside"))))
    return "".join(parts)


def labelled_pages(count: int = 500, seed: int = 7) -> Iterator[tuple[str, set[str]]]:
    """``count`` pages, each as HTML and the set of its article blocks' texts."""
    random = Random(seed)
    for _ in range(count):
        kept: set[str] = set()
        body = article(random, kept)
        name = random.choice(ARTICLE_PARTS)
        wrapped = random.choice((f"<article>{body}</article>", f'<div class="{name}">{body}</div>', f"<main><article>{body}</article></main>",
                                 f'<div id="{name}"><div>{body}</div></div>', f"<main>{body}</main>", f"<div>{body}</div>", body))
        before = [other_part(random, tag) for tag in ("header", "nav", "div", "form", "aside") if random.random() < 0.5]
        after = [other_part(random, tag) for tag in ("section", "aside", "form", "div", "nav", "footer") if random.random() < 0.5]
        yield f"<html><body>{''.join(before)}{wrapped}{''.join(after)}</body></html>", kept
