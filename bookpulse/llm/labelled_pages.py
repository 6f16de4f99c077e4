"""Labelled pages to train text extraction on.

The pages are composed from layouts seen all over the web: every part of a page
is listed with the tags and class names it is commonly marked with, and whether
it is main text. The filler words are invented, so only structure can be learned.
"""

from __future__ import annotations

from random import Random

SYLLABLES = "ba ce di fo gu la me ni po ru sa te vi zo".split()

# Tag and class of elements that hold the article, from the outside in.
ARTICLE_FRAMES = [
    ["article"],
    ["main", "article"],
    ["main#main", "div.post"],
    ["div.content", "article.entry"],
    ["div.container", "div.post-content"],
    ["div#wrapper", "div.article-body"],
    ["section.story", "div.text"],
    ["div.page", "main"],
]
# Other parts: where they stand, their element, and how they are filled.
OTHER_PARTS = [
    ("top", "nav", "links"),
    ("top", "header", "heading"),
    ("top", "header.site-header", "links"),
    ("top", "div.menu", "links"),
    ("top", "div.navbar", "links"),
    ("top", "ul.breadcrumb", "items"),
    ("top", "div.ad", "text"),
    ("top", "div.banner", "text"),
    ("top", "div.cookie-notice", "text"),
    ("top", "div#cookie-consent", "text"),
    ("top", "div.notice", "text"),
    ("top", "div.alert", "text"),
    ("inside", "div.ad", "text"),
    ("inside", "div.advert", "text"),
    ("inside", "aside", "text"),
    ("inside", "div.promo", "text"),
    ("inside", "div.share", "links"),
    ("inside", "div.related", "links"),
    ("inside", "nav.toc", "links"),
    ("inside", "form", "form"),
    ("inside", "div.newsletter", "form"),
    ("inside", "section.comments", "comments"),
    ("inside", "footer", "text"),
    ("bottom", "aside.sidebar", "text"),
    ("bottom", "div.sidebar", "links"),
    ("bottom", "div#sidebar", "text"),
    ("bottom", "div.widget", "links"),
    ("bottom", "div.sponsored", "text"),
    ("bottom", "section#comments", "comments"),
    ("bottom", "div.comments", "comments"),
    ("bottom", "div.comment-list", "comments"),
    ("bottom", "form.search", "form"),
    ("bottom", "form", "form"),
    ("bottom", "div.popup", "text"),
    ("bottom", "footer", "text"),
    ("bottom", "footer.site-footer", "links"),
    ("bottom", "div.footer", "text"),
    ("bottom", "div.copyright", "text"),
]


def _open(element: str) -> tuple[str, str]:
    """Opening and closing tag of "tag", "tag.class" or "tag#id"."""
    for mark, name in ((".", "class"), ("#", "id")):
        if mark in element:
            tag, value = element.split(mark)
            return f'<{tag} {name}="{value}">', f"</{tag}>"
    return f"<{element}>", f"</{element}>"


def _sentence(random: Random, most: int) -> str:
    words = ["".join(random.choices(SYLLABLES, k=random.randint(1, 4))) for _ in range(random.randint(1, most))]
    return " ".join(words).capitalize() + "."


def _filled(random: Random, kind: str) -> str:
    if kind == "links":
        items = "".join(f'<li><a href="/x">{_sentence(random, 3)}</a></li>' for _ in range(random.randint(2, 7)))
        return f"<ul>{items}</ul>"
    if kind == "items":
        return "".join(f'<li><a href="/x">{_sentence(random, 2)}</a></li>' for _ in range(random.randint(1, 4)))
    if kind == "heading":
        return f'<h1>{_sentence(random, 4)}</h1><p>{_sentence(random, 6)}</p>'
    if kind == "form":
        return f"<p>{_sentence(random, 8)}</p><label>{_sentence(random, 2)}</label><input name='q'>"
    if kind == "comments":
        one = lambda: f'<div class="comment"><h4>{_sentence(random, 2)}</h4><p>{_sentence(random, 40)}</p></div>'
        return f"<h3>{_sentence(random, 2)}</h3>" + "".join(one() for _ in range(random.randint(1, 4)))
    return _sentence(random, 40) if random.random() < 0.5 else f"<p>{_sentence(random, 40)}</p>"


def _article(random: Random) -> list[str]:
    parts = [f"<h1>{_sentence(random, 9)}</h1>"]
    if random.random() < 0.2:
        parts = [f"<header>{parts[0]}<p>{_sentence(random, 5)}</p></header>"]
    for _ in range(random.randint(1, 9)):
        text = " ".join(_sentence(random, 25) for _ in range(random.randint(1, 6)))
        parts.append(
            random.choices(
                [
                    f"<p>{text}</p>",
                    f"<h2>{_sentence(random, 6)}</h2>",
                    f"<ul><li>{_sentence(random, 12)}</li><li>{_sentence(random, 12)}</li></ul>",
                    f"<blockquote><p>{text}</p></blockquote>",
                    f"<div>{text}</div>",
                    f"<table><tr><td>{_sentence(random, 4)}</td><td>{_sentence(random, 4)}</td></tr></table>",
                    f"<pre>{text}</pre>",
                    f'<p>{text} <a href="/y">{_sentence(random, 4)}</a></p>',
                    f"<section><h3>{_sentence(random, 4)}</h3><p>{text}</p></section>",
                    f"<figure><figcaption>{_sentence(random, 9)}</figcaption></figure>",
                ],
                weights=[12, 3, 2, 1, 3, 1, 1, 2, 2, 1],
            )[0]
        )
    return parts


def labelled_pages(count: int = 600, seed: int = 5) -> list[str]:
    """Pages in which each element that begins main text has a `data-main="1"`, and each that ends it a "0"."""
    random, pages = Random(seed), []
    for _ in range(count):
        chosen = random.sample(OTHER_PARTS, random.randint(2, 9))
        placed = {"top": [], "inside": [], "bottom": []}
        for place, element, kind in chosen:
            opening, closing = _open(element)
            placed[place].append(opening[:-1] + ' data-main="0">' + _filled(random, kind) + closing)
        body = _article(random)
        for part in placed["inside"]:
            body.insert(random.randint(1, len(body)), part)
        page = "".join(body)
        frames = random.choice(ARTICLE_FRAMES)
        for depth, frame in enumerate(reversed(frames)):
            opening, closing = _open(frame)
            page = (opening[:-1] + ' data-main="1">' if depth == 0 else opening) + page + closing
        pages.append(f"<html><body>{''.join(placed['top'])}{page}{''.join(placed['bottom'])}</body></html>")
    return pages
