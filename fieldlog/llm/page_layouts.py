"""Labelled web page layouts to train the text extraction on.

Pages are put together from the parts that sites have, each in several ways of
writing it: with meaningful tags, with plain ``div`` and class names, or bare.
Words are random letters, since the extraction looks at structure, not language.
"""

from __future__ import annotations

import random

# Parts around or inside an article that are not its text: tag choices, class
# or id choices, and what they hold.
OTHER_PARTS = {
    "menu": (("nav", "div", "ul"), ("nav", "menu", "navbar", "main-menu", "breadcrumb", "tabs", ""), "links"),
    "header": (("header", "div"), ("header", "masthead", "top", "site-header", "banner", ""), "line"),
    "footer": (("footer", "div"), ("footer", "site-footer", "bottom", "copyright", ""), "line"),
    "sidebar": (("aside", "div", "section"), ("sidebar", "side", "widget", "related", "popular", "see-also"), "mixed"),
    "notice": (("div", "section"), ("notice", "cookie-banner", "alert", "consent", "gdpr", "popup", "newsletter"), "text"),
    "advert": (("div", "aside"), ("ad", "ads", "advert", "sponsored", "promo", "ad-slot"), "text"),
    "share": (("div", "ul"), ("share", "social", "share-buttons", "tags", "toolbar"), "links"),
    "form": (("form",), ("search", "login", "subscribe", ""), "form"),
    "comments": (("section", "div", "ol"), ("comments", "comment-list", "disqus", "replies", "responses"), "comments"),
}
ARTICLE = (("article", "main", "div", "section"), ("article", "content", "post", "entry-content", "story", "main-text", "body-text", ""))


class _Page:
    def __init__(self, rng: random.Random) -> None:
        self.rng, self.html = rng, []

    def words(self, least: int, most: int, mark: str = "") -> str:
        rng = self.rng
        count = rng.randint(least, most)
        words = ["".join(rng.choices("aeiounrstld", k=rng.randint(1, 9))) + rng.choice(["", "", "", "", "", ",", "."]) for _ in range(count)]
        return " ".join(mark + word for word in words)

    def open(self, tags: tuple[str, ...], names: tuple[str, ...]) -> str:
        tag, name = self.rng.choice(tags), self.rng.choice(names)
        self.html.append(f'<{tag} {self.rng.choice(["class", "id"])}="{name}">' if name else f"<{tag}>")
        return f"</{tag}>"

    def links(self) -> None:
        count, item = self.rng.randint(2, 12), self.rng.choice(["li", "li", "a", "p"])
        body = "".join(f'<{item}><a href="/x">{self.words(1, 3)}</a></{item}>' for _ in range(count))
        self.html.append(f"<ul>{body}</ul>" if item == "li" else body)

    def other(self, part: str) -> None:
        tags, names, kind = OTHER_PARTS[part]
        close = self.open(tags, names)
        if kind in ("links", "mixed"):
            self.links()
        if kind in ("line", "text", "mixed", "form"):
            text = self.words(2, 12 if kind == "line" else 40)
            self.html.append(self.rng.choice(["{}", "<p>{}</p>", "<h3>{}</h3>", "<span>{}</span>"]).format(text))
        if kind == "form":
            self.html.append('<label>a</label><input name="q"><button>b</button>')
        if kind == "comments":
            for _ in range(self.rng.randint(1, 6)):
                inner = self.open(("div", "li", "article"), ("comment", "reply", "comment-body"))
                self.html.append(f"<p>{self.words(1, 60)}</p>{inner}")
        self.html.append(close)

    def article(self, mark: str) -> None:
        rng = self.rng
        close = self.open(*ARTICLE)
        title = f"<h1>{self.words(1, 14, mark)}</h1>"
        self.html.append(rng.choice([title, f"<header>{title}</header>", f'<div class="title">{title}</div>', ""]))
        inner = self.open(("div", "section"), ("content", "text", "")) if rng.random() < 0.3 else ""
        for _ in range(rng.choice([1, 2, 4, 8, 16])):
            kind = rng.random()
            if kind < 0.8:
                text = self.words(1, rng.choice([2, 12, 60, 200]), mark)
                text = rng.choice(["{}", "{}", "<b>{}<br>", '<a href="/y">{}</a> ' + self.words(3, 20, mark)]).format(text)
                self.html.append(f"<p>{text}" + rng.choice(["</p>", "</p>", ""]))
            elif kind < 0.86:
                self.html.append("<ul>" + "".join(f"<li>{self.words(1, 15, mark)}</li>" for _ in range(rng.randint(1, 6))) + "</ul>")
            elif kind < 0.92:
                self.html.append(rng.choice(["<h2>{}</h2>", "<blockquote>{}</blockquote>", "<pre>{}</pre>", "<div>{}</div>"]).format(self.words(1, 20, mark)))
            else:
                self.other(rng.choice(["advert", "share", "notice", "form", "sidebar"]))
        if rng.random() < 0.2:
            self.other(rng.choice(["comments", "share", "footer"]))
        self.html.append(inner + close)


def labelled_page(seed: int, mark: str) -> str:
    """A page in which exactly the words of the article begin with ``mark``."""
    rng = random.Random(seed)
    page = _Page(rng)
    page.html.append("<!DOCTYPE html><html><head><title>t</title></head><body>")
    outer = page.open(("div",), ("page", "wrapper", "container")) if rng.random() < 0.4 else ""
    for part in ("notice", "header", "menu", "form", "advert"):
        if rng.random() < 0.5:
            page.other(part)
    if rng.random() < 0.3:
        page.other("sidebar")
    page.article(mark)
    for part in ("comments", "share", "sidebar", "advert", "footer", "notice"):
        if rng.random() < 0.45:
            page.other(part)
    page.html.append(outer + "</body></html>")
    return "".join(page.html)
