"""Labelled web pages to learn from: common page layouts, filled with made-up words.

A page is put together from regions. Each region has a few ways to be marked
up, by element or by class name, as sites do, and is known to be article
text or not. Words carry no meaning; the model reads structure only.
"""

from __future__ import annotations

import random

#: Class or id names that sites give to regions outside the article.
OTHER_NAMES = {
    "menu": ["nav", "navbar", "menu", "main-menu", "navigation", "breadcrumbs", "topnav", "pagination", "toc"],
    "header": ["header", "site-header", "masthead", "top-bar", "banner", "logo", "page-header", "branding"],
    "footer": ["footer", "site-footer", "bottom", "copyright", "colophon", "legal", "page-footer", "credits"],
    "sidebar": ["sidebar", "aside", "widget", "widget-area", "right-column", "related", "related-posts", "recommended",
                "popular", "tags", "archive", "more-stories", "trending", "read-more"],
    "notice": ["cookie", "cookie-notice", "consent", "gdpr", "notice", "alert", "popup", "modal", "paywall", "message", "disclaimer"],
    "advert": ["ad", "ads", "advert", "advertisement", "sponsored", "promo", "promotion", "ad-slot", "adsense", "sponsor", "banner-ad"],
    "form": ["newsletter", "subscribe", "signup", "search", "login", "search-form", "contact-form", "survey"],
    "share": ["share", "social", "share-buttons", "follow-us", "toolbar", "author-box"],
    "comments": ["comments", "comment-list", "respond", "discussion", "replies", "disqus", "reader-comments", "comment", "feedback", "responses"],
}
OTHER_TAGS = {"menu": ["nav", "menu"], "header": ["header"], "footer": ["footer"], "sidebar": ["aside"], "notice": ["dialog", "noscript"],
              "form": ["form"]}
ROLES = {"menu": "navigation", "header": "banner", "footer": "contentinfo", "sidebar": "complementary", "form": "search", "notice": "alert"}
#: Names of the element around the article.
ARTICLE_NAMES = ["article", "content", "post", "entry", "post-content", "entry-content", "article-body", "story", "main-content",
                 "text", "body-text", "article-text", "page-content", "blog-post"]
#: Names of elements around a whole page, which say nothing about their content.
PAGE_NAMES = ["page", "wrapper", "container", "site", "layout", "row", "outer", "app", "root"]


class LayoutWriter:
    """Writes one random page and keeps the text of its article blocks."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.vocabulary = ["".join(self.random.choices("abcdeghilmnorstu", k=n)) for n in range(2, 10) for _ in range(12)]
        self.article: list[str] = []

    def words(self, low: int, high: int, sentence: bool = True) -> str:
        pick = self.random
        text = " ".join(pick.choices(self.vocabulary, k=pick.randint(low, high)))
        return text.capitalize() + pick.choice([".", ".", ".", "!", "?"]) if sentence else text

    def kept(self, text: str) -> str:
        self.article.append(text)
        return text

    def inside(self, tag: str, content: str, name: str = "", role: str = "") -> str:
        named = f' {self.random.choice(["class", "class", "id"])}="{name}"' if name else ""
        return f"<{tag}{named}{f' role={role}' if role else ''}>{content}</{tag}>"

    def written(self, text: str) -> str:
        """Text in any of the elements that regions of all kinds use, so that these say little by themselves."""
        tag = self.random.choice(["p", "p", "p", "h1", "h2", "h3", "h4", "li", "div", "span", ""])
        return self.inside(tag, text) if tag else text

    def other(self, kind: str) -> str:
        """A region outside the article: by element, by name, by role, or by several of them."""
        pick = self.random
        links = [f'<a href="/">{self.words(1, 4, False)}</a>' for _ in range(pick.randint(2, 8))]
        text = [self.words(1, pick.choice([4, 12, 40, 90]), pick.random() < 0.8) for _ in range(pick.randint(1, 4))]
        if kind == "menu":
            content = self.inside("ul", "".join(self.inside("li", x) for x in links)) if pick.random() < 0.8 else " | ".join(links)
        elif kind == "comments":
            own = pick.choice(["div", "li", "article", "p"])
            content = self.written(self.words(1, 3, False)) + "".join(
                self.inside(own, self.written(self.words(3, 70)), pick.choice(["", "comment", "reply"])) for _ in range(pick.randint(1, 6)))
        elif kind == "form":
            content = f"<label>{self.words(1, 4, False)}</label><input><button>{self.words(1, 2, False)}</button>" + pick.choice(["", text[0]])
        elif kind == "footer":
            content = pick.choice(["&copy; ", "Copyright ", ""]) + text[0] + " ".join(links[:pick.randint(0, 3)])
        elif kind in ("sidebar", "share"):
            content = self.written(self.words(1, 3, False)) + "".join(self.inside("li", x) for x in links) + pick.choice(["", f"<p>{text[0]}</p>"])
        else:
            content = pick.choice([text[0], links[0], self.inside("a", text[0])])
        content += "".join(self.written(t) for t in text[1:])
        by_tag = kind in OTHER_TAGS and pick.random() < 0.5
        name = pick.choice(OTHER_NAMES[kind]) if not by_tag or pick.random() < 0.3 else ""
        role = ROLES[kind] if kind in ROLES and pick.random() < 0.15 else ""
        return self.inside(pick.choice(OTHER_TAGS[kind]) if by_tag else pick.choice(["div", "div", "section"]), content, name, role)

    def body(self) -> str:
        """The article: title, paragraphs, lists, quotes and tables, with other regions in between."""
        pick, out = self.random, []
        if pick.random() < 0.85:
            out.append(self.inside(pick.choice(["h1", "h1", "h2"]), self.kept(self.words(2, 12, pick.random() < 0.5))))
        for _ in range(pick.randint(1, 12)):
            kind = pick.random()
            if kind < 0.72:
                text = self.kept(self.words(1, pick.choice([4, 30, 120])))
                first, _, rest = text.partition(" ")
                out.append(pick.choice([f"<p>{text}</p>", f"<p>{text}</p>", f"<p>{text}", f"<p><b>{text}<br>",
                                        f'<p><a href="/">{first}</a> {rest}</p>', self.inside("div", text)]))
            elif kind < 0.8:
                out.append(self.inside(pick.choice(["h2", "h3"]), self.kept(self.words(1, 8, False))))
            elif kind < 0.87:
                out.append(self.inside(pick.choice(["ul", "ol"]), "".join(self.inside("li", self.kept(self.words(1, 20))) for _ in range(3))))
            elif kind < 0.9:
                out.append(self.inside("blockquote", self.kept(self.words(5, 40))))
            elif kind < 0.92:
                out.append(self.inside("table", "<tr>" + "".join(self.inside("td", self.kept(self.words(1, 4, False))) for _ in range(4)) + "</tr>"))
            else:
                out.append(self.other(pick.choice(["advert", "share", "form", "sidebar", "notice"])))
        if pick.random() < 0.25:
            out.append(self.other("comments"))
        return "".join(out)

    def page(self) -> tuple[str, list[str]]:
        """The page and its article blocks in order."""
        pick = self.random
        some = lambda kinds, chance: "".join(self.other(k) for k in kinds if pick.random() < chance)
        before = some(["notice", "header", "menu", "advert", "form", "sidebar"], 0.45)
        tag, name = pick.choice([("article", ""), ("article", pick.choice(ARTICLE_NAMES)), ("main", ""), ("div", pick.choice(ARTICLE_NAMES)),
                                 ("div", pick.choice(ARTICLE_NAMES)), ("section", pick.choice(ARTICLE_NAMES)), ("div", "")])
        article = self.inside(tag, self.body(), name)
        if tag == "article" and pick.random() < 0.3:
            article = self.inside("main", article)
        after = some(["share", "advert", "comments", "sidebar", "form", "menu", "notice", "footer"], 0.4)
        content = before + article + after
        if pick.random() < 0.4:
            content = self.inside(pick.choice(["div", "div", "form"]), content, pick.choice(PAGE_NAMES))
        return f"<html><head><title>{self.words(2, 6, False)}</title></head><body>{content}</body></html>", self.article


def labelled_pages(count: int, seed: int = 0) -> list[tuple[str, list[str]]]:
    """``count`` pages with the texts of their article blocks; the same for the same seed."""
    return [LayoutWriter(seed * 1_000_003 + i).page() for i in range(count)]
