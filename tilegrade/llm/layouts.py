"""Made-up web pages with known main text, in many layouts, to learn content extraction from."""

from __future__ import annotations

import random

#: What stands around an article: usual tags, and the words that name it in classes and ids.
AROUND = {
    "menu": (("nav", "ul", "div"), ("menu", "nav", "navbar", "breadcrumb")),
    "header": (("header", "div"), ("header", "masthead", "top")),
    "footer": (("footer", "div"), ("footer", "bottom", "copyright")),
    "sidebar": (("aside", "div", "section"), ("sidebar", "widget", "related")),
    "notice": (("div", "section"), ("cookie", "notice", "banner", "popup")),
    "advert": (("div", "aside", "section"), ("ad", "ads", "sponsored", "promo")),
    "form": (("form", "div"), ("form", "subscribe", "login", "search")),
    "comments": (("section", "div", "ol"), ("comments", "comment", "replies")),
}
#: The same for the article itself.
ARTICLE = (("article", "main", "div", "section"), ("content", "article", "post", "entry", "story"))


class Layout:
    """One page; ``marks`` says for every block element and run of text in the body, in page order, whether it belongs to the main text."""

    def __init__(self, seed: int):
        self.random, self.html, self.marks = random.Random(seed), ["<html><body>"], []
        pick = self.random
        self.named = pick.random() < 0.8
        bare = pick.random() < 0.3
        around = 0.6 if not bare or pick.random() < 0.6 else 0.1
        for part in ("notice", "header", "menu", "advert", "sidebar"):
            if pick.random() < around:
                self._around(part)
        if pick.random() < 0.15:
            self._bare_line()
        if bare:
            self._bare_article()
        else:
            self._article()
        if pick.random() < 0.15:
            self._bare_line()
        for part in ("comments", "form", "sidebar", "advert", "footer"):
            if pick.random() < around:
                self._around(part)
        self.html.append("</body></html>")

    def _words(self, low: int, high: int) -> str:
        pick = self.random
        words = ["".join(pick.choices("aeinorst", k=pick.randint(2, 9))) for _ in range(pick.randint(low, high))]
        return " ".join(word + pick.choice([""] * 9 + [",", "."]) for word in words).capitalize() + pick.choice([".", ".", ""])

    def _open(self, tag: str, names: tuple[str, ...], main: bool) -> None:
        name = f' class="{self.random.choice(names)}"' if names and self.named else ""
        self.html.append(f"<{tag}{name}>")
        self.marks.append(main)

    def _block(self, tag: str, text: str, main: bool) -> None:
        self._open(tag, (), main)
        self.html.append(f"{text}</{tag}>")

    def _around(self, part: str) -> None:
        tags, names = AROUND[part]
        pick, tag = self.random, self.random.choice(tags)
        self._open(tag, names, False)
        shape = pick.random()
        if part in ("menu", "sidebar", "footer", "header") and shape < 0.7:
            for _ in range(pick.randint(2, 9)):
                self._block("li", f'<a href="/">{self._words(1, 3)}</a>', False)
        elif part == "comments" or shape < 0.4:
            for _ in range(pick.randint(1, 5)):
                self._block("p", self._words(3, 40), False)
        else:
            self.html.append(self._words(2, 25))
        self.html.append(f"</{tag}>")

    def _bare(self, text: str, main: bool) -> None:
        self.html.append(text)
        self.marks.append(main)

    def _bare_line(self) -> None:
        """Links or a short notice directly in the body."""
        pick = self.random
        links = " | ".join(f'<a href="/">{self._words(1, 3)}</a>' for _ in range(pick.randint(2, 9)))
        self._bare(f"<hr>{pick.choice((links, self._words(2, 10)))}<hr>", False)

    def _bare_article(self) -> None:
        """An article whose text stands directly in the body, between headings or without any block."""
        pick = self.random
        if pick.random() < 0.6:
            self._block(pick.choice(("h1", "h2")), self._words(2, 12), True)
        for part in range(pick.choice((1, 1, 2, 4, 8))):
            if part:
                self._block(*pick.choice((("h2", self._words(1, 8)), ("p", self._words(4, 90)))), True)
            forms = pick.choices(("{}", "<b>{}</b>", "<span>{}</span>", '<font size="2">{}</font>'), k=pick.choice((1, 1, 2, 5)))
            self._bare(pick.choice((" ", "<br>", "<br><br>")).join(form.format(self._words(12, 90)) for form in forms), True)

    def _article(self) -> None:
        pick, (tags, names) = self.random, ARTICLE
        tag = pick.choice(tags)
        self._open(tag, names, True)
        if pick.random() < 0.8:
            self._block(pick.choice(("h1", "h2")), self._words(2, 12), True)
        for _ in range(pick.choice((0, 1, 2, 4, 8, 16))):
            kind = pick.random()
            if kind < 0.8:
                self._block("p", self._words(4, 90), True)
            elif kind < 0.86:
                self._block("h2", self._words(1, 8), True)
            elif kind < 0.94:
                self._open("ul", (), True)
                for _ in range(pick.randint(2, 5)):
                    self._block("li", self._words(2, 20), True)
                self.html.append("</ul>")
            elif self.named:
                self._around(pick.choice(("advert", "form", "sidebar")))
        self.html.append(f"</{tag}>")
