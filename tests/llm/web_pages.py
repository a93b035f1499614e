"""Synthetic web pages with random sections, ordering and markup, plus ground-truth article text."""

from __future__ import annotations

import random

from tests.llm.corpora import generate_prose

# Maps each page section to its semantic HTML tag and commonly used class names.
PAGE_SECTIONS = {
    "header": ("header", "header site-header masthead"),
    "menu": ("nav", "menu navbar mainNav"),
    "notice": ("div", "cookie-notice consent alert"),
    "advert": ("aside", "ad advert sponsored"),
    "sidebar": ("aside", "sidebar related widget"),
    "comments": ("section", "comments discussion"),
    "comment": ("div", "comment reply"),
    "footer": ("footer", "footer site-footer"),
    "article": ("article", "post story entry-content"),
    "column": ("main", "main row container"),
    "wrapper": ("div", "page wrap"),
}
# Relative sampling weights for the elements of an article body.
ARTICLE_ELEMENT_WEIGHTS = {
    "p": 9,
    "h2": 2,
    "blockquote": 1,
    "ul": 1,
    "table": 1,
    "advert": 1,
}


class RandomPage:
    """A randomly generated page (`html`) and its expected article text (`lines`).

    `marking` controls what identifies each section: class names (`names`), semantic tags
    (`tags`), `both` or `nothing`.
    """

    def __init__(self, seed: int, marking: str) -> None:
        self._draw = random.Random(seed)
        self._marking = marking
        self.lines: list[str] = []
        main_content = self._article() + self._maybe(self._comments())
        columns = [self._part("column", main_content), self._maybe(self._sidebar())]
        self._draw.shuffle(columns)
        menu = self._part("menu", self._links())
        body = [
            self._maybe(
                self._part("notice", f"<p>{self._text(8, 30)}</p><button>OK</button>")
            ),
            self._part("header", f'<a href="/">{self._label()}</a>{menu}'),
            self._maybe(self._advert()),
            *columns,
            self._maybe(
                f"<form><label>{self._text(4, 12)}</label><input name=q></form>"
            ),
            self._part(
                "footer",
                f"<p>&copy; {self._text(4, 14)}</p>{self._maybe(self._links())}",
            ),
        ]
        self.html = f"<html><body>{self._part('wrapper', ''.join(body))}</body></html>"

    def _article(self) -> str:
        rng = self._draw
        title = self._line(rng.choice(["h1", "h1", "h2"]), self._label())
        blocks = [self._line("p", self._text(20, 120))]
        for kind in rng.choices(
            list(ARTICLE_ELEMENT_WEIGHTS), list(ARTICLE_ELEMENT_WEIGHTS.values()), k=6
        ):
            if kind == "advert":
                blocks.append(self._advert())
            elif kind == "ul":
                blocks.append(
                    f"<ul>{''.join(self._line('li', self._label()) for _ in 'abc')}</ul>"
                )
            elif kind == "table":
                blocks.append(f"<table>{self._table_row()}{self._table_row()}</table>")
            else:
                text = self._label() if kind == "h2" else self._text(3, 90)
                blocks.append(self._line(kind, text))
        body = "".join(blocks)
        return self._part(
            "article", title + rng.choice([body, body, f"<div>{body}</div>"])
        )

    def _table_row(self) -> str:
        number = str(self._draw.randrange(3000))
        return f"<tr>{self._line('td', number)}{self._line('td', self._label())}</tr>"

    def _comments(self) -> str:
        byline = self._draw.choice(
            ['<a href="/u">{}</a>', "<div>{}, 3 May</div>", "<b>{}</b>"]
        )
        posts = (
            self._part(
                "comment", f"{byline.format(self._label())}<p>{self._text(5, 150)}</p>"
            )
            for _ in range(self._draw.randint(1, 12))
        )
        return self._part(
            "comments", self._maybe(f"<h3>{self._label()}</h3>") + "".join(posts)
        )

    def _sidebar(self) -> str:
        about = self._maybe(f"<p>{self._text(10, 60)}</p>")
        return self._part("sidebar", f"<h3>{self._label()}</h3>{about}{self._links()}")

    def _advert(self) -> str:
        return self._part("advert", f'<a href="/buy">{self._text(4, 16)}</a>')

    def _links(self) -> str:
        items = (
            f'<li><a href="/">{self._label()}</a>'
            for _ in range(self._draw.randint(2, 8))
        )
        return f"<ul>{''.join(items)}</ul>"

    def _part(self, section: str, content: str) -> str:
        tag, class_names = PAGE_SECTIONS[section]
        class_name = self._draw.choice(class_names.split())
        if self._marking not in ("tags", "both"):
            tag = "div"
        if self._marking not in ("names", "both"):
            class_name = f"c{list(PAGE_SECTIONS).index(section)}"
        return f'<{tag} class="{class_name}">{content}</{tag}>'

    def _line(self, tag: str, text: str) -> str:
        self.lines.append(text)
        return f"<{tag}>{text}</{tag}>"

    def _maybe(self, markup: str) -> str:
        return markup if self._draw.random() < 0.6 else ""

    def _text(self, min_words: int, max_words: int) -> str:
        words = generate_prose(
            self._draw.getrandbits(32), self._draw.randint(min_words, max_words)
        )
        return f"{words.rstrip('.')}."

    def _label(self) -> str:
        return self._text(1, 4).replace(".", "")
