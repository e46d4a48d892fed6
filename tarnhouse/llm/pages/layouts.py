"""Synthetic training pages in common site layouts, whose main text is known by construction.

Training only on pages with article markup does not generalize to pages without it. Synthetic pages
fill the gap by rendering the same components with semantic tags, descriptive class names and
meaningless ones. Features use only the length of a text, so main text repeats one letter and all
other text repeats another.
"""

import random
from collections.abc import Callable

from tarnhouse.llm.pages.markup import HINT_TOKENS, AttributeHint

MAIN, OTHER = "m", "o"


def practice_page(seed: int) -> str:
    """Generate the HTML of a synthetic page deterministically from ``seed``."""
    return _SiteGenerator(seed).page()


class _SiteGenerator:
    def __init__(self, seed: int):
        self._random = random.Random(seed)
        self._semantic = self._random.choice((0, 0, 0.6, 1))
        self._named = self._random.choice((0, 0.8, 1, 1))

    def page(self) -> str:
        article = self._article() if self._chance(0.96) else ""
        main_column = self._maybe_wrapped(
            article + self._some(0.35, self._comments, self._sidebar)
        )
        middle = self._shuffled(
            main_column, self._some(0.4, self._sidebar), self._some(0.4, self._note)
        )
        top = self._some(0.5, self._note, self._header, self._menu)
        bottom = self._some(0.2, self._form, self._note) + self._some(
            0.85, self._footer
        )
        body = top + self._maybe_wrapped(middle) + bottom
        if "<h1>" + MAIN in body and self._chance(0.08):
            return f"<form>{body}</form>"
        return self._maybe_wrapped(body)

    def _article(self) -> str:
        title = self._tagged(
            self._random.choice(("h1", "h1", "h1", "h2")), self._text(MAIN, 45)
        )
        if self._chance(0.2):
            title = self._part("header", AttributeHint.HEADER, title)
        template = self._random.choice(["<p>%s</p>"] * 6 + ["<div>%s</div>", "%s<br>"])
        blocks = [
            self._block(template)
            for _ in range(self._random.choice((1, 1, 2, 3, 5, 8, 14)))
        ]
        if self._named and self._chance(0.4):
            build_boilerplate = self._random.choice(
                (self._note, self._sidebar, self._form)
            )
            blocks.insert(self._random.randint(0, len(blocks)), build_boilerplate())
        if self._chance(0.15):
            pairs = ("".join(blocks[i : i + 2]) for i in range(0, len(blocks), 2))
            blocks = [self._tagged("section", pair) for pair in pairs]
        body = "".join(blocks)
        if self._chance(0.3):
            body = self._part("div", AttributeHint.CONTENT, body)
        ending = self._some(0.15 * self._named, self._footer, self._comments)
        return self._part(
            "article", AttributeHint.CONTENT, title * self._chance(0.9) + body + ending
        )

    def _block(self, template: str) -> str:
        if self._chance(0.75):
            link = self._link(MAIN) + self._text(MAIN, 60) if self._chance(0.2) else ""
            return template % (
                self._text(MAIN, self._random.choice((15, 70, 300, 400))) + link
            )
        table_row = f"<tr>{self._tagged('td', self._text(MAIN, 12)) * 2}</tr>"
        return self._random.choice(
            (
                self._tagged("h2", self._text(MAIN, 30))
                + template % self._text(MAIN, 250),
                self._tagged(
                    "ul", self._several(lambda: "<li>" + self._text(MAIN, 50))
                ),
                self._tagged("blockquote", self._tagged("p", self._text(MAIN, 120))),
                self._tagged("table", table_row * 2),
            )
        )

    def _header(self) -> str:
        site_name = self._link(OTHER) if self._chance(0.5) else self._text(OTHER, 20)
        logo = self._tagged(self._random.choice(("h1", "div", "p")), site_name)
        return self._part(
            "header",
            AttributeHint.HEADER,
            logo + self._some(0.4, self._blurb, self._menu),
        )

    def _menu(self) -> str:
        return self._part("nav", AttributeHint.FURNITURE, self._links())

    def _sidebar(self) -> str:
        content = self._some(0.5, self._heading, self._blurb) + self._links()
        return self._part("aside", AttributeHint.FURNITURE, content)

    def _footer(self) -> str:
        return self._part(
            "footer",
            AttributeHint.FURNITURE,
            self._some(0.4, self._links) + self._blurb(),
        )

    def _note(self) -> str:
        return self._part("div", AttributeHint.FURNITURE, self._blurb())

    def _form(self) -> str:
        return self._tagged("form", self._blurb())

    def _comments(self) -> str:
        tag = self._random.choice(("div", "div", "li", "article"))
        author = self._tagged("div", self._link(OTHER)) * self._chance(0.7)
        replies = self._several(lambda: self._tagged(tag, author + self._blurb()))
        return self._part(
            "section", AttributeHint.FURNITURE, self._some(0.6, self._heading) + replies
        )

    def _heading(self) -> str:
        return self._tagged("h3", self._text(OTHER, 14))

    def _blurb(self) -> str:
        text = self._text(OTHER, self._random.choice((30, 70, 200)))
        return self._tagged("p", text) if self._chance(0.5) else text

    def _links(self) -> str:
        if self._chance(0.3):
            return self._tagged("div", self._several(lambda: self._link(OTHER) + " | "))
        return self._tagged("ul", self._several(lambda: "<li>" + self._link(OTHER)))

    def _link(self, letter: str) -> str:
        return f"<a href=/>{self._text(letter, 12)}</a>"

    def _part(self, tag: str, hint: AttributeHint, content: str) -> str:
        tag = tag if self._chance(self._semantic) else "div"
        class_name = (
            self._random.choice(HINT_TOKENS[hint]) if self._chance(self._named) else "x"
        )
        return f"<{tag} class={class_name}>{content}</{tag}>"

    def _maybe_wrapped(self, content: str) -> str:
        wrappers = (
            "%s",
            "%s",
            "<div>%s</div>",
            self._part("main", AttributeHint.CONTENT, "%s"),
        )
        return self._random.choices(wrappers, (3, 3, 3, 1))[0] % content

    def _tagged(self, tag: str, content: str) -> str:
        return f"<{tag}>{content}</{tag}>"

    def _text(self, letter: str, typical_length: int) -> str:
        return letter * (1 + int(typical_length * self._random.lognormvariate(0, 0.7)))

    def _some(self, probability: float, *builders: Callable[[], str]) -> str:
        return "".join(builder() for builder in builders if self._chance(probability))

    def _several(self, builder: Callable[[], str]) -> str:
        return "".join(builder() for _ in range(self._random.randint(1, 6)))

    def _shuffled(self, *fragments: str) -> str:
        return "".join(self._random.sample(fragments, len(fragments)))

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
