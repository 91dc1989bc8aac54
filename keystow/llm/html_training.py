"""Generate training data for the block labeller from an unlabelled crawl.

Pages with an ``<article>`` element provide weak labels, but a model trained only on those would
overfit to that markup. Their paragraphs are therefore also used to generate synthetic pages with
known block labels and varied layouts, whose sections use semantic tags, class names or neither.
"""

from __future__ import annotations

import html
import random
from collections.abc import Callable, Sequence

from keystow.llm.batches import register_pickle_by_value
from keystow.llm.html_features import MAX_BLOCK_CHARS, PATH_BITS, Outline

register_pickle_by_value(__name__)

# Prefix that identifies the main text blocks in a synthetic page.
MAIN_TEXT_MARKER = chr(0xE000)

# Typical boilerplate phrases for each page section.
_BOILERPLATE_PHRASES = {
    "menu": (
        "Home",
        "About us",
        "Contact",
        "News",
        "Log in",
        "Privacy policy",
        "Terms of use",
    ),
    "notice": (
        "We use cookies to improve your experience. By continuing you accept our privacy policy.",
        "Please enable JavaScript to use this site.",
    ),
    "advert": (
        "Advertisement",
        "Sponsored content",
        "Buy now and save on your first order!",
    ),
    "newsletter": (
        "Subscribe to our newsletter",
        "Your email address",
        "Sign up",
        "Search",
    ),
    "related": ("Related articles", "Read more", "Share this", "Most popular"),
    "comments": ("Comments", "Leave a reply", "Reply", "Anonymous says:", "2 days ago"),
    "footer": ("© All rights reserved.", "Copyright ©"),
}
_TAGS = {
    "menu": "nav",
    "header": "header",
    "sidebar": "aside",
    "related": "aside",
    "newsletter": "form",
    "footer": "footer",
    "post": "article",
    "content": "main",
}


def labels_from_markup(page: Outline) -> list[bool] | None:
    """Return per-block main text labels, or None unless there is exactly one non-boilerplate article."""
    boilerplate_bit = PATH_BITS["furniture"]
    article_bit = PATH_BITS["article"]
    element_paths = zip(page.elements, page.paths)
    if (
        sum(
            element.tag == "article" and not path & boilerplate_bit
            for element, path in element_paths
        )
        != 1
    ):
        return None
    text_tag_mask = PATH_BITS["p"] | PATH_BITS["h1"]
    return [
        (path := page.paths[block.holder]) & (article_bit | boilerplate_bit)
        == article_bit
        and (block.link_share < 0.5 or bool(path & text_tag_mask))
        for block in page.blocks
    ]


class SyntheticPageGenerator:
    """Generate random page layouts from paragraphs. Page size is bounded regardless of paragraph length."""

    def __init__(self, paragraphs: Sequence[str], seed: int):
        fallback_phrases = [
            phrase for phrases in _BOILERPLATE_PHRASES.values() for phrase in phrases
        ]
        escaped_texts = (
            html.escape(text[-MAX_BLOCK_CHARS:])
            for text in paragraphs or fallback_phrases
        )
        self._paragraphs = [
            text.replace(MAIN_TEXT_MARKER, "?").split() for text in escaped_texts
        ]
        self._random = random.Random(seed)
        self._markings: tuple[str, ...] = ()

    def page(self) -> str:
        """Generate a page where all article blocks, and no others, start with ``MAIN_TEXT_MARKER``."""
        self._markings = self._random.choice(
            [
                ("tag",),
                ("name",),
                ("none",),
                ("none",),
                ("tag", "name"),
                ("tag", "name", "none"),
            ]
        )
        if self._chance(0.04):
            return self._story()
        if self._chance(0.05):
            return (
                self._links(2, "menu")
                + self._story()
                + self._element(self._copyright(), "p")
            )
        main_column = self._some(0.2, self._menu, self._advert) + self._article()
        main_column += self._some(0.3, self._related, self._advert, self._newsletter)
        main_column += self._some(0.5, self._comments)
        use_table_layout = self._chance(0.15)
        if use_table_layout and self._chance(0.5):
            main_column = self._story()
        columns = [
            self._part("content", main_column) if self._chance(0.4) else main_column
        ]
        for _ in range(self._random.choice((0, 1, 1, 2))):
            sidebar = (
                self._styled(40)
                if use_table_layout and self._chance(0.5)
                else self._sidebar()
            )
            columns.insert(self._random.choice((0, len(columns))), sidebar)
        header = self._some(0.6, self._notice, self._masthead, self._menu, self._advert)
        footer = self._some(
            0.2, self._advert, self._newsletter, self._menu, self._comments
        )
        footer += self._some(0.85, self._footer) + self._some(0.2, self._notice)
        body = header + self._wrapped("".join(columns), 0.4) + footer
        if use_table_layout:
            body = f"<table><tr><td>{header}<tr><td>{'<td>'.join(columns)}<tr><td>{footer}</table>"
        if self._chance(0.05):
            body = self._part("content", body, "name")
        return self._wrapped(body, 0.3)

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _some(self, probability: float, *builders: Callable[[], str]) -> str:
        """Call each builder with the given probability, in random order, and concatenate the results."""
        shuffled = self._random.sample(builders, len(builders))
        return "".join(builder() for builder in shuffled if self._chance(probability))

    def _several(
        self, min_count: int, max_count: int, builder: Callable[[], str]
    ) -> str:
        return "".join(
            builder() for _ in range(self._random.randint(min_count, max_count))
        )

    def _element(self, content: str, *tags: str) -> str:
        tag = self._random.choice(tags)
        return f"<{tag}>{content}</{tag}>"

    def _wrapped(self, content: str, probability: float) -> str:
        return (
            self._element(content, "div", "section")
            if self._chance(probability)
            else content
        )

    def _part(self, name: str, content: str, markup_style: str | None = None) -> str:
        markup_style = markup_style or self._random.choice(self._markings)
        if markup_style == "tag" and name in _TAGS:
            return self._element(content, _TAGS[name])
        tag = self._random.choice(("div", "div", "div", "section"))
        return f'<{tag} class="{name * (markup_style != "none")}">{content}</{tag}>'

    def _words(self, max_words: int, phrase_category: str | None = None) -> str:
        if phrase_category and self._chance(0.3):
            return self._random.choice(_BOILERPLATE_PHRASES[phrase_category])
        words = self._random.choice(self._paragraphs)
        count = self._random.randint(1, max_words)
        return " ".join(words[:count] if self._chance(0.5) else words[-count:])

    def _styled(self, max_words: int, phrase_category: str | None = None) -> str:
        """Generate boilerplate text, often in an inline tag so that styling does not imply main text."""
        words = self._words(max_words, phrase_category)
        return (
            self._element(words, "span", "b", "small", "time")
            if self._chance(0.35)
            else words
        )

    def _copyright(self) -> str:
        return f"© {self._words(20)}" + f" <a href>{self._words(2)}</a>" * self._chance(
            0.3
        )

    def _prose(self) -> str:
        """Sample a full main text paragraph, sometimes wrapping part or all of it in a link or emphasis."""
        words = list(self._random.choice(self._paragraphs))
        words[0] = MAIN_TEXT_MARKER + words[0]
        if self._chance(0.3):
            tag = self._random.choice(("a", "a", "b", "span"))
            first, last = sorted(self._random.choices(range(len(words)), k=2))
            if tag != "a" and self._chance(0.4):
                first, last = 0, -1
            words[first] = f"<{tag} href>{words[first]}"
            words[last] += f"</{tag}>"
        return " ".join(words)

    def _links(self, max_words: int, phrase_category: str) -> str:
        item_template = self._random.choice(
            ["<li>{}</li>"] * 3 + ["{} | ", "{} ", "<div>{}</div>"]
        )
        links = self._several(
            2,
            8,
            lambda: item_template.format(
                f"<a href>{self._words(max_words, phrase_category)}</a>"
            ),
        )
        return self._element(links, "ul" if item_template.startswith("<li>") else "div")

    def _menu(self) -> str:
        return self._part("menu", self._links(2, "menu"))

    def _related(self) -> str:
        heading = self._element(self._words(3, "related"), "h2", "h3", "h4", "div")
        return self._part(
            "related", heading * self._chance(0.6) + self._links(9, "related")
        )

    def _masthead(self) -> str:
        site_name = self._random.choice(("{}", "<a href>{}</a>")).format(
            self._styled(3)
        )
        tagline = self._element(self._words(10), "p", "div") * self._chance(0.4)
        content = self._element(site_name, "div", "div", "h1", "h2") + tagline
        return self._part("header", content + self._some(0.6, self._menu))

    def _blurb(self, name: str, max_words: int, markup_style: str | None = None) -> str:
        link = f" <a href>{self._words(3, 'menu')}</a>" * self._chance(0.4)
        template = self._random.choice(("{}", "<p>{}</p>"))
        content = template.format(self._styled(max_words, name) + link)
        button = f"<button>{self._words(2)}</button>" * (
            name == "notice" and self._chance(0.5)
        )
        return self._part(name, content + button, markup_style)

    def _notice(self) -> str:
        return self._blurb("notice", 45)

    def _advert(self) -> str:
        return self._blurb("advert", 25)

    def _newsletter(self) -> str:
        fields = (
            self._element(self._words(max_words, "newsletter"), tag)
            for tag, max_words in (("h3", 4), ("p", 25), ("label", 3), ("button", 2))
            if self._chance(0.6)
        )
        return self._part("newsletter", "".join(fields), "tag")

    def _sidebar(self) -> str:
        def build_teaser() -> str:
            title = self._random.choice(("{}", "<a href>{}</a>")).format(
                self._words(6, "related")
            )
            heading = self._element(title, "h2", "h3", "h4") * self._chance(0.8)
            return self._wrapped(f"{heading}<p>{self._styled(60)}</p>", 0.5)

        return self._part(
            "sidebar",
            self._some(0.6, self._related, build_teaser, build_teaser, self._advert),
        )

    def _comments(self, signed: bool = False) -> str:
        author_template = self._random.choice(
            ("{}", "{}", "<p>{}</p>", "<div>{}</div>", "<a href>{}</a>")
        )
        if not signed and self._chance(0.3):
            author_template = self._random.choice(("", "<h4>{}</h4>"))
        reply_link = self._random.choice(
            ("", "", f"<a href>{self._words(1, 'comments')}</a>")
        )
        item_tag = self._random.choice(("div", "div", "li", "article", "span"))
        paragraph_tag = self._random.choice(("p", "p", "div"))

        def build_comment() -> str:
            body = self._element(self._words(150), paragraph_tag)
            return self._element(
                author_template.format(self._styled(4, "comments")) + body + reply_link,
                item_tag,
            )

        heading = self._element(self._words(3, "comments"), "h2", "h3") * self._chance(
            0.7
        )
        thread = self._wrapped(self._several(1, 7, build_comment), 0.3)
        return self._part(
            "comments", heading + thread + self._some(0.3, self._newsletter)
        )

    def _footer(self) -> str:
        lines = self._several(
            1, 3, lambda: self._element(self._styled(30, "footer"), "p", "div")
        )
        content = lines if self._chance(0.5) else self._copyright()
        return self._part("footer", content + self._some(0.4, self._menu))

    def _article(self) -> str:
        if self._chance(0.04):
            return self._part(
                "post", self._main(3, "p", "p", "div", "span", "h1"), "tag"
            )
        if "none" not in self._markings and self._chance(0.04):
            return ""
        title = self._title() + self._part(
            "byline", self._styled(6), "name"
        ) * self._chance(0.25)
        title = self._part("header", title) if self._chance(0.2) else title
        footer = self._some(0.15, self._related, lambda: self._comments(signed=True))
        footer += self._blurb("footer", 15, "tag") * self._chance(0.1)
        if self._chance(0.1):
            return self._part(
                "content", title + self._part("post", self._body() + footer)
            )
        return self._part("post", title + self._body() + footer)

    def _story(self) -> str:
        """Generate an article title and body without a wrapper element."""
        return self._title() + self._body()

    def _main(self, max_words: int, *tags: str) -> str:
        return self._element(MAIN_TEXT_MARKER + self._words(max_words), *tags)

    def _title(self) -> str:
        if self._chance(0.1):
            return self._element(self._main(12, "b", "span", "i"), "p", "div")
        return self._main(12, "h1", "h1", "h1", "h1", "h2") * self._chance(0.9)

    def _body(self) -> str:
        paragraph_template = self._random.choice(
            ["<p>{}</p>"] * 5 + ["<div>{}</div>", "{}<br>"]
        )
        build_main = self._main
        extra_probability = self._random.choice((0, 0.04, 0.1))

        def build_row() -> str:
            return f"<tr>{self._several(2, 3, lambda: build_main(4, 'td', 'td', 'th'))}</tr>"

        def build_passage() -> str:
            return paragraph_template.format(self._prose()) + self._some(
                extra_probability,
                lambda: build_main(8, "h2", "h3", "h4")
                + paragraph_template.format(self._prose()),
                lambda: self._element(
                    self._several(2, 6, lambda: build_main(15, "li")), "ul"
                ),
                lambda: self._element(
                    build_main(60, "p", "span"), "blockquote", "pre", "figure"
                ),
                lambda: f"<table>{self._several(1, 4, build_row)}</table>"
                * self._chance(0.5),
                lambda: f"<dl>{build_main(3, 'dt')}{build_main(20, 'dd')}</dl>"
                * self._chance(0.3),
                lambda: self._blurb(
                    self._random.choice(("advert", "related")), 40, "tag"
                ),
                lambda: self._some(0.4, self._related, self._newsletter),
                lambda: f"<div><a href>{self._words(12, 'advert')}</a></div>"
                * self._chance(0.5),
            )

        def build_section() -> str:
            content = build_main(5, "h2", "h2", "h3") + self._several(
                1, 3, build_passage
            )
            return self._element(content, "section", "section", "div")

        if self._chance(0.15):
            return self._several(1, 5, build_passage) + self._several(
                1, 3, build_section
            )
        if self._chance(0.2):
            return self._several(
                2, 4, lambda: self._wrapped(self._several(1, 4, build_passage), 1)
            )
        return self._wrapped(
            self._several(1, self._random.choice((2, 6, 16)), build_passage), 0.3
        )
