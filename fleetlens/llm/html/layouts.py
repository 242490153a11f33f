"""Generate synthetic pages with known main text, for training when no labelled data is available.

The model uses page structure rather than wording, so the text is filler. Pages vary as real sites
do: in their use of semantic tags, in whether class names are descriptive, misleading or arbitrary,
in the boilerplate around and within the article, and in article length relative to the comments.
"""

from collections.abc import Callable, Iterator
from random import Random

from fleetlens.llm.html.features import HINT_KEYWORDS

_NEUTRAL_CLASS_NAMES = (
    "wrap",
    "container",
    "row",
    "col",
    "inner",
    "box",
    "grid",
    "page",
    "layout",
)
_SEMANTIC_TAGS = {
    "header": "header",
    "navigation": "nav",
    "footer": "footer",
    "sidebar": "aside",
}
_PARAGRAPH_TEMPLATE_WEIGHTS = {
    "<p>{}</p>": 8,
    "<div>{}</div>": 2,
    "{}<br><br>": 1,
    "<div><p>{}</p></div>": 1,
}
_SITE_NAME_TEMPLATES = (
    "<h1>{}</h1>",
    "<h1><a>{}</a></h1>",
    "<div>{}</div>",
    "<a>{}</a>",
)
_CLASS_NAME_TEMPLATES = ("{}", "{}", "site-{}", "{}-content", "post-{}")
_AUTHOR_TEMPLATES = ("<div>{}</div>", "<b>{}</b>", "<a>{}</a>", "<h4>{}</h4>", "")
_FILLER_WORDS = "lorem ipsum dolor sit amet, elit sed do tempor ut labore et magna aliqua. enim".split()


def generate_synthetic_pages(n_pages: int, seed: int = 0) -> Iterator[tuple[str, str]]:
    """Yield an ``(html, main_text)`` pair for each synthetic page."""
    rng = Random(seed)
    for _ in range(n_pages):
        builder = _SyntheticPageBuilder(rng)
        yield builder.page(), "\n".join(builder.main_blocks)


class _SyntheticPageBuilder:
    """Builds a single page in a randomly chosen site style."""

    def __init__(self, rng: Random):
        self.main_blocks: list[str] = []
        self._random = rng
        self._semantic = self._chance(0.45)
        self._tabular = not self._semantic and self._chance(0.25)
        self._telling = rng.choice((0, 0, 0.5, 0.9, 1, 1))
        self._misleading = rng.choice((0,) * 9 + (0.3,))
        [self._paragraph] = rng.choices(
            list(_PARAGRAPH_TEMPLATE_WEIGHTS), _PARAGRAPH_TEMPLATE_WEIGHTS.values()
        )
        self._longest_paragraph = rng.choice((6, 30, 60, 120, 300))
        self._texts = 0

    def page(self) -> str:
        """Return the full page HTML, populating ``main_blocks`` as a side effect."""
        headline = self._words(1, 12)
        site_name = self._words(1, 3)
        title = self._random.choice(
            (headline, f"{headline} | {site_name}", site_name, "")
        )
        if self._chance(0.03):
            return (
                self._article(headline, "")
                if self._chance(0.5)
                else self._section(False)
            )
        trailing_html = self._some(
            (self._comments, 0.5), (self._teasers, 0.3), (self._form, 0.2)
        )
        has_reliable_hints = self._telling == 1 and not (
            self._misleading or self._tabular
        )
        if has_reliable_hints and self._chance(0.1):
            return self._page_without_article(site_name)
        if (self._semantic or self._telling) and self._chance(0.25):
            main_column = self._article(headline, trailing_html)
        else:
            main_column = self._article(headline, "") + trailing_html
        main_column = (
            self._some((self._menu, 0.2), (self._advert, 0.3), (self._notice, 0.1))
            + main_column
        )
        if self._chance(0.6):
            main_column = self._box(
                "content", main_column, "main" if self._semantic else "div"
            )
        columns = [
            main_column,
            self._some((self._sidebar, 0.6)),
            self._some((self._menu, 0.1)),
        ]
        self._random.shuffle(columns)
        top = self._some((self._notice, 0.3), (lambda: self._header(site_name), 0.7))
        top += self._some((self._menu, 0.6))
        bottom = self._some(
            (self._advert, 0.2), (self._footer, 0.85), (self._notice, 0.2)
        )
        if self._chance(0.05):
            top = bottom = ""
        if self._tabular:
            rows = (
                "".join(f"<td>{cell}" for cell in row if cell)
                for row in ([top], columns, [bottom])
            )
            body = f"<table><tr>{'<tr>'.join(rows)}</table>"
        else:
            body = top + self._wrapped("".join(columns)) + bottom
        if self._chance(0.05):
            body = f"<form><input type=hidden>{body}</form>"
        return f"<html><head><title>{title}</title></head><body>{self._wrapped(body)}</body></html>"

    def _page_without_article(self, site_name: str) -> str:
        top = self._some((lambda: self._header(site_name), 0.5), (self._menu, 0.9))
        builders = (self._form, self._notice, self._advert, self._sidebar, self._footer)
        return top + self._some(*((build, 0.3) for build in builders))

    def _article(self, headline: str, trailing_html: str) -> str:
        header = ""
        if self._chance(0.8):
            tag = self._random.choice(("h1", "h1", "h1", "h2"))
            header = f"<{tag}>{'<a>' * self._chance(0.1)}{self._main(headline)}</{tag}>"
            if self._chance(0.25):
                header = self._box(
                    "header", header + self._some((self._share_bar, 0.4))
                )
        n_sections = self._random.choice((1, 1, 2, 2, 4))
        has_headings = self._chance(0.5)
        sections = [self._section(has_headings and i > 0) for i in range(n_sections)]
        if self._chance(0.3):
            start_tag = self._random.choice(
                ("<section>", "<div>", '<div class="part">')
            )
            end_tag = "</section>" if "section" in start_tag else "</div>"
            sections = [
                start_tag + section + end_tag + self._some((self._advert, 0.2))
                for section in sections
            ]
        body = "".join(sections)
        if self._tabular and self._chance(0.3):
            body = f"<font>{body}</font>"
        if self._chance(0.4):
            body = self._box("content", body)
        body += (
            self._some((self._share_bar, 0.25), (self._footer, 0.1 * self._semantic))
            + trailing_html
        )
        if self._chance(0.06):
            return header + body
        tag = "article" if self._semantic and self._chance(0.85) else "div"
        if self._chance(0.1):
            return header + self._box("content", body, tag)
        if self._telling == 1 and self._chance(0.2):
            template = self._box("content", "{}", tag)
            advert = self._advert()
            return (
                template.format(header + body)
                + advert
                + template.format(self._section(False))
            )
        return self._box("content", header + body, tag)

    def _section(self, has_heading: bool) -> str:
        parts = [f"<h2>{self._main(self._words(1, 8))}</h2>"] if has_heading else []
        for _ in range(self._random.choice((1, 1, 2, 2, 3, 5, 12))):
            parts.append(
                self._paragraph.format(self._main_prose(self._longest_paragraph))
            )
            parts.append(self._some((self._inset, 0.15)))
            if self._telling or self._chance(0.3):
                parts.append(self._some((self._advert, 0.06), (self._teasers, 0.02)))
                parts.append(self._some((self._notice, 0.02 * (self._telling == 1))))
            parts.append(
                self._some((self._form, 0.01), (self._sidebar, 0.03 * self._semantic))
            )
        return "".join(parts)

    def _inset(self) -> str:
        template, item_template, max_items, max_words = self._random.choice(
            (
                ("<ul>{}</ul>", "<li>{}</li>", 6, 25),
                ("<ol>{}</ol>", "<li>{}", 5, 8),
                ("<blockquote>{}</blockquote>", "<p>{}</p>", 2, 50),
                ("<blockquote>{}</blockquote>", "{}", 1, 50),
                ("<pre>{}</pre>", "{}", 1, 30),
                ("<figure><img>{}</figure>", "<figcaption>{}</figcaption>", 1, 15),
                ("<table><tr>{}</tr></table>", "<td>{}</td>", 6, 5),
                ("<table><tbody>{}</tbody></table>", "<tr><td>{}</td></tr>", 4, 20),
                ("{}", "<h3>{}</h3>", 1, 8),
            )
        )
        return template.format(
            self._repeat(
                lambda: item_template.format(self._main_prose(max_words)), 1, max_items
            )
        )

    def _main_prose(self, max_words: int) -> str:
        words = self._main(self._words(1, max_words)).split()
        for _ in range(self._random.choice((0, 0, 0, 1, 2, len(words) // 3))):
            index = self._random.randrange(len(words))
            words[index] = f"<a href=x>{words[index]}</a>"
        if self._chance(0.08):
            tag = self._random.choice("abb")
            n_words = self._random.randint(1, 4)
            words[:n_words] = [f"<{tag}>{' '.join(words[:n_words])}</{tag}>"]
        return " ".join(words)

    def _main(self, text: str) -> str:
        self.main_blocks.append(text)
        return text

    def _header(self, site_name: str) -> str:
        template = self._random.choice(_SITE_NAME_TEMPLATES)
        extras = self._some(
            (lambda: self._blurb(12), 0.4), (self._menu, 0.6), (self._form, 0.2)
        )
        return self._box("header", template.format(site_name) + extras)

    def _menu(self) -> str:
        links = self._links(3)
        omit_container = links.startswith("<ul>") and self._chance(0.3)
        return links if omit_container else self._box("navigation", links)

    def _share_bar(self) -> str:
        return self._box("social", self._links(2))

    def _footer(self) -> str:
        copyright_prefix = "© " * self._chance(0.5)
        return self._box(
            "footer", self._some((self._menu, 0.5)) + self._blurb(40, copyright_prefix)
        )

    def _sidebar(self) -> str:
        def build_about_section() -> str:
            return self._heading() + self._repeat(lambda: self._blurb(70), 1, 2)

        parts = self._some((self._teasers, 0.5), (self._advert, 0.3), (self._form, 0.2))
        return self._box(
            "sidebar", parts + self._random.choice((build_about_section, self._menu))()
        )

    def _teasers(self) -> str:
        def build_teaser() -> str:
            tag = "article" if self._semantic else "div"
            return f"<{tag}><h3><a href=x>{self._words(3, 9)}</a></h3>{self._blurb(30)}</{tag}>"

        items = (
            self._repeat(build_teaser, 1, 4) if self._chance(0.5) else self._links(10)
        )
        return self._box("sidebar", self._heading() + items)

    def _advert(self) -> str:
        if self._telling == 1 and not self._misleading and self._chance(0.3):
            class_name = self._random.choice(
                HINT_KEYWORDS[self._random.choice(("advert", "notice"))].split()
            )
            return f'<p class="{class_name}">{self._words(2, 40)}</p>'
        link = f"<a href=x>{self._words(2, 10)}</a>"
        choices = (
            link,
            self._blurb(12) + link,
            *[self._blurb(40)] * 2 * (self._telling > 0.5),
        )
        return self._box("advert", self._random.choice(choices))

    def _notice(self) -> str:
        action = self._random.choice(
            ("<button>ok</button>", f"<a>{self._words(1, 2)}</a>", "")
        )
        return self._box("notice", self._blurb(45) + action)

    def _form(self) -> str:
        fields = f"<label>{self._words(1, 3)}</label><input><button>ok</button>"
        return f"<form>{self._heading()}{self._some((lambda: self._blurb(25), 0.5))}{fields}</form>"

    def _comments(self) -> str:
        author_template = self._random.choice(_AUTHOR_TEMPLATES)
        tag = self._random.choice(
            ("div", "div", "li", "article" if self._semantic else "div")
        )
        has_reply_link = self._chance(0.4)
        max_words = self._random.choice((15, 50, 150))
        is_single_line = author_template.startswith(("<a>", "<b>")) and self._chance(
            0.5
        )

        def build_comment() -> str:
            if is_single_line:
                return f"<p>{author_template.format(self._words(1, 3))}: {self._words(3, max_words)}</p>"
            text = (
                author_template.format(self._words(1, 4))
                + f"<p>{self._words(3, max_words)}</p>"
            )
            return self._box(
                "comment", text + f"<a>{self._words(1, 1)}</a>" * has_reply_link, tag
            )

        comments = self._repeat(build_comment, 1, 7)
        comments = self._heading() + (
            f"<ol>{comments}</ol>" if tag == "li" else comments
        )
        return self._box("comment", comments, "section" if self._semantic else "div")

    def _links(self, max_words: int) -> str:
        template, item_template = self._random.choice(
            (("<ul>{}</ul>", "<li>{}</li>"), ("{}", "{} | "), ("<p>{}</p>", "{} "))
        )

        def build_link() -> str:
            return item_template.format(f"<a href=x>{self._words(1, max_words)}</a>")

        return template.format(self._repeat(build_link, 2, 6))

    def _heading(self) -> str:
        tag = self._random.choice(("h2", "h3", "h4"))
        return f"<{tag}>{self._words(1, 4)}</{tag}>" if self._chance(0.6) else ""

    def _blurb(self, max_words: int, prefix: str = "") -> str:
        return self._random.choice(("<p>{}</p>", "{} ")).format(
            prefix + self._words(2, max_words)
        )

    def _box(self, hint: str, inner_html: str, tag: str = "div") -> str:
        if self._semantic and self._chance(0.85):
            tag = _SEMANTIC_TAGS.get(hint, tag)
        if self._chance(self._misleading):
            hint = self._random.choice(list(HINT_KEYWORDS))
        if self._chance(self._telling):
            class_name = self._random.choice(HINT_KEYWORDS[hint].split())
            class_name = self._random.choice(_CLASS_NAME_TEMPLATES).format(class_name)
        elif (
            self._tabular and hint in ("content", *_SEMANTIC_TAGS) and self._chance(0.6)
        ):
            return f"<hr>{inner_html}<hr>"
        else:
            class_name = self._random.choice(("", f"x{self._random.randrange(99)}"))
        return f'<{tag} class="{class_name}">{self._wrapped(inner_html, 0.15)}</{tag}>'

    def _wrapped(self, html: str, probability: float = 0.4) -> str:
        while self._chance(probability):
            html = (
                f'<div class="{self._random.choice(_NEUTRAL_CLASS_NAMES)}">{html}</div>'
            )
        return html

    def _some(self, *options: tuple[Callable[[], str], float]) -> str:
        return "".join(
            build() for build, probability in options if self._chance(probability)
        )

    def _repeat(self, build: Callable[[], str], min_count: int, max_count: int) -> str:
        return "".join(
            build() for _ in range(self._random.randint(min_count, max_count))
        )

    def _words(self, min_words: int, max_words: int) -> str:
        """Generate filler text with a counter suffix that makes it unique within the page."""
        self._texts += 1
        n_words = self._random.randint(min_words, max_words)
        return " ".join(self._random.choices(_FILLER_WORDS, k=n_words)) + str(
            self._texts
        )

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
