"""Synthetic pages with known main text, to train the extractor when no annotated pages exist.

Like real sites, the pages vary in their use of semantic tags and descriptive class names, their
nesting, the boilerplate around and inside the article, and the length of each element.
"""

import random
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Maps each page section to the tags and class names that sites use for it.
_PAGE_SECTIONS = {
    "menu": ("nav", "menu nav navbar main-menu top-nav breadcrumbs pagination"),
    "header": ("header", "header site-header masthead page-header topbar"),
    "footer": ("footer", "footer site-footer copyright legal entry-footer"),
    "sidebar": ("aside", "sidebar widget related-posts side-content rail popular"),
    "notice": (
        "div dialog aside",
        "cookie-banner consent notice alert modal newsletter",
    ),
    "advert": ("div aside p", "ad ads advert ad-slot sponsored-content promo banner"),
    "share": ("div footer", "share social-links tags post-meta"),
    "comments": ("section div", "comments comment-list discussion post-comments"),
    "comment": ("article div", "comment comment-body reply"),
    "heading": ("header div", "entry-header article-head title"),
    "article": (
        "article",
        "post article entry story article-body post-content content",
    ),
    "body": ("div section", "entry-content text story-body prose"),
    "main": ("main", "main content main-content primary column"),
    "wrapper": (
        "div",
        "page wrapper container row layout-sidebar nav-closed site-content",
    ),
}
_MARKUP_STYLES = ("semantic", "semantic", "named", "named", "bare", "mixed")


class _PageBuilder:
    """Builds one synthetic page, collecting the article's text blocks in ``main``."""

    def __init__(self, seed: int):
        self._random = random.Random(seed)
        self._style = self._random.choice(_MARKUP_STYLES)
        self._paragraph_words = self._between(4, 120)
        self._paragraph_tag = "p" if self._chance(0.88) else "div"
        self._serial = 0
        self.main: list[str] = []

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _between(self, low: int, high: int) -> int:
        return round(low * (high / low) ** self._random.random())

    def _maybe(self, probability: float, factory) -> str:
        return factory() if self._chance(probability) else ""

    def _several(self, min_count: int, max_count: int, factory) -> str:
        return "".join(factory() for _ in range(self._between(min_count, max_count)))

    def _words(self, min_len: int, max_len: int) -> str:
        self._serial += 1
        return " ".join(
            [f"w{self._serial}", *["words"] * (self._between(min_len, max_len) - 1)]
        )

    def _part(self, section: str, inner: str, style: str | None = None) -> str:
        style = style or self._style
        if style == "mixed":
            style = self._random.choice(_MARKUP_STYLES[:-1])
        tag, css_class = (
            self._random.choice(opts.split()) for opts in _PAGE_SECTIONS[section]
        )
        if style == "bare":
            return f'<div class="c{self._serial}">{inner}</div>'
        if style == "named" or tag == "p" and "<" in inner:
            tag = "div"
        has_class = tag in ("div", "section", "p") or self._chance(0.3)
        return f'<{tag} class="{css_class * has_class}">{inner}</{tag}>'

    def _marked(self, section: str, inner: str) -> str:
        """Wrap boilerplate that is distinguishable from the surrounding text only by its markup."""
        return self._part(section, inner, self._random.choice(("semantic", "named")))

    def _link(self, max_words: int) -> str:
        return f'<a href="/">{self._words(1, max_words)}</a> '

    def _links(self, max_words: int) -> str:
        if self._chance(0.35):
            return self._several(2, 9, lambda: f"{self._link(max_words)}| ")
        return f"<ul>{self._several(2, 9, lambda: f'<li>{self._link(max_words)}</li>')}</ul>"

    def _remark(self, min_words: int, max_words: int) -> str:
        text = self._words(min_words, max_words) + self._maybe(
            0.25, lambda: f" {self._link(3)}"
        )
        return f"<p>{text}</p>" if self._chance(0.6) else f"{text} "

    def _caption(self) -> str:
        return f"<h3>{self._words(1, 4)}</h3>"

    def _menu(self) -> str:
        return self._part("menu", self._links(2))

    def _advert(self) -> str:
        if self._chance(0.2):
            return self._part("advert", self._link(12))
        return self._marked("advert", self._several(1, 2, lambda: self._remark(2, 60)))

    def _notice(self) -> str:
        has_button = self._chance(0.6)
        return self._part(
            "notice", self._remark(6, 70) + "<button>OK</button>" * has_button
        )

    def _form(self) -> str:
        intro = self._maybe(0.4, self._caption) + self._maybe(
            0.6, lambda: self._remark(4, 50)
        )
        return f"<form>{intro}<label>{self._words(1, 8)}</label><input></form>"

    def _share(self) -> str:
        inner = self._maybe(0.3, self._caption) + self._links(self._between(1, 10))
        return self._part("share", inner, "bare" if self._chance(0.4) else None)

    def _header(self) -> str:
        name = self._link(3) if self._chance(0.5) else self._words(1, 3)
        tag = self._random.choice(("h1", "div", "div", "h2"))
        tagline = self._maybe(0.4, lambda: self._remark(3, 20))
        return self._part(
            "header", f"<{tag}>{name}</{tag}>{tagline}{self._maybe(0.7, self._menu)}"
        )

    def _footer(self) -> str:
        footer_text = self._several(1, 2, lambda: self._remark(3, 70))
        return self._part(
            "footer", self._maybe(0.5, lambda: self._links(3)) + footer_text
        )

    def _sidebar(self) -> str:
        tag = self._random.choice(("div", "div", "article"))

        def build_teaser() -> str:
            return f"<{tag}><h4>{self._link(8)}</h4>{self._remark(6, 60)}</{tag}>"

        def build_widget() -> str:
            factories = (
                lambda: self._links(9),
                lambda: self._remark(8, 150),
                build_teaser,
                self._form,
            )
            return self._maybe(0.7, self._caption) + self._random.choice(factories)()

        return self._part("sidebar", self._several(1, 4, build_widget))

    def _comments(self, style: str | None = None) -> str:
        author_fmt = self._random.choice(
            ("<b>{}</b>", "<div>{}</div>", "<a>{}</a>", "<h4>{}</h4>")
        )
        if (style or self._style) in ("semantic", "named") and self._chance(0.3):
            author_fmt = ""
        as_list = self._chance(0.2)
        comment_style = "bare" if self._chance(0.3) else style

        def build_comment() -> str:
            body = self._several(1, 2, lambda: f"<p>{self._words(4, 160)}</p>")
            reply_link = self._maybe(0.3, lambda: self._link(1))
            inner = author_fmt.format(self._words(1, 4)) + body + reply_link
            return (
                f"<li>{inner}</li>"
                if as_list
                else self._part("comment", inner, comment_style)
            )

        thread = self._several(1, 10, build_comment)
        inner = self._maybe(0.6, self._caption) + (
            f"<ol>{thread}</ol>" if as_list else thread
        )
        return self._part("comments", inner + self._maybe(0.3, self._form), style)

    def _block(self, tag: str, min_words: int, max_words: int) -> str:
        words = self._words(min_words, max_words).split()
        self.main.append(" ".join(words))
        if len(words) > 3 and self._chance(0.2):
            words[-self._between(1, min(len(words) // 2, 8))] = '<a href="/">words'
            words[-1] += "</a>"
        return f"<{tag}>{' '.join(words)}</{tag}>"

    def _paragraph(self) -> str:
        min_words = 1 if self._chance(0.2) else self._paragraph_words // 2
        return self._block(self._paragraph_tag, min_words, 3 * self._paragraph_words)

    def _passage(self) -> str:
        def build_row() -> str:
            return f"<tr>{self._several(2, 4, lambda: self._block('td', 1, 8))}</tr>"

        factory_weights = {
            self._paragraph: 30,
            lambda: self._block("h2", 1, 10) + self._paragraph(): 4,
            lambda: f"<ul>{self._several(1, 6, lambda: self._block('li', 1, 40))}</ul>": 2,
            lambda: f"<blockquote>{self._several(1, 2, self._paragraph)}</blockquote>": 1,
            lambda: self._block(
                self._random.choice(("pre", "blockquote", "div")), 3, 90
            ): 2,
            lambda: f"<table>{self._several(1, 4, build_row)}</table>": 1,
            lambda: f"<figure><img>{self._block('figcaption', 2, 20)}</figure>": 1,
            self._advert: 2,
            lambda: self._marked(
                "sidebar", self._remark(5, 80) + self._maybe(0.5, self._share)
            ): 1,
            lambda: self._marked("notice", self._remark(5, 50)): 0.5,
            self._form: 0.5,
            self._share: 1,
        }
        return self._random.choices(*zip(*factory_weights.items()))[0]()

    def _section(self) -> str:
        tag = self._random.choice(("section", "div"))
        title = self._maybe(0.6, lambda: self._block("h2", 1, 10))
        return f"<{tag}>{title}{self._paragraph()}{self._several(1, 6, self._passage)}</{tag}>"

    def _article(self) -> str:
        title = self._maybe(
            0.85, lambda: self._block("h1" if self._chance(0.9) else "h2", 2, 14)
        )
        if title and self._chance(0.2):
            title = self._part("heading", title)
        if self._chance(0.2):
            body = self._maybe(0.5, self._paragraph) + self._several(
                1, 4, self._section
            )
        else:
            body = self._paragraph() + self._maybe(
                0.9, lambda: self._several(1, 24, self._passage)
            )
        if self._chance(0.3):
            body = self._part("body", body)
        body += self._maybe(0.2, self._share)
        body += self._maybe(0.1, lambda: self._marked("footer", self._remark(3, 40)))
        body += self._maybe(0.15, lambda: self._comments("named"))
        if self._chance(0.08):
            return title + self._part("article", body)
        return self._part("article", title + body)

    def html(self) -> str:
        """Return the HTML of a full page."""
        top = [self._maybe(0.7, self._header), self._maybe(0.6, self._menu)]
        top += [self._maybe(0.35, self._notice), self._maybe(0.4, self._advert)]
        trailing = [self._maybe(0.5, self._comments), self._maybe(0.25, self._sidebar)]
        trailing += [self._maybe(0.2, self._advert), self._maybe(0.2, self._form)]
        self._random.shuffle(top)
        self._random.shuffle(trailing)
        main_column = (
            self._maybe(0.15, self._menu) + self._article() + "".join(trailing[:2])
        )
        if self._chance(0.5):
            main_column = self._part("main", main_column)
        columns = [
            self._maybe(0.25, self._sidebar),
            main_column,
            self._maybe(0.4, self._sidebar),
        ]
        content = "".join(columns)
        if self._chance(0.1):
            content = f"<table><tr><td>{'</td><td>'.join(columns)}</td></tr></table>"
        elif self._chance(0.4):
            content = self._part("wrapper", content)
        bottom = self._maybe(0.85, self._footer) + self._maybe(0.2, self._notice)
        body = (
            "".join([*top, content, *trailing[2:], bottom])
            if self._chance(0.93)
            else content
        )
        while self._chance(0.3):
            body = (
                self._part("wrapper", body)
                if self._chance(0.9)
                else f"<form>{body}</form>"
            )
        return f"<html><body>{body}</body></html>"

    def fragment(self) -> str:
        """Return an HTML fragment of a few blocks with little or no surrounding boilerplate."""
        tag = self._random.choice(("p", "p", "div", "span", "h1"))
        body = self._block(tag, 1, 200)
        body += self._maybe(0.5, lambda: self._several(1, 5, self._passage))
        for wrapper in self._random.sample(
            ("article", "div", "main"), self._random.randrange(3)
        ):
            body = f"<{wrapper}>{body}</{wrapper}>"
        if self._chance(0.3):
            body, self.main = self._maybe(0.5, lambda: "<article></article>"), []
        if not self.main or self._chance(0.3):
            footer = self._marked("footer", self._remark(3, 60))
            body = self._menu() + self._maybe(0.5, self._advert) + body + footer
        return f"<body>{body}</body>" if self._chance(0.6) else body


def practice_page(seed: int) -> tuple[str, str]:
    """Return the HTML and main text of one synthetic page."""
    builder = _PageBuilder(seed)
    html = builder.html() if seed % 5 else builder.fragment()
    return html, "\n\n".join(builder.main)


def generate_synthetic_pages(spark: SparkSession, count: int = 2000) -> DataFrame:
    """Return a deterministic DataFrame of ``count`` pages with their ``html`` and main ``text``."""

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            html, text = zip(*map(practice_page, batch["id"].to_pylist()))
            yield pa.record_batch({"html": list(html), "text": list(text)})

    return spark.range(count).mapInArrow(generate_batches, "html string, text string")
