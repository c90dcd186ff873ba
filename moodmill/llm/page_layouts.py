"""Synthetic web pages with ground-truth main text, for training an extractor when no labelled pages are available.

Pages follow common layouts and use semantic elements, descriptive class names or opaque class names.
Their text consists of random words so that the model cannot learn from the vocabulary.
"""

import random
import string
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Semantic element and common class names for each page section.
PAGE_SECTIONS = {
    "article": ("article", "article post entry story blog-post"),
    "body": ("div", "entry-content article-body post-text prose"),
    "main": ("main", "main content main-content"),
    "frame": ("div", "page wrapper container row layout has-sidebar"),
    "header": ("header", "masthead topbar site-header header"),
    "menu": ("nav", "nav menu navbar breadcrumbs pagination"),
    "sidebar": ("aside", "sidebar widget related-posts trending"),
    "footer": ("footer", "footer site-footer copyright"),
    "advert": ("div", "ad ad-slot advert sponsored-content promo banner"),
    "notice": ("div", "cookie-notice consent popup alert"),
    "sharing": ("div", "share social tags"),
    "comments": ("section", "comments discussion responses"),
    "comment": ("article", "comment reply comment-body"),
}


def generate_pages(
    spark: SparkSession, count: int = 1000, first_seed: int = 0
) -> DataFrame:
    """Deterministically generate ``count`` pages, each with its ``html`` and main ``text``."""

    def generate_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [generate_page(seed) for seed in batch["id"].to_pylist()]
            )

    seeds = spark.range(first_seed, first_seed + count, numPartitions=4)
    return seeds.mapInArrow(generate_batches, "html string, text string")


def generate_page(seed: int) -> dict[str, str]:
    builder = _PageBuilder(random.Random(seed))
    return {"html": builder.html(), "text": "\n".join(builder.main_text)}


class _PageBuilder:
    def __init__(self, rng: random.Random):
        self.main_text: list[str] = []
        self._rng = rng
        self._markup = rng.choice(("semantic", "semantic", "named", "named", "opaque"))
        max_word_length = rng.choice((3, 9, 9, 14))
        punctuation_rate = rng.choice((0, 0.1, 0.2, 0.5))
        words = [
            "".join(
                rng.choices(string.ascii_lowercase, k=rng.randint(1, max_word_length))
            )
            for _ in range(200)
        ]
        self._vocabulary = [
            word + rng.choice(".,") * self._chance(punctuation_rate) for word in words
        ]

    def html(self) -> str:
        top = self._some(0.6, self._header, self._menu) + self._some(
            0.35, self._notice, self._advert
        )
        main_column = self._article()
        main_column += self._some(
            0.3, self._sharing, self._advert, self._sidebar, self._comments, self._form
        )
        columns = [
            self._part("main", main_column) if self._chance(0.5) else main_column,
            self._some(0.5, self._sidebar),
        ]
        self._rng.shuffle(columns)
        if self._chance(0.05):
            columns = [
                "<table><tr>",
                *(f"<td>{column}</td>" for column in columns),
                "</tr></table>",
            ]
        page = (
            top
            + self._framed("".join(columns))
            + self._some(0.8, self._footer)
            + self._some(0.15, self._notice)
        )
        page = (
            f"<form><input type=hidden>{page}</form>"
            if self._chance(0.04)
            else self._framed(page)
        )
        return f"<html><head><title>{self._words(2, 8)}</title></head><body>{page}</body></html>"

    def _article(self) -> str:
        title = self._kept("h1", 1, 12) if self._chance(0.9) else ""
        if self._markup == "semantic" and self._chance(0.15):
            title = f"<header>{title}</header>"
        # With opaque markup, an article needs a minimum length to be distinguishable from boilerplate.
        min_blocks = 3 if self._markup == "opaque" else 0
        extra_blocks = self._rng.expovariate(
            1 / self._rng.choices((2, 8, 50), (10, 10, 1))[0]
        )
        body = "".join(self._block() for _ in range(min_blocks + int(extra_blocks)))
        return self._part(
            "article",
            title + (self._part("body", body) if self._chance(0.35) else body),
        )

    def _block(self) -> str:
        kind = self._rng.choices(
            ("p", "short", "h2", "list", "table", "quote", "inset"),
            (20, 5, 3, 2, 1, 2, 2),
        )[0]
        if kind == "list":
            return f"<ul>{self._several(2, 5, lambda: self._kept('li', 1, 20))}</ul>"
        if kind == "table":
            rows = self._several(
                2,
                4,
                lambda: f"<tr>{self._kept('td', 1, 4)}{self._kept('td', 1, 4)}</tr>",
            )
            return f"<table>{rows}</table>"
        if kind == "quote":
            outer_tag, inner_tag = self._rng.choice(
                (("blockquote", "p"), ("section", "p"), ("figure", "figcaption"))
            )
            return f"<{outer_tag}>{self._several(1, 3, lambda: self._kept(inner_tag, 3, 60))}</{outer_tag}>"
        if kind == "inset" and self._markup != "opaque":
            builders = (
                self._advert,
                self._sharing,
                self._sidebar,
                self._form,
                self._comments,
                self._menu,
                self._footer,
            )
            return self._rng.choice(builders)()
        if kind == "short":
            return self._kept(
                self._rng.choice(("p", "p", "p", "pre", "div")),
                1,
                self._rng.choice((1, 8)),
            )
        return self._kept("h2", 1, 8) if kind == "h2" else self._kept("p", 12, 140)

    def _kept(self, tag: str, min_words: int, max_words: int) -> str:
        # Capitalise so that a short main-text block cannot match a boilerplate block. No feature depends on case.
        self.main_text.append(self._words(min_words, max_words).capitalize())
        words = self.main_text[-1].split()
        if self._markup == "semantic" and self._chance(0.04):
            words = ["<a href=/x>", *words, "</a>"]
        elif len(words) > 3 and self._chance(0.3):
            index = self._rng.randrange(len(words))
            words[index] = self._rng.choice(
                ("<a href=/x>{}</a>", "<b>{}</b>", "<em>{}</em>")
            ).format(words[index])
        return f"<{tag}>{' '.join(words)}</{tag}>"

    def _header(self) -> str:
        logo = self._rng.choice(
            ("<h1><a href=/>{}</a></h1>", "<a href=/>{}</a>", "<div>{}</div>")
        )
        logo = (
            "<h1>{}</h1>" if self._markup == "semantic" and self._chance(0.2) else logo
        )
        logo = logo.format(self._words(1, 3))
        return self._part(
            "header", logo + self._some(0.4, lambda: self._line(3, 12), self._menu)
        )

    def _menu(self) -> str:
        return self._part("menu", self._links(3))

    def _sidebar(self) -> str:
        blurb = self._line(5, 25 if self._markup == "opaque" else 90)
        return self._part(
            "sidebar",
            f"<h3>{self._words(1, 3)}</h3>"
            + self._rng.choice((blurb, ""))
            + self._links(10),
        )

    def _footer(self) -> str:
        return self._part(
            "footer", self._some(0.4, lambda: self._links(3)) + self._line(2, 40)
        )

    def _advert(self) -> str:
        return self._part(
            "advert",
            self._line(1, 15 if self._markup == "opaque" else 60)
            + self._some(0.3, self._link),
        )

    def _notice(self) -> str:
        return self._part(
            "notice",
            self._line(8, 40)
            + self._some(0.7, lambda: "<button>OK</button>", self._link),
        )

    def _sharing(self) -> str:
        return self._part(
            "sharing", self._some(0.5, lambda: self._words(1, 3)) + self._links(2)
        )

    def _form(self) -> str:
        return f"<form>{self._line(2, 25)}<label>{self._words(1, 3)}</label><input><button>Send</button></form>"

    def _comments(self) -> str:
        def build_comment() -> str:
            return self._part(
                "comment", f"<div>{self._link()}</div>{self._line(3, 70)}"
            )

        return self._part(
            "comments",
            f"<h3>{self._words(1, 3)}</h3>{self._several(1, 5, build_comment)}",
        )

    def _links(self, max_words: int) -> str:
        if self._chance(0.3):
            return self._several(2, 7, lambda: self._link(max_words) + " | ")
        return f"<ul>{self._several(1, 7, lambda: f'<li>{self._link(max_words)}</li>')}</ul>"

    def _link(self, max_words: int = 3) -> str:
        return f"<a href=/x>{self._words(1, max_words)}</a>"

    def _line(self, min_words: int, max_words: int) -> str:
        return self._rng.choice(("{} ", "<p>{}</p>")).format(
            self._words(min_words, max_words)
        )

    def _framed(self, inner_html: str) -> str:
        return (
            self._framed(self._part("frame", inner_html))
            if self._chance(0.35)
            else inner_html
        )

    def _part(self, section: str, inner_html: str) -> str:
        tag, class_names = PAGE_SECTIONS[section]
        class_name = (
            f"x{self._rng.randrange(99)}"
            if self._markup == "opaque"
            else self._rng.choice(class_names.split())
        )
        if self._markup != "semantic":
            tag = "div"
        elif tag not in ("div", "section") and self._chance(0.7):
            return f"<{tag}>{inner_html}</{tag}>"
        return f'<{tag} class="{class_name}">{inner_html}</{tag}>'

    def _words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            self._rng.choices(
                self._vocabulary, k=self._rng.randint(min_words, max_words)
            )
        )

    def _some(self, probability: float, *builders) -> str:
        return "".join(build() for build in builders if self._chance(probability))

    def _several(self, min_count: int, max_count: int, build) -> str:
        return "".join(build() for _ in range(self._rng.randint(min_count, max_count)))

    def _chance(self, probability: float) -> bool:
        return self._rng.random() < probability
