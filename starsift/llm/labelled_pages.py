"""Default training data for the block classifier: synthetic pages labelled with their main text.

The classifier does not use the words of a block, so pages are built from placeholder text. Only the features
it uses are varied: layout, the amount of semantic markup, block length and link density.
"""

from __future__ import annotations

import random
from itertools import batched, starmap

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def generate_labelled_pages(
    spark: SparkSession, num_pages: int = 800, seed: int = 0
) -> DataFrame:
    """Generate ``num_pages`` rows of synthetic ``html`` and the corresponding main ``text``."""
    rng = random.Random(seed)
    pages = [_PageGenerator(rng).page() for _ in range(num_pages)]
    return spark.createDataFrame(
        pa.table(list(map(pa.array, zip(*pages))), ["html", "text"])
    )


class _PageGenerator:
    def __init__(self, rng: random.Random):
        self._pick = rng
        self._named_share = rng.choice([0.0, 0.0, 0.5, 0.9, 1.0])
        self._paragraph_words = rng.choice([12, 40, 80, 160, 400])
        self._clutter = rng.choice([0.3, 1.0, 1.0, 1.2])
        self._main_text: list[str] = []

    def page(self) -> tuple[str, str]:
        maybe, rng = self._maybe, self._pick
        main_column = maybe(0.2, self._advert()) + self._article()
        main_column += maybe(0.2, self._related()) + maybe(0.5, self._comments())
        if rng.random() < 0.5:
            main_column = self._region(
                "main", "content", main_column + maybe(0.2, self._form())
            )
        columns = [main_column, maybe(0.6, self._sidebar())][:: rng.choice([1, -1])]
        if rng.random() < 0.15:
            columns = [
                "<table><tr>",
                *(f"<td>{cell}</td>" for cell in columns),
                "</tr></table>",
            ]
        header = [
            (0.3, self._notice()),
            (0.6, self._masthead()),
            (0.8, self._menu()),
            (0.4, self._advert()),
        ]
        footer = [(0.3, self._form()), (0.8, self._footer()), (0.2, self._notice())]
        body = "".join([*starmap(maybe, header), *columns, *starmap(maybe, footer)])
        return f"<html><body>{body}</body></html>", "\n".join(self._main_text)

    def _article(self) -> str:
        rng = self._pick
        level = self._pick.choice([1, 1, 1, 1, 2])
        title = (
            f"<h{level}>{self._prose(1, 14)}</h{level}>" if rng.random() < 0.85 else ""
        )
        templates = rng.choices(
            ["<p>{}</p>"] * 6 + ["<div>{}</div>", "<div><p>{}</p></div>", "{}<br>"], k=2
        )
        parts = [
            self._article_part(rng.choice(templates))
            for _ in range(self._length(1, 20))
        ]
        if rng.random() < 0.15:
            parts = [
                f"<section>{''.join(section)}</section>"
                for section in batched(parts, 3)
            ]
        body = "".join(parts)
        body += self._maybe(
            0.2, self._region(None, "share", self._links(2, 5, 2, "{} "))
        )
        layout = rng.random()
        if layout < 0.15:
            body = f"<div>{body}</div>"
        elif layout < 0.35:
            return f"<div>{title}{self._region('article', 'post', body)}</div>"
        elif layout < 0.40:
            return title + body
        elif layout < 0.50:
            body += f'<div class="comments">{self._comments()}</div>'
        return self._region(
            "article",
            "post",
            (f"<div>{title}</div>" if rng.random() < 0.2 else title) + body,
        )

    def _article_part(self, template: str) -> str:
        kind, prefix = self._pick.random(), ""
        if kind < 0.08:
            level = self._pick.choice([2, 3, 4])
            prefix = f"<h{level}>{self._prose(1, 9)}</h{level}>"
        elif kind < 0.13:
            prefix = (
                "<ul>"
                + "".join(
                    f"<li>{self._prose(1, 15)}</li>" for _ in range(self._length(2, 6))
                )
                + "</ul>"
            )
        elif kind < 0.15:
            prefix = (
                "<table><tr>"
                + "".join(f"<td>{self._prose(1, 8)}</td>" for _ in range(4))
                + "</tr></table>"
            )
        elif kind < 0.20:
            prefix = self._advert()
        elif kind < 0.22:
            prefix = self._region(None, "related", self._links(1, 4, 9))
        min_words = 1 if self._pick.random() < 0.2 else self._paragraph_words // 6
        return prefix + template.format(self._prose(min_words, self._paragraph_words))

    def _menu(self) -> str:
        return self._region(
            "nav",
            "menu",
            self._links(3, 8, 3, self._pick.choice(["<li>{}</li>", "{} | "])),
        )

    def _masthead(self) -> str:
        template = self._pick.choice(
            [
                '<h1><a href="/">{}</a></h1>',
                "<h1>{}</h1>",
                '<a href="/">{}</a>',
                "<b>{}</b>",
            ]
        )
        content = template.format(self._filler(1, 4)) + self._maybe(
            0.5, self._blurb(3, 14)
        )
        return self._region("header", "masthead", content)

    def _notice(self) -> str:
        return self._region(
            None,
            "cookie-notice",
            self._filler(8, 45) + self._maybe(0.6, self._links(1, 2, 2, " {}")),
        )

    def _advert(self) -> str:
        return self._region(
            None,
            "advert",
            self._filler(3, 25) + self._maybe(0.5, self._links(1, 1, 5, " {}")),
        )

    def _related(self) -> str:
        return self._region("aside", "related", self._caption() + self._links(2, 6, 10))

    def _sidebar(self) -> str:
        teaser = f"<article>{self._links(1, 1, 8, '<h3>{}</h3>')}{self._blurb(8, 30)}</article>"
        widgets = [
            self._caption() + self._links(3, 7, 8),
            self._caption() + self._blurb(10, 60),
            2 * teaser,
        ]
        return self._region(
            "aside",
            "sidebar",
            "".join(self._pick.sample(widgets, self._pick.randint(1, 2))),
        )

    def _comments(self) -> str:
        author = self._pick.choice(
            ['<div><a href="/">{}</a></div>', "<b>{}</b>", "<h4>{}</h4>", ""]
        )
        reply = self._maybe(0.5, self._links(1, 2, 1, "{} "))
        tag = self._pick.choice(["div", "div", "li", "article"])
        comments = (
            author.format(self._filler(1, 4)) + self._blurb(4, 90) + reply
            for _ in range(self._length(1, 7))
        )
        thread = "".join(f"<{tag}>{comment}</{tag}>" for comment in comments)
        return self._region(None, "comments", self._caption() + thread)

    def _form(self) -> str:
        return self._region(
            "form",
            "newsletter",
            self._blurb(2, 25) + f"<label>{self._filler(1, 3)}</label><input>",
        )

    def _footer(self) -> str:
        return self._region(
            "footer",
            "footer",
            self._maybe(0.5, self._links(2, 6, 3)) + self._blurb(4, 40),
        )

    def _region(self, tag: str | None, css_class: str, content: str) -> str:
        if self._pick.random() >= self._named_share:
            return f"<div>{content}</div>"
        if tag and self._pick.random() < 0.6:
            return f"<{tag}>{content}</{tag}>"
        return f'<div class="{css_class}">{content}</div>'

    def _prose(self, min_words: int, max_words: int) -> str:
        """Generate and record a block of main text, optionally wrapping its first few words in a link."""
        words = ["article"] * self._length(min_words, max_words)
        self._main_text.append(" ".join(words))
        n_linked = (
            min(self._length(1, 8), len(words) // 2)
            if self._pick.random() < 0.25
            else 0
        )
        return (
            f'<a href="/">{" ".join(words[:n_linked])}</a> {" ".join(words[n_linked:])}'
        )

    def _links(
        self,
        min_links: int,
        max_links: int,
        max_words: int,
        template: str = "<li>{}</li>",
    ) -> str:
        links = (
            f'<a href="/">{self._filler(1, max_words)}</a>'
            for _ in range(self._length(min_links, max_links))
        )
        return "".join(map(template.format, links))

    def _caption(self) -> str:
        level = self._pick.choice([2, 3, 4])
        return self._maybe(0.7, f"<h{level}>{self._filler(1, 4)}</h{level}>")

    def _blurb(self, min_words: int, max_words: int) -> str:
        return f"<p>{self._filler(min_words, max_words)}</p>"

    def _filler(self, min_words: int, max_words: int) -> str:
        return " ".join(["margin"] * self._length(min_words, max_words))

    def _length(self, min_length: int, max_length: int) -> int:
        """Sample a length from a log-uniform distribution, which approximates real block lengths."""
        return round(min_length * (max_length / min_length) ** self._pick.random())

    def _maybe(self, probability: float, content: str) -> str:
        return content if self._pick.random() < probability * self._clutter else ""
