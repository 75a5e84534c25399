"""Synthetic labelled pages for training the HTML extractor when no labelled data is available.

Each page is a random layout of an article and typical boilerplate, marked up with semantic tags, descriptive class
names, both or neither. Some class names are misleading, as they are in real articles, and some are unique to the page.
The extractor's features do not depend on the words themselves, so all text is filler.
"""

from __future__ import annotations

import random
import string
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Maps each page part to its semantic tag and its common class or id names, in English and other languages.
_MARKUP_BY_PART = {
    "article": (
        "article",
        "article article-body content entry entry-content main-content post post-body post-content story text prose "
        "inhalt beitrag contenu contenido",
    ),
    "column": ("main", "main content primary column"),
    "wrapper": ("div", "page wrapper wrap container row inner site-content layout"),
    "title": ("header", "entry-header post-head article-header title"),
    "header": (
        "header",
        "header site-header masthead topbar head logo brand kopf entete cabecera",
    ),
    "menu": (
        "nav",
        "nav navbar navigation menu main-menu top-menu menubar breadcrumbs crumbs pagination pager toc skip-links",
    ),
    "sidebar": (
        "aside",
        "sidebar side-rail side aside widget complementary seitenleiste lateral",
    ),
    "links": (
        "aside",
        "related related-posts recommended popular trending share share-bar sharing social tags teilen partager",
    ),
    "byline": ("div", "byline post-meta entry-meta meta"),
    "advert": (
        "div",
        "ad ad ads ads ad-slot adsense adsbox adv advert advertisement sponsor sponsored promo banner text-ad "
        "werbung anzeige publicite publicidad anuncio reklama",
    ),
    "notice": (
        "div",
        "cookie-notice cookies consent gdpr alert modal notice popup overlay dialog disclaimer paywall hinweis aviso",
    ),
    "form": ("form", "newsletter subscribe signup search login suche"),
    "comments": (
        "section",
        "comments comments comment-list comments-area discussion replies respond post-comments disqus-thread "
        "kommentare commentaires comentarios",
    ),
    "comment": ("article", "comment comment reply item kommentar"),
    "remark": ("div", "comment-body content text"),
    "footer": (
        "footer",
        "footer site-footer foot contentinfo colophon copyright legal fusszeile pied rodape",
    ),
}
_BOILERPLATE_PARTS = (
    "menu",
    "sidebar",
    "links",
    "advert",
    "notice",
    "form",
    "comments",
    "comment",
    "footer",
    "header",
)
# Words that indicate boilerplate but could also be the topic of an article.
_BOILERPLATE_WORDS = sorted(
    {
        word
        for part in _BOILERPLATE_PARTS
        for word in _MARKUP_BY_PART[part][1].replace("-", " ").split()
    }
)
_AD_WORDS = set(_MARKUP_BY_PART["advert"][1].replace("-", " ").split())
# Generic words that can appear in the class name of any part and carry no signal.
_NEUTRAL_WORDS = "item block box inner outer wrapper container area list section field module panel group bar top site".split()
# Templates for the modifier classes that sites add to containers to indicate article topics or page state.
_MODIFIER_TEMPLATES = (
    "tag-{}",
    "tag-{}",
    "category-{}",
    "topic-{}",
    "has-{}",
    "with-{}",
    "no-{}",
    "{}-open",
    "{}-closed",
)


def generate_layout_samples(
    spark: SparkSession, num_pages: int = 2000, seed: int = 0
) -> DataFrame:
    """Generate ``num_pages`` synthetic pages with ``html`` and ``main_text`` columns."""

    def generate_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [
                    _SyntheticPage(seed, page_id).page()
                    for page_id in batch["id"].to_pylist()
                ]
            )

    return spark.range(num_pages, numPartitions=1 + num_pages // 200).mapInArrow(
        generate_pages, "html string, main_text string"
    )


class _SyntheticPage:
    """Builds one page. Main text is upper case and all other text is lower case, so boilerplate never matches it."""

    def __init__(self, seed: int, number: int):
        self._random = random.Random(f"{seed}/{number}")
        self._tagged, self._named = self._random.choice(
            [(1, 0), (1, 1), (0, 1), (0, 0), (0.6, 0.6)]
        )
        # Without semantic tags or descriptive names, a very short article is indistinguishable from boilerplate.
        paragraph_lengths = (
            [2, 10, 30, 60, 60, 150] if self._tagged or self._named else [30, 70]
        )
        self._paragraph_words = self._random.choice(paragraph_lengths)
        class_name_length = self._random.choice([0, 6, 6])
        self._classes = {
            part: self._unknown_word()[:class_name_length] for part in _MARKUP_BY_PART
        }
        self._clutter = self._random.choice([0, 0.3, 1, 1, 1, 1])
        self._misleading = self._random.choice([0, 0.3, 0.9])
        self._main: list[str] = []

    def page(self) -> dict[str, str]:
        def sample_boilerplate(probability: float, *builders: Callable[[], str]) -> str:
            return self._some(probability * self._clutter, *builders)

        main_column = (
            sample_boilerplate(0.2, self._menu, self._advert) + self._article()
        )
        main_column += sample_boilerplate(
            0.3, self._links, self._comments, self._form, self._advert
        )
        columns = [
            self._box("column", main_column) if self._chance(0.5) else main_column,
            sample_boilerplate(0.5, self._sidebar),
        ]
        self._random.shuffle(columns)
        header_html = sample_boilerplate(
            0.5, self._header, self._menu, self._advert, self._notice
        )
        footer_html = sample_boilerplate(
            0.15, self._comments, self._links, self._advert, self._form
        ) + sample_boilerplate(0.9, self._footer)
        body = header_html + self._wrapped("".join(columns)) + footer_html
        if self._chance(0.1):
            last_row = footer_html if self._chance(0.5) else self._filler(8)
            body = f"<table><tr><td>{header_html}<tr><td>{'<td>'.join(columns)}<tr><td>{last_row}</table>"
        body = self._wrapped(body) + sample_boilerplate(0.2, self._notice)
        body = f"<form>{body}</form>" if self._chance(0.08) else body
        return {
            "html": f"<body>{body}</body>" if self._chance(0.9) else body,
            "main_text": " ".join(self._main),
        }

    def _article(self) -> str:
        heading_tag = self._random.choice(["h1"] * 6 + ["h2"])
        title = (
            f"<{heading_tag}{self._anchor()}>{self._prose(6)}</{heading_tag}>"
            if self._chance(0.75)
            else ""
        )
        if title and self._chance(0.3):
            byline = (
                self._box("byline", self._filler(5))
                if self._named == 1 and self._chance(0.7)
                else ""
            )
            title = self._box("title", title + byline)
        paragraph_template = self._random.choice(
            ["<p>{}</p>"] * 4 + ["<div>{}</div>", "{}<br><br>"]
        )
        num_sections = self._random.choice([1, 1, 1, 2, 2, 4])
        section_tag = self._random.choice(["section", "div"])
        body = ""
        for _ in range(num_sections):
            section = self._some(0.5 * (num_sections > 1), self._subheading)
            section += self._repeat(
                lambda: self._block(paragraph_template),
                0,
                self._random.choice([0, 2, 5, 12]),
            )
            section += paragraph_template.format(self._prose(self._paragraph_words))
            omit_wrapper = self._chance(0.8 if num_sections == 1 else 0.25)
            body += (
                section
                if omit_wrapper
                else f"<{section_tag}{self._anchor()}>{section}</{section_tag}>"
            )
        # Only long articles get a boilerplate class name, since length is then the only signal that they are main text.
        body = self._nested(body, misleading=0.5 * (len(body) > 1500))
        body += self._some(
            0.12,
            self._links,
            self._comments,
            self._form,
            *([self._footer] * (self._tagged == 1)),
        )
        part = self._random.choice(["article"] * 4 + ["column"])
        return (
            self._box(part, title + body)
            if self._chance(0.85)
            else title + self._box(part, body)
        )

    def _block(self, paragraph_template: str) -> str:
        def build_table_row() -> str:
            return (
                "<tr>"
                + self._repeat(lambda: f"<td>{self._prose(3)}</td>", 2, 3)
                + "</tr>"
            )

        builders = [
            self._subheading,
            lambda: "<ul>"
            + self._repeat(lambda: f"<li>{self._prose(8)}</li>", 1, 4)
            + "</ul>",
            lambda: f"<blockquote><p>{self._prose(20)}</p></blockquote>",
            lambda: self._nested(f"<pre>{self._prose(15)}</pre>"),
            lambda: f"<figure><img><figcaption>{self._prose(8)}</figcaption></figure>",
            lambda: self._nested(
                f"<table>{self._repeat(build_table_row, 1, 3)}</table>"
            ),
            self._advert,
            self._links,
        ]
        return (
            self._random.choice(builders)()
            if self._chance(0.3)
            else paragraph_template.format(self._prose(self._paragraph_words))
        )

    def _subheading(self) -> str:
        return f"<h2{self._anchor()}>{self._prose(4)}</h2>"

    def _header(self) -> str:
        site_name_template = self._random.choice(
            [
                "<h1>{}</h1>",
                "<h1><a>{}</a></h1>",
                "<a>{}</a>",
                "<div>{}</div>",
                "{}",
                "{}",
            ]
        )
        return self._box(
            "header",
            site_name_template.format(self._filler(2))
            + self._some(0.4, self._note, self._menu, self._form),
        )

    def _menu(self) -> str:
        return self._box("menu", self._link_list(1))

    def _links(self) -> str:
        return self._box("links", self._some(0.6, self._heading) + self._link_list(5))

    def _sidebar(self) -> str:
        return self._box(
            "sidebar",
            self._some(
                0.55, self._heading, self._note, self._links, self._advert, self._form
            ),
        )

    def _advert(self) -> str:
        if not (self._tagged or self._named):
            return self._box("advert", f"<a>{self._filler(10)}</a>")
        inner_html = self._random.choice(["{}", "{}", "<a>{}</a>", "<p>{}</p>"]).format(
            self._filler(12)
        )
        tag = self._random.choice(
            [
                "div",
                "div",
                "div",
                "aside",
                "span",
                "p" if "<p>" not in inner_html else "div",
            ]
        )
        return f"<{tag} {self._name('advert')}>{inner_html}</{tag}>"

    def _notice(self) -> str:
        action_html = self._random.choice(["", "<button>ok</button>", "<a>more</a>"])
        return self._box(
            "notice",
            (self._note() if self._chance(0.5) else self._filler(20)) + action_html,
        )

    def _form(self) -> str:
        fields = (
            f"<label>{self._filler(3)}</label><input><button>{self._filler(1)}</button>"
        )
        return self._box("form", self._some(0.4, self._heading, self._note) + fields)

    def _comments(self) -> str:
        has_author = self._named < 1 or self._chance(0.8)
        author_template = (
            self._random.choice(
                ["<b>{}</b>", "<a>{}</a>", "<h4>{}</h4>", "<div>{}</div>"]
            )
            if has_author
            else ""
        )
        wrap_body = self._chance(0.4)
        as_list = self._chance(0.25)

        def build_comment() -> str:
            body = self._repeat(self._note, 1, 2)
            inner_html = author_template.format(self._filler(2)) + (
                self._box("remark", body) if wrap_body else body
            )
            return (
                f"<li>{inner_html}</li>"
                if as_list
                else self._box("comment", inner_html)
            )

        comments = self._repeat(build_comment, 1 if self._named == 1 else 2, 5)
        if as_list and self._named == 1 and self._chance(0.5):
            return f"<ol {self._name('comments')}>{comments}</ol>"
        return self._box(
            "comments",
            self._some(0.6, self._heading)
            + (f"<ol>{comments}</ol>" if as_list else comments),
        )

    def _footer(self) -> str:
        footer_text = self._note() if self._chance(0.5) else self._filler(10)
        return self._box("footer", self._some(0.3, self._menu) + footer_text)

    def _heading(self) -> str:
        return f"<h3>{self._filler(2)}</h3>"

    def _note(self) -> str:
        return f"<p>{self._filler(22)}</p>"

    def _link_list(self, words_per_link: int) -> str:
        list_template, item_template = self._random.choice(
            [("<ul>{}</ul>", "<li><a>{}</a></li>"), ("{}", "<a>{}</a> | ")]
        )
        return list_template.format(
            self._repeat(
                lambda: item_template.format(self._filler(words_per_link)), 2, 6
            )
        )

    def _wrapped(self, inner_html: str) -> str:
        return (
            self._wrapped(self._box("wrapper", inner_html))
            if self._chance(0.35)
            else inner_html
        )

    def _box(self, part: str, inner_html: str) -> str:
        tag = _MARKUP_BY_PART[part][0] if self._chance(self._tagged) else "div"
        attribute = (
            self._name(part)
            if self._chance(self._named)
            else f'class="{self._classes[part]}"'
        )
        return f"<{tag} {attribute}>{inner_html}</{tag}>"

    def _name(self, part: str) -> str:
        name = self._random.choice(_MARKUP_BY_PART[part][1].split())
        if part not in ("comment", "remark") and self._chance(0.25):
            return f'id="{name}"'
        if self._chance(0.25):
            name = self._random.choice(
                ["{0} {1}", "{0}-{1}", "{1}-{0}", "{0}{1}"]
            ).format(name, self._plain_word())
        if part in ("article", "column", "wrapper") and self._chance(self._misleading):
            name += self._repeat(
                lambda: " "
                + self._random.choice(_MODIFIER_TEMPLATES).format(self._topic()),
                1,
                2,
            )
        return f'class="{name}"'

    def _anchor(self) -> str:
        """Return either an ``id`` attribute that resembles a heading slug or an empty string."""
        words = [
            self._topic(),
            *(self._unknown_word() for _ in range(self._random.randint(1, 2))),
        ]
        return (
            f' id="{"-".join(self._random.sample(words, len(words)))}"'
            if self._chance(self._misleading)
            else ""
        )

    def _nested(self, inner_html: str, misleading: float = 0) -> str:
        """Wrap the HTML in zero or more ``div`` elements, as templates and page builders do."""
        if not self._chance(0.3):
            return inner_html
        words = (
            self._plain_word(),
            self._topic() if self._chance(misleading) else self._plain_word(),
        )
        return self._nested(f'<div class="{"-".join(words)}">{inner_html}</div>')

    def _plain_word(self) -> str:
        return (
            self._random.choice(_NEUTRAL_WORDS)
            if self._chance(0.5)
            else self._unknown_word()
        )

    def _topic(self) -> str:
        return (
            self._random.choice(_BOILERPLATE_WORDS)
            if self._chance(0.7)
            else self._unknown_word()
        )

    def _unknown_word(self) -> str:
        """Return a random word that may share a prefix with a boilerplate word, as 'company' does with 'comments'."""
        word = "".join(self._random.choices(string.ascii_lowercase, k=6))
        known_word = self._random.choice(_BOILERPLATE_WORDS)
        return (
            known_word[:3] + word[3:]
            if len(known_word) > 4
            and known_word[:3] not in _BOILERPLATE_WORDS
            and self._chance(0.6)
            else word
        )

    def _prose(self, median_words: int) -> str:
        self._main.append(self._filler(median_words).upper())
        first_word, _, rest = self._main[-1].partition(" ")
        if (
            rest
            and self._chance(self._misleading / 3)
            and (class_name := self._topic()) not in _AD_WORDS
        ):
            return '<{0} class="{1}">{2}</{0}> {3}'.format(
                self._random.choice(["a", "span"]), class_name, first_word, rest
            )
        return (
            f"<a>{first_word}</a> {rest}"
            if rest and self._chance(0.2)
            else self._main[-1]
        )

    def _filler(self, median_words: int) -> str:
        num_words = max(1, round(median_words * self._random.lognormvariate(0, 0.7)))
        return " ".join(
            string.ascii_lowercase[:length]
            for length in self._random.choices(range(1, 10), k=num_words)
        )

    def _some(self, probability: float, *builders: Callable[[], str]) -> str:
        return "".join(
            builder()
            for builder in self._random.sample(builders, len(builders))
            if self._chance(probability)
        )

    def _repeat(
        self, builder: Callable[[], str], min_count: int, max_count: int
    ) -> str:
        return "".join(
            builder() for _ in range(self._random.randint(min_count, max_count))
        )

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
