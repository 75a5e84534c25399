"""Parse possibly malformed HTML into flat arrays of DOM nodes and compute numeric features for each node."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cache

import numpy as np

from fleetvitals.llm.attribute_tokens import (
    BY_CLASS,
    BY_ID,
    CONTAINER,
    UNKNOWN_ID_WORDS,
    WORST_WORD,
    ElementAttributes,
    TokenModel,
)

# Tags grouped by structural role. The "furniture" role covers boilerplate such as navigation and footers.
_TAGS_BY_ROLE = {
    "text": "#text",
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "paragraph": "p pre blockquote figure figcaption",
    "list": "ul ol li dl dt dd",
    "table": "table caption thead tbody tfoot tr td th",
    "article": "article",
    "main": "main",
    "header": "header",
    "furniture": "nav aside footer menu dialog address",
    "form": "form fieldset",
    "control": "button label select",
}
ROLE_BITS = {role: 1 << bit for bit, role in enumerate(_TAGS_BY_ROLE)}
_ROLE_BIT_BY_TAG = {
    tag: ROLE_BITS[role] for role, tags in _TAGS_BY_ROLE.items() for tag in tags.split()
}

# Attributes that shift the log odds by more than this mark an element as boilerplate or as the content container.
_STRONG_SIGNAL_THRESHOLD = 2.0

# The first 6 features from `compute_node_features` can only lower a node's score; the next 14 can only raise it.
MONOTONE_CONSTRAINTS = (-1,) * 6 + (1,) * 14

# Element categories from the HTML standard.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q s samp small span strike strong sub "
    "sup time tt u var wbr".split()
)
_NODELESS_TAGS = frozenset(
    "area base br col embed head hr html img input link meta param source style title track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "audio canvas iframe noscript object svg template video".split()
)
# Maps a start tag to the open elements that it implicitly closes when they are innermost.
_IMPLICITLY_CLOSED_TAGS = {
    "li": "p li",
    "dt": "p dt dd",
    "dd": "p dt dd",
    "td": "p td th",
    "th": "p td th",
    "tr": "p td th tr",
}

_MARKUP_PATTERN = re.compile(
    r"""<(?:(?!(?:style|title)(?:\s[^<>]*+(?<=/)|/)>)  # as in SVG, these two may close themselves
           (script|style|title|textarea)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)
          |(/?[a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
          |!(?=--).*?(?:-->|\Z)
          |[!?/][^>]*+>?)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_RELEVANT_ATTRIBUTE_PATTERN = re.compile(
    r"class|id\s*=|role|itemprop|hidden|style", re.IGNORECASE
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]++)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#0*(\d{1,8})\d*")


@dataclass(frozen=True)
class DomForest:
    """The DOM nodes of multiple pages in document order, so that node ``n``'s subtree is ``range(n, end[n])``.

    Nodes are block elements, inline elements marked as boilerplate, and text runs. A page's root is its own
    ``parent``. ``roles`` is a bitmask of `ROLE_BITS`, ``look`` identifies a combination of tag and classes, and
    ``named`` is an index into ``names``. Text runs have ``text``, ``chars`` and ``link_chars``; runs with the same
    ``block`` are contiguous, with no break between them.
    """

    parent: np.ndarray
    depth: np.ndarray
    roles: np.ndarray
    look: np.ndarray
    named: np.ndarray
    block: np.ndarray
    chars: np.ndarray
    link_chars: np.ndarray
    end: np.ndarray
    text: dict[int, str]
    names: list[ElementAttributes]

    @property
    def page(self) -> np.ndarray:
        return np.cumsum(self.depth == 0) - 1

    def has(self, *roles: str) -> np.ndarray:
        return self.roles & sum(ROLE_BITS[role] for role in roles) > 0

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree."""
        prefix_sums = np.concatenate(([0], np.cumsum(values)))
        return prefix_sums[self.end] - prefix_sums[:-1]

    def above(self, mask: np.ndarray) -> np.ndarray:
        """Count each node's ancestors, including the node itself, where ``mask`` is true."""
        return np.cumsum(
            mask - np.bincount(self.end[mask], minlength=len(mask) + 1)[:-1]
        )

    def nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor-or-self where ``mask`` is true, falling back to the root."""
        ancestor = np.where(mask, np.arange(len(mask)), self.parent)
        while (ancestor[ancestor] != ancestor).any():
            ancestor = ancestor[ancestor]
        return ancestor


def parse_pages(
    pages: Iterable[str], token_model: TokenModel | None = None
) -> DomForest:
    """Parse HTML pages in linear time. Scripts, styles, comments and hidden elements produce no text.

    Without a ``token_model`` to detect boilerplate, every inline element with a class, role, itemprop or id is a node.
    """
    builder = _ForestBuilder(
        cache(
            lambda attrs: not token_model
            or sum(token_model.judge(attrs)[:WORST_WORD]) < -_STRONG_SIGNAL_THRESHOLD
        )
    )
    for page in pages:
        builder.add_page(page)
    return DomForest(
        *np.array(builder.nodes, np.int64).reshape(-1, 9).T.copy(),
        builder.text,
        list(builder.names),
    )


def compute_node_features(forest: DomForest, token_model: TokenModel) -> np.ndarray:
    """Return one feature row per node, covering its tag, attributes, subtree density, depth, siblings and context."""
    parent = forest.parent
    node_ids = np.arange(len(forest.parent))
    attr_scores = np.array([token_model.judge(attrs) for attrs in forest.names])[
        forest.named
    ].T
    root = np.flatnonzero(forest.depth == 0)[forest.page]
    chars = forest.below(forest.chars)
    run_counts = forest.below(forest.has("text"))
    link_density = forest.below(forest.link_chars) / np.maximum(chars, 1)
    non_link_chars = chars * (1 - link_density)
    text_share = non_link_chars / np.maximum(non_link_chars[root], 1)

    # Without helpful markup, the container whose own paragraphs have the most text is the best content candidate.
    own_non_link_chars = forest.chars - forest.link_chars
    container = forest.nearest(
        ~forest.has("text", "paragraph", "heading", "headline", "list")
    )
    text_score = np.bincount(container, own_non_link_chars, len(parent))
    text_score = text_score / np.maximum(_max_per_group(root, text_score), 1)
    _, sibling_group = np.unique(
        parent * (forest.look.max() + 1) + forest.look, return_inverse=True
    )
    sibling_group_size = np.bincount(sibling_group)[sibling_group]

    # Ignore a negative token that wraps both the headline and the main text, such as 'widget' in page builders.
    flagged_ancestor = forest.nearest(
        attr_scores[WORST_WORD] < -_STRONG_SIGNAL_THRESHOLD / 2
    )
    penalties = [
        _max_per_group(root, -attr_scores[WORST_WORD, flagged_ancestor] * mask)
        for mask in (forest.has("headline"), text_score == 1)
    ]
    is_false_positive = (penalties == -attr_scores[WORST_WORD]).all(axis=0) & (
        attr_scores[WORST_WORD] < 0
    )
    attr_scores = np.where(is_false_positive, np.maximum(attr_scores, 0), attr_scores)
    # Ignore an id with unknown tokens, since it may just be a slug of the section heading.
    class_and_id_score = attr_scores[BY_CLASS] + attr_scores[BY_ID] * (
        attr_scores[UNKNOWN_ID_WORDS] == 0
    )
    is_boilerplate = forest.has("furniture") | (
        class_and_id_score < -_STRONG_SIGNAL_THRESHOLD
    )
    is_non_content = is_boilerplate | forest.has("header", "form", "control")
    is_content = (
        forest.has("article", "main")
        | (attr_scores[CONTAINER] > _STRONG_SIGNAL_THRESHOLD)
    ) & ~is_non_content
    non_content_ancestor = forest.nearest(is_non_content)
    content_ancestor = forest.nearest(is_content)
    # An h1 in a small boilerplate element outside the content is the site name, not a headline.
    is_headline = forest.has("headline") & (
        (text_share[non_content_ancestor] > 0.5) | is_content[content_ancestor]
    )
    has_headline = forest.below(is_headline) > 0
    headline_ancestor = forest.nearest(has_headline)
    has_content = forest.below(is_content) > 0
    negative_features = [
        forest.above(is_non_content & ~has_headline),
        forest.above(is_non_content & ~has_headline & ~has_content),
        forest.above(is_boilerplate),
        forest.above(forest.has("control")),
        link_density,
        link_density[container],
    ]
    positive_features = [
        *(
            attr_scores[column][idx]
            for column in (BY_CLASS, BY_ID)
            for idx in (node_ids, container, flagged_ancestor)
        ),
        *(
            text_share[idx]
            for idx in (node_ids, container, non_content_ancestor, flagged_ancestor)
        ),
        text_score[container],
        has_headline[non_content_ancestor],
        forest.above(text_score == 1),
        forest.below(text_score == 1),
    ]
    features = [
        *negative_features,
        *positive_features,
        *(forest.has(role) for role in ROLE_BITS),
        *attr_scores[WORST_WORD:, flagged_ancestor],
        *(feature[flagged_ancestor] for feature in (link_density, has_headline)),
        *(
            forest.has(role)[parent]
            for role in ("headline", "heading", "paragraph", "list", "table")
        ),
        *(forest.above(forest.has(role)) for role in ("article", "main", "header")),
        forest.above(is_content),
        *(run_counts[idx] for idx in (node_ids, container, parent[container])),
        *(feature[parent[container]] for feature in (link_density, text_share)),
        *(feature[content_ancestor] for feature in (text_share, has_headline)),
        link_density[parent[parent]],
        chars,
        chars / (forest.end - node_ids),
        chars[container] / np.maximum(run_counts[container], 1),
        forest.depth,
        forest.depth[content_ancestor] - forest.depth[non_content_ancestor],
        forest.depth[container] - forest.depth[headline_ancestor],
        _max_per_group(root, forest.depth * is_headline)
        - forest.depth[headline_ancestor],
        np.cumsum(is_headline) - np.cumsum(is_headline)[root] - has_headline[root],
        has_headline[root],
        has_headline,
        has_content,
        has_content[root],
        forest.below(forest.has("article"))[root],
        forest.below(forest.has("control"))[container],
        _max_per_group(sibling_group, text_score)[container],
        np.bincount(parent)[parent],
        chars / np.maximum(_max_per_group(parent, chars), 1),
        sibling_group_size,
        forest.above(
            (sibling_group_size > 1)
            & (run_counts > 1)
            & ~forest.has("table", "paragraph")
        ),
    ]
    return np.array(features, np.float32).T


def _max_per_group(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    group_max = np.zeros(len(group_ids), values.dtype)
    np.maximum.at(group_max, group_ids, values)
    return group_max[group_ids]


class _ForestBuilder:
    """Builds the node rows of a `DomForest`, with the HTML error recovery needed to find text blocks."""

    def __init__(self, is_boilerplate: Callable[[ElementAttributes], bool]):
        self._is_furniture = is_boilerplate
        self.nodes: list[list[int]] = []
        self.names: dict[ElementAttributes, int] = {ElementAttributes(): 0}
        self.text: dict[int, str] = {}
        self._looks: dict[tuple[str, str], int] = {}
        self._open: list[tuple[str, int, bool]] = []
        self._open_tags: Counter[str] = Counter()
        self._run: list[str] = []
        self._link_chars = self._block = 0

    def add_page(self, page: str) -> None:
        self._push("#page", ElementAttributes(), False)
        parts = _MARKUP_PATTERN.split(page.removeprefix("\ufeff"))
        in_link = False
        for text, tag, raw_attrs in zip(
            parts[::4], [*parts[2::4], "/#page"], [*parts[3::4], ""]
        ):
            if text:
                self._run.append(
                    html.unescape(_OVERLONG_CHAR_REF_PATTERN.sub(r"&#\1", text))
                    if "&" in text
                    else text
                )
                self._link_chars += len(text) if in_link else 0
            if not tag:
                continue
            tag = tag.lower()
            in_link = tag == "a" or (
                in_link and tag != "/a" and (tag[0] != "/" or tag[1:] in _INLINE_TAGS)
            )
            if tag[0] != "/":
                self._start(tag, raw_attrs)
            elif self._open_tags.get(tag[1:]):
                self._end_run(tag[1:])
                while self._pop() != tag[1:]:
                    pass
            elif tag[1:] not in _INLINE_TAGS:
                self._run.append(" ")

    def _start(self, tag: str, raw_attrs: str) -> None:
        if tag in _NODELESS_TAGS:
            self._run.append("" if tag in _INLINE_TAGS else " ")
            return
        attrs, hidden = (
            _parse_attributes(tag, raw_attrs)
            if _RELEVANT_ATTRIBUTE_PATTERN.search(raw_attrs)
            else (ElementAttributes(), False)
        )
        # An inline element needs a node only to be scored or hidden, or so its end tag doesn't close an outer node.
        if tag in _INLINE_TAGS and not (
            hidden
            or self._open_tags.get(tag)
            or (attrs.kind and self._is_furniture(attrs))
        ):
            return
        self._end_run(tag)
        if tag not in _INLINE_TAGS and tag not in _HIDDEN_TAGS:
            while self._open[-1][0] in _IMPLICITLY_CLOSED_TAGS.get(tag, "p").split():
                self._pop()
        if not (tag in _HIDDEN_TAGS and raw_attrs.endswith("/")):
            self._push(tag, attrs, tag in _HIDDEN_TAGS or (hidden and tag != "body"))

    def _push(self, tag: str, attrs: ElementAttributes, hidden: bool) -> None:
        _, parent, parent_hidden = (
            self._open[-1] if self._open else ("", len(self.nodes), False)
        )
        signature_id = self._looks.setdefault(
            (tag, attrs.classes), len(self._looks) + 1
        )
        attrs_index = self.names.setdefault(attrs, len(self.names))
        self.nodes.append(
            [
                parent,
                len(self._open),
                _ROLE_BIT_BY_TAG.get(tag, 0),
                signature_id,
                attrs_index,
                0,
                0,
                0,
                0,
            ]
        )
        self._open.append((tag, len(self.nodes) - 1, hidden or parent_hidden))
        self._open_tags[tag] += 1

    def _pop(self) -> str:
        tag, node, _ = self._open.pop()
        self._open_tags[tag] -= 1
        self.nodes[node][-1] = len(self.nodes)
        return tag

    def _end_run(self, tag: str) -> None:
        """Flush the buffered text to a node. A whitespace-only run just starts a new block, as a block tag does."""
        text, (_, parent, hidden) = "".join(self._run), self._open[-1]
        chars = len(text.strip())
        if chars and not hidden:
            node = len(self.nodes)
            link_chars = min(self._link_chars, chars)
            self.nodes.append(
                [
                    parent,
                    len(self._open),
                    ROLE_BITS["text"],
                    0,
                    0,
                    self._block,
                    chars,
                    link_chars,
                    node + 1,
                ]
            )
            self.text[node] = text
        if tag not in _INLINE_TAGS or (text and not chars):
            self._block += 1
        self._run, self._link_chars = [], 0


def _parse_attributes(tag: str, raw_attrs: str) -> tuple[ElementAttributes, bool]:
    """Return the element's parsed attributes and whether it is hidden."""
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(raw_attrs)
    }
    classes = " ".join(filter(None, map(values.get, ("class", "role", "itemprop"))))
    is_heading = _ROLE_BIT_BY_TAG.get(tag) in (
        ROLE_BITS["headline"],
        ROLE_BITS["heading"],
    )
    kind = "inline" if tag in _INLINE_TAGS else "heading" if is_heading else "block"
    attrs = (
        ElementAttributes(kind, classes, values.get("id", ""))
        if classes or values.get("id")
        else ElementAttributes()
    )
    return attrs, "hidden" in values or bool(
        _HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
    )
