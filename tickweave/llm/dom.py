"""Parse HTML pages into trees of block elements and text blocks, and extract node features."""

import re
from collections import Counter
from collections.abc import Iterable
from html.parser import HTMLParser
from itertools import filterfalse

import numpy as np

from tickweave.llm.text import counts_to_offsets

# Bit flags for node types, derived from the tag and attribute tokens.
TEXT, PARAGRAPH, HEADING, TITLE, ITEM, LIST, ARTICLE, MAIN = (
    1 << bit for bit in range(8)
)
ASIDE, HEADER, FORM, CLUTTER_NAME, CONTENT_NAME, CONTROL = (
    1 << bit for bit in range(8, 14)
)
_FLAGS = [1 << bit for bit in range(14)]

_BLOCK_TAGS = {
    0: "div section body center figure details address hgroup fieldset hr tbody thead tfoot tr",
    PARAGRAPH: "p blockquote pre figcaption caption summary legend",
    HEADING: "h2 h3 h4 h5 h6",
    HEADING | TITLE: "h1",
    ITEM: "li dt dd td th",
    LIST: "ul ol dl table",
    ARTICLE: "article",
    MAIN: "main",
    ASIDE: "nav aside footer dialog menu",
    HEADER: "header",
    FORM: "form",
}
_BLOCK_FLAGS_BY_TAG = {
    tag: flags for flags, tags in _BLOCK_TAGS.items() for tag in tags.split()
}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CONTROL_TAGS = frozenset("button input select textarea iframe".split())
_IGNORED_TAGS = _CONTROL_TAGS | set(
    "script style title template noscript svg object video audio".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")
# Tokens in class names, ids and roles that commonly indicate boilerplate or content.
_BOILERPLATE_TOKEN = re.compile(
    "ads?|adv|advert.*|ad(box|slot|unit|sense|sbygoogle)|sponsor.*|promo.*|banner|nav.*|.*nav|"
    ".*menu.*|breadcrumbs?|crumbs|pagination|pager|masthead|topbar|toolbar|.*footer|foot|ftr|"
    "contentinfo|copyright|legal|colophon|side|.*sidebar|aside|rail|complementary|widgets?|related|"
    "recommended|popular|trending|teasers?|cookies?.*|consent|gdpr|notices?|alert|modal|popup|"
    "overlay|dialog|disclaimer|paywall|newsletter|subscribe|signup|login|search|share|sharing|"
    "social|tags|byline|meta|comments?|commentlist|cmts?|disqus|discussion|repl(y|ies)|respond"
)
_CONTENT_TOKEN = re.compile(
    "article.*|.*content|main|post|entry|story|body|text|prose|blog"
)
_HEADER_TOKEN = re.compile(".*header|head|hdr")
# Names such as has-sidebar and ad-free describe a page's state, not the element's purpose.
_STATE_NAME = re.compile(
    r"(.*[-_])?(has|with|without|no|is|tag|category)[-_].+|.+-(free|enabled)"
)
_NAME_TOKEN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_TRUNCATED_TAG = re.compile("<[a-zA-Z/!?]")
_OVERLONG_CHAR_REF = re.compile(r"&#\d{100,};?")


def _name_flags(names: str) -> int:
    flags = 0
    semantic_names = " ".join(filterfalse(_STATE_NAME.fullmatch, names.split()))
    for token in map(str.lower, _NAME_TOKEN.findall(semantic_names)):
        flags |= CLUTTER_NAME * bool(_BOILERPLATE_TOKEN.fullmatch(token))
        flags |= CONTENT_NAME * bool(_CONTENT_TOKEN.fullmatch(token))
        flags |= HEADER * bool(_HEADER_TOKEN.fullmatch(token))
    return flags


class Forest(HTMLParser):
    """DOM trees for a batch of pages, stored as parallel lists of nodes in document order.

    A text block is a leaf containing the text between two block tags, with character references
    decoded and whitespace and line breaks collapsed to a single space. Hidden content and form
    control labels do not produce text blocks.
    """

    def __init__(self, pages: Iterable[str]):
        super().__init__()
        self.roots = []
        self.parents = []
        self.ends = []
        self.flags = []
        self.texts = []
        self.linked = []
        self._known_names = {}
        for page in pages:
            self._read(page)

    def _read(self, page: str) -> None:
        self.reset()
        self.roots.append(self._add(-1, 0))
        # Stack of open elements: (tag, nearest block node, is_skipped, is_link, is_boilerplate).
        self._open, self._open_tags = [
            ("", self.roots[-1], False, False, False)
        ], Counter()
        self._blocks, self._parts, self._link_size, self._clutter_size = [""], [], 0, 0
        self.feed(_OVERLONG_CHAR_REF.sub("\N{REPLACEMENT CHARACTER}", page))
        if not _TRUNCATED_TAG.match(self.rawdata):
            self.close()
        self._end_through("")

    def _add(self, parent: int, flags: int, text: str = "", link_len: int = 0) -> int:
        self.parents.append(parent)
        self.flags.append(flags)
        self.texts.append(text)
        self.linked.append(link_len)
        self.ends.append(len(self.parents))
        return len(self.parents) - 1

    def _end_text(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                flags = TEXT | CLUTTER_NAME * (self._clutter_size >= 0.9 * len(text))
                self._add(
                    self._open[-1][1], flags, text, min(self._link_size, len(text))
                )
            self._parts, self._link_size, self._clutter_size = [], 0, 0

    def _end_through(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            closed_tag, node = self._open[-1][:2]
            if closed_tag == self._blocks[-1]:
                self._end_text()
                self._blocks.pop()
                self.ends[node] = len(self.parents)
            self._open.pop()
            self._open_tags[closed_tag] -= 1

    def _ends_open_block(self, tag: str) -> bool:
        is_implied = self._blocks[-1] == "p" or self._blocks[
            -1
        ] in _IMPLIED_END_TAGS.get(tag, ())
        return is_implied and not any(self._open_tags[name] for name in _IGNORED_TAGS)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in _BLOCK_FLAGS_BY_TAG
        flags = 0
        is_hidden = tag in _IGNORED_TAGS
        for name, value in attrs:
            if name in _NAMING_ATTRIBUTES and value and tag not in ("html", "body"):
                if value not in self._known_names:
                    self._known_names[value] = _name_flags(value)
                flags |= self._known_names[value]
            elif (
                name == "hidden"
                or name == "style"
                and _HIDDEN_STYLE.search(value or "")
            ):
                is_hidden = True
        while is_block and self._ends_open_block(tag):
            self._end_through(self._blocks[-1])

        _, node, is_skipped, is_link, is_boilerplate = self._open[-1]
        if is_block:
            self._end_text()
            node = self._add(node, _BLOCK_FLAGS_BY_TAG[tag] | flags)
        elif tag == "br":
            self._parts.append(" ")
        elif tag in _CONTROL_TAGS:
            self.flags[node] |= CONTROL
        if tag not in _VOID_TAGS:
            is_boilerplate = (
                is_boilerplate or not is_block and bool(flags & CLUTTER_NAME)
            )
            is_link = is_link or tag == "a"
            self._open.append(
                (tag, node, is_skipped or is_hidden, is_link, is_boilerplate)
            )
            self._open_tags[tag] += 1
            if is_block:
                self._blocks.append(tag)

    def handle_endtag(self, tag: str) -> None:
        if not self._open_tags[tag]:
            return
        if tag in _BLOCK_FLAGS_BY_TAG or tag in _IGNORED_TAGS:
            self._end_through(tag)
            return
        # An inline end tag cannot close an element opened outside the current block.
        innermost_first = (entry[0] for entry in reversed(self._open))
        if (
            next(name for name in innermost_first if name in (tag, self._blocks[-1]))
            == tag
        ):
            self._end_through(tag)

    def handle_data(self, data: str) -> None:
        _, _, is_skipped, is_link, is_boilerplate = self._open[-1]
        if not is_skipped:
            self._parts.append(data)
            self._link_size += is_link * len(data)
            self._clutter_size += is_boilerplate * len(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![`` as a comment, as browsers do. The base class raises on unknown sections."""
        return self.parse_bogus_comment(i)

    def holds(self, mask: np.ndarray) -> np.ndarray:
        """Return whether ``mask`` is set for each node or any of its descendants."""
        return _TreeAggregator(self).below(mask) > 0


class _TreeAggregator:
    """Vectorized aggregations over a forest. Subtrees are contiguous, which allows prefix sums."""

    def __init__(self, forest: Forest):
        self.ends = np.array(forest.ends)
        self.roots = np.array(forest.roots)
        self.nodes = np.arange(len(self.ends))
        self.parent = np.array(forest.parents)
        self.parent[self.roots] = self.roots
        self.page = np.searchsorted(self.roots, self.nodes, side="right") - 1
        self.root = self.roots[self.page]

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its descendants."""
        prefix_sums = counts_to_offsets(values)
        return prefix_sums[self.ends] - prefix_sums[:-1]

    def above(self, mask: np.ndarray) -> np.ndarray:
        """Count the nodes set in ``mask`` among each node and its ancestors."""
        return np.cumsum(
            mask - np.bincount(self.ends[mask], minlength=len(mask) + 1)[:-1]
        )

    def before(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over the preceding nodes on each node's page."""
        prefix_sums = counts_to_offsets(values)
        return prefix_sums[:-1] - prefix_sums[self.root]

    def of_children(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's direct children."""
        return np.bincount(
            self.parent, values * (self.parent != self.nodes), len(values)
        )

    def page_best(self, values: np.ndarray) -> np.ndarray:
        """Return the maximum value on each node's page."""
        return np.maximum.reduceat(values, self.roots)[self.page]


def _share(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def extract_node_features(forest: Forest) -> np.ndarray:
    """Return a feature matrix of shape (n_features, n_nodes)."""
    tree = _TreeAggregator(forest)
    flags = np.array(forest.flags)
    link_len = np.array(forest.linked)
    text_len = np.array([len(text) for text in forest.texts])

    def has_flag(flag: int) -> np.ndarray:
        return flags & flag != 0

    subtree_len = tree.below(text_len)
    n_blocks = tree.below(has_flag(TEXT))
    link_density = _share(tree.below(link_len), subtree_len)
    page_share = _share(subtree_len, subtree_len[tree.root])
    n_titles = tree.below(has_flag(TITLE))
    depth = tree.above(tree.nodes >= 0)

    # An element flagged as boilerplate that contains the title and body text is a layout wrapper.
    paragraph_len = (text_len - link_len) * (tree.above(has_flag(PARAGRAPH)) > 0)
    is_wrapper = (n_titles > 0) & (tree.below(paragraph_len) > 0) & (page_share > 0.3)
    is_wrapper |= tree.below(has_flag(MAIN)) > 0
    in_article = (
        tree.above(
            has_flag(ARTICLE | MAIN) | has_flag(CONTENT_NAME) & ~has_flag(HEADER)
        )
        > 0
    )
    is_boilerplate = has_flag(ASIDE) | has_flag(CLUTTER_NAME | FORM) & ~is_wrapper
    is_boilerplate |= has_flag(HEADER) & ~(in_article & (n_titles > 0))
    in_boilerplate = tree.above(is_boilerplate) > 0
    content_len = (text_len - link_len) * ~in_boilerplate
    subtree_content_len = tree.below(content_len)

    # The core is the element whose child paragraphs have the most non-link, non-boilerplate text.
    is_leaf = has_flag(TEXT | PARAGRAPH | HEADING) | (n_blocks == 1)
    core_score = tree.of_children(subtree_content_len * is_leaf) * ~is_leaf
    is_core = (core_score == tree.page_best(core_score)) & (core_score > 0)
    title_len = subtree_content_len * has_flag(TITLE)
    is_headline = (title_len == tree.page_best(title_len)) & (title_len > 0)
    contains_core = tree.below(is_core) > 0
    contains_headline = tree.below(is_headline) > 0
    contains_article = contains_headline & (tree.below(content_len > 0) > 1)

    def levels_to_common_ancestor(contains_target: np.ndarray) -> np.ndarray:
        common_depth = tree.above(contains_target)
        return np.where(
            contains_target[tree.root], tree.page_best(common_depth) - common_depth, -1
        )

    n_siblings = tree.of_children(subtree_len > 0)[tree.parent]
    prev_sibling = tree.nodes.copy()
    next_sibling = np.minimum(tree.ends, tree.nodes[-1])
    has_next_sibling = tree.ends < tree.ends[tree.parent]
    prev_sibling[next_sibling[has_next_sibling]] = tree.nodes[has_next_sibling]
    is_card = ~contains_article & ~has_flag(LIST | PARAGRAPH) & (n_blocks > 1)
    is_short_text = (
        (text_len > 0) & (text_len < 40) & (tree.above(has_flag(HEADING | ITEM)) == 0)
    )
    first_text_node = np.minimum.accumulate(
        np.where(text_len > 0, tree.nodes, tree.nodes[-1])[::-1]
    )[::-1]

    features = [
        *map(has_flag, _FLAGS),
        *[tree.above(has_flag(flag)) for flag in _FLAGS[1:]],
        *[
            tree.below(has_flag(flag))
            for flag in (TITLE, HEADING, PARAGRAPH, ARTICLE, MAIN, CONTROL)
        ],
        *[
            tree.below(has_flag(flag) & ~in_boilerplate)[tree.root]
            for flag in (ARTICLE, MAIN, CONTENT_NAME)
        ],
        # Subtree text and link density
        subtree_len,
        n_blocks,
        link_density,
        page_share,
        _share(subtree_len, n_blocks),
        _share(subtree_len, tree.ends - tree.nodes),
        _share(subtree_content_len, subtree_len),
        _share(subtree_content_len, subtree_content_len[tree.root]),
        _share(core_score, tree.page_best(core_score)),
        # Ancestors
        depth,
        in_boilerplate,
        tree.above((link_density > 0.5) & ~contains_core & ~contains_headline),
        tree.above(is_card & is_short_text[first_text_node]),
        tree.above(
            ~contains_article & ~contains_core & (tree.below(has_flag(CONTROL)) > 0)
        ),
        tree.above(has_flag(ARTICLE) & contains_headline),
        tree.above(has_flag(HEADER) & (link_density > 0.3)),
        # Position relative to the core and the headline
        contains_core,
        contains_headline,
        tree.above(is_headline),
        levels_to_common_ancestor(contains_core),
        levels_to_common_ancestor(contains_article),
        levels_to_common_ancestor(contains_core & contains_headline),
        depth - tree.above(contains_core),
        depth - tree.above(contains_article),
        tree.before(is_headline),
        _share(tree.before(content_len), subtree_content_len[tree.root]),
        # Siblings
        n_siblings,
        link_density[tree.parent],
        _share(subtree_len, subtree_len[tree.parent]),
        _share(subtree_len * n_siblings, subtree_len[tree.parent]),
        _share(
            tree.of_children(has_flag(PARAGRAPH) & (subtree_len > 0))[tree.parent],
            n_siblings,
        ),
        _share(tree.of_children(is_card)[tree.parent], n_siblings),
        subtree_len[prev_sibling] * (prev_sibling != tree.nodes),
        subtree_len[next_sibling] * has_next_sibling,
    ]
    return np.array(features, np.float32)
