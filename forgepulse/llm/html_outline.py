"""Parse an HTML page into a tree of layout nodes and their text blocks."""

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import takewhile

# Matches comments, elements whose content is not page text, tags, and declarations.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | <(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?
      | <[!?/][^>]*>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")

# Python rejects integers with thousands of digits. Truncating to nine keeps them out of range.
_NUMERIC_CHAR_REFERENCE = re.compile(r"&#0*(\d{1,9})\d*")

# HTML tags by category.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_CONTAINER_TAGS = _BOILERPLATE_TAGS | frozenset(
    "article center div form main section".split()
)
_LAYOUT_TAGS = frozenset("dl ol table td ul".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = _HEADING_TAGS | frozenset(
    """address blockquote br caption dd details dt fieldset figcaption figure hgroup hr legend li p
    pre summary tbody tfoot th thead tr""".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | _LAYOUT_TAGS | _PARAGRAPH_TAGS

# Open elements that each start tag implicitly closes, since their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Keywords in a class, id or role attribute that indicate ads or other boilerplate.
_AD_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts promo sponsor sponsored".split()
)
_BOILERPLATE_KEYWORDS = _AD_KEYWORDS | frozenset(
    """banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie
    cookies footer header masthead menu modal nav navbar navigation newsletter notice pagination
    popup related replies reply share sidebar social subscribe toolbar widget""".split()
)

# Node roles inferred from the markup: article root, article descendant, boilerplate, or unmarked.
ARTICLE = "article"
INSIDE = "inside"
FURNITURE = "furniture"
UNDECLARED = "undeclared"


@dataclass
class Branch:
    """A node in the layout tree. ``style`` lists the tags of its block-level children in order.

    ``is_furniture`` marks boilerplate tags such as ``nav``. ``is_suspect`` marks likely
    boilerplate: forms and elements with a boilerplate keyword in their attributes.
    """

    label: str
    parent: int | None
    is_furniture: bool = False
    is_suspect: bool = False
    is_main: bool = False
    in_main: bool = False
    holds_article: bool = False
    style: list[str] = field(default_factory=list)
    seen: Counter = field(default_factory=Counter)

    @property
    def role(self) -> str:
        return ARTICLE if self.is_main else INSIDE if self.in_main else UNDECLARED

    def is_like(self, other: "Branch") -> bool:
        same_base_label = self.label.partition("[")[0] == other.label.partition("[")[0]
        return same_base_label and self.parent == other.parent


@dataclass
class Block:
    branch: int
    text: str
    linked_share: float


class Outline:
    """A parsed page: ``branches`` (parents first) and ``blocks`` in order. Accepts any string."""

    def __init__(self, markup: str):
        self.branches = [Branch("body", None)]
        self.blocks = []
        # Stack of open elements, each as (tag, node index, whether its text is hidden).
        self._open = [("", 0, False)]
        self._open_tags = Counter()
        self._pieces = []
        self._linked = 0
        self._has_headline = False

        markup = _NUMERIC_CHAR_REFERENCE.sub(
            r"&#\1", markup.removeprefix("\N{BYTE ORDER MARK}")
        )
        parts = _MARKUP.split(markup)
        self._text(parts[0])
        for slash, tag, attributes, text in zip(
            *(parts[start::5] for start in range(2, 6))
        ):
            if tag and slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._text(text)
        self._end_block()

    def roles(self) -> list[str]:
        """Return the role of each node."""
        text_lengths = self._prose(excluded := self._ruled_out(spare_wrappers=False))
        if not text_lengths[0]:
            # A form, or a class such as "with-sidebar", may wrap the whole page.
            text_lengths = self._prose(excluded := self._ruled_out(spare_wrappers=True))
        if any(
            node.is_main and length for node, length in zip(self.branches, text_lengths)
        ):
            content_mask = [node.in_main for node in self.branches]
        else:
            content_mask = self._around_headline(text_lengths)
        return [
            node.role if is_content and not is_excluded else FURNITURE
            for node, is_content, is_excluded in zip(
                self.branches, content_mask, excluded
            )
        ]

    def _prose(self, excluded: list[bool]) -> list[float]:
        """Return the length of non-link text in each node's subtree, skipping excluded nodes."""
        lengths = [0.0] * len(self.branches)
        for block in self.blocks:
            if not excluded[block.branch]:
                lengths[block.branch] += len(block.text) * (1 - block.linked_share)
        for node_index in range(len(lengths) - 1, 0, -1):
            lengths[self.branches[node_index].parent] += lengths[node_index]
        return lengths

    def _around_headline(self, text_lengths: list[float]) -> list[bool]:
        """Flag the nodes in the smallest subtree with a headline and most of the non-link text.

        Siblings with the same base label are included, since an article may continue in them.
        """
        candidates = [
            node
            for node, length in zip(self.branches[1:], text_lengths[1:])
            if node.holds_article
            and len(node.style) > 1
            and length > text_lengths[0] / 2
        ]
        content_mask = [not candidates]
        for node in self.branches[1:]:
            content_mask.append(
                content_mask[node.parent] or node.is_like(candidates[-1])
            )
        return content_mask

    def _ruled_out(self, spare_wrappers: bool) -> list[bool]:
        excluded = [False]
        for node in self.branches[1:]:
            is_suspect = node.is_suspect and not (spare_wrappers and node.holds_article)
            excluded.append(excluded[node.parent] or node.is_furniture or is_suspect)
        return excluded

    def _start(self, tag: str, raw_attrs: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self._end_block()
            if tag != "br" and self._open_tags["p"]:
                self._end("p")
            while self._open[-1][0] in _IMPLIED_END_TAGS.get(tag, ()):
                self._end(self._open[-1][0])
        if tag in _VOID_TAGS:
            return
        attrs = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(raw_attrs)
        }
        is_link = tag == "a" and "href" in attrs
        if not (is_block or is_link) and (tag == "a" or raw_attrs.endswith("/")):
            return

        keywords = (
            _extract_attribute_keywords(attrs)
            if attrs and tag not in ("html", "body")
            else []
        )
        _, node_index, is_hidden = self._open[-1]
        is_hidden = is_hidden or tag in _NON_TEXT_TAGS or _is_hidden(attrs)
        if is_block:
            is_main = tag in ("article", "main") or attrs.get("role") == "main"
            node_index = self._place(
                tag, [] if tag in _HEADING_TAGS else keywords, node_index, is_main
            )
        elif not _AD_KEYWORDS.isdisjoint(keywords):
            is_hidden = True
        self._open.append((tag, node_index, is_hidden))
        self._open_tags[tag] += 1

    def _place(
        self, tag: str, keywords: list[str], node_index: int, is_main: bool
    ) -> int:
        """Add a block element and return its node index. Plain paragraphs reuse the parent node."""
        parent = self.branches[node_index]
        parent.style.append(tag)
        is_container = tag in _CONTAINER_TAGS or (
            tag in _LAYOUT_TAGS and not parent.in_main
        )
        if is_container or keywords:
            label = ".".join([tag, *keywords])
            parent.seen[label] += is_container
            is_suspect = tag == "form" or not _BOILERPLATE_KEYWORDS.isdisjoint(keywords)
            # A header inside an article contains its headline, so it is not boilerplate.
            is_article_header = parent.in_main and _BOILERPLATE_KEYWORDS & {
                tag,
                *keywords,
            } == {"header"}
            self.branches.append(
                Branch(
                    f"{label}[{parent.seen[label]}]" if is_container else label,
                    node_index,
                    is_furniture=tag in _BOILERPLATE_TAGS and not is_article_header,
                    is_suspect=is_suspect and not is_article_header,
                    is_main=is_main,
                    in_main=is_main or parent.in_main,
                )
            )
            node_index = len(self.branches) - 1
        if tag == "h1" and parent.in_main and not self._has_headline:
            # Ancestors of the first article headline are not boilerplate, despite their keywords.
            self._has_headline = True
            for node in self._upwards(node_index):
                node.is_suspect = False
        if is_main or tag == "h1":
            for node in takewhile(
                lambda n: not n.holds_article, self._upwards(node_index)
            ):
                node.holds_article = True
        return node_index

    def _upwards(self, node_index: int | None) -> Iterator[Branch]:
        while node_index is not None:
            yield self.branches[node_index]
            node_index = self.branches[node_index].parent

    def _end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        elif (
            self._open[-1][0] in _BLOCK_TAGS
            and tag != "a"
            and tag not in _NON_TEXT_TAGS
        ):
            # An inline formatting end tag inside a block does not close the block.
            return
        while self._open_tags[tag]:
            if self._open[-1][0] in _BLOCK_TAGS:
                self._end_block()
            closed_tag, _, _ = self._open.pop()
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break

    def _text(self, raw_text: str) -> None:
        if not self._open[-1][2]:
            self._pieces.append(html.unescape(raw_text))
            if self._open_tags["a"]:
                self._linked += len("".join(self._pieces[-1].split()))

    def _end_block(self) -> None:
        if words := "".join(self._pieces).split():
            text = " ".join(words)
            non_space_chars = len(text) - len(words) + 1
            self.blocks.append(
                Block(self._open[-1][1], text, self._linked / non_space_chars)
            )
        self._pieces, self._linked = [], 0


def _extract_attribute_keywords(attrs: dict[str, str]) -> list[str]:
    """Return the words in an element's id, class and role, ignoring digits, which vary by page."""
    attr_text = " ".join(attrs.get(name, "") for name in ("id", "class", "role"))
    return re.findall("[a-z]+", re.sub("(?<=[a-z])(?=[A-Z])", " ", attr_text).lower())


def _is_hidden(attrs: dict[str, str]) -> bool:
    return "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
