"""Parse a web page into text blocks attached to a tree of block-level elements."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple, TypeVar

Value = TypeVar("Value")

# Tags grouped by their role in the HTML standard. All other standard tags are inline and do not split a block.
BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split()
)
INVISIBLE_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
BREAK_TAGS = frozenset(["br", "hr"])
HEADING_TAGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])

# Inline elements that pages also use as containers.
WRAPPER_TAGS = frozenset("a b em i ins small span strong".split())

# For elements with optional end tags: start tag -> (tags it implicitly closes, tags that bound the search scope).
_IMPLICIT_CLOSE_RULES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
}

_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False, slots=True)
class Element:
    """A block-level HTML element."""

    tag: str
    parent: Element | None = field(default=None, repr=False)
    classes: str = ""
    id: str = ""
    names: list[str] = field(
        default_factory=list
    )  # classes, role, single-word aria-label and custom tag name
    hidden: bool = False
    child_tags: set[str] = field(default_factory=set)

    def step(self) -> tuple[str, ...]:
        """Return the element's tag-path segment: tag and classes, or child tags for a container without a class."""
        child_tags = (
            sorted(self.child_tags)
            if self.tag in ("div", "td") and not self.classes
            else []
        )
        return (
            self.tag,
            self.classes and re.sub("[0-9]+", "", self.classes),
            *child_tags,
        )

    def lineage(self) -> Iterable[Element]:
        """Yield this element, then its ancestors up to the root."""
        element = self
        while element:
            yield element
            element = element.parent


class Block(NamedTuple):
    """A run of whitespace-normalized text, with its link character count and containing element."""

    text: str
    linked: int
    element: Element


class Page(NamedTuple):
    """A page's elements and visible text blocks in document order, with parents before their children."""

    elements: list[Element]
    blocks: list[Block]

    def handed_down(
        self, initial: Value, func: Callable[[Value, Element], Value]
    ) -> dict[Element | None, Value]:
        """Compute a value for each element top-down as ``func(parent_value, element)``."""
        values = {None: initial}
        for element in self.elements:
            values[element] = func(values[element.parent], element)
        return values

    def totals(
        self, amounts: Iterable[tuple[Element, int]]
    ) -> dict[Element | None, int]:
        """Sum ``amounts`` over each element and its descendants."""
        sums = dict.fromkeys([None, *self.elements], 0)
        for element, amount in amounts:
            sums[element] += amount
        for element in reversed(self.elements):
            sums[element.parent] += sums[element]
        return sums


def parse_page(
    html: str, treat_as_block: Callable[[Element], bool] = lambda element: False
) -> Page:
    """Parse HTML of any nesting depth, tolerating unclosed elements and unmatched end tags.

    An inline element matching ``treat_as_block`` is treated as block-level when it contains all of its block's text.
    """
    parser = _BlockParser(treat_as_block)
    # Python's HTMLParser rejects unknown marked sections, which browsers skip as comments.
    parser.feed(re.sub(r"<!\[(?!CDATA\[)", "<! [", html))
    parser.close()
    parser.end_block()
    return parser.page


class _BlockParser(HTMLParser):
    def __init__(self, treat_as_block: Callable[[Element], bool]) -> None:
        super().__init__()
        self.page = Page([Element("html")], [])
        self._stands_out = treat_as_block
        self._open = self.page.elements[:]
        self._depths: defaultdict[str, list[int]] = defaultdict(list)
        self._parts: list[str] = []
        self._holder: Element | None = None
        self._linked = 0
        self._link_depth = 0
        self._nested: Counter[Element] = Counter()
        self._unseen: Counter[str] = Counter()
        self._unseen_depth = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = {name: value or "" for name, value in attrs}
        hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
        )
        if tag in BLOCK_TAGS or ("-" in tag and self._is_between_blocks()):
            self._start_block_element(tag, attributes, hidden)
        elif tag in BREAK_TAGS:
            self.end_block()
        elif (
            tag in INVISIBLE_TAGS
            or tag in self._unseen
            or (hidden and tag in ("a", "span"))
        ):
            self._unseen_depth = self._unseen_depth if self._unseen else len(self._open)
            self._unseen[tag] += 1
        elif tag in WRAPPER_TAGS:
            if tag == "a":
                self._link_depth = len(self._open) if "href" in attributes else 0
            self._start_wrapper(tag, attributes)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS or ("-" in tag and self._depths[tag]):
            self.end_block()
            self._close(HEADING_TAGS if tag in HEADING_TAGS else [tag])
        elif tag in self._unseen:
            self._unseen -= Counter([tag])
        elif tag in WRAPPER_TAGS:
            if tag == "a":
                self._link_depth = 0
            self._end_wrapper(tag)

    def handle_data(self, data: str) -> None:
        if self._unseen:
            return
        self._parts.append(data)
        if data.strip():
            self._holder = self._open[-1]
            self._linked += len(" ".join(data.split())) if self._link_depth else 0

    def end_block(self) -> None:
        if self._holder and not self._holder.hidden:
            self.page.blocks.append(
                Block(
                    " ".join("".join(self._parts).split()), self._linked, self._holder
                )
            )
        self._parts, self._holder, self._linked = [], None, 0

    def _is_between_blocks(self) -> bool:
        """Return whether the parser is outside running text, where custom tags like ``site-footer`` are block-level."""
        in_text_element = self._open[-1].tag in {
            "p",
            "pre",
            *HEADING_TAGS,
            *_IMPLICIT_CLOSE_RULES,
        }
        return not (in_text_element or self._unseen or self._link_depth or self._holder)

    def _start_block_element(
        self, tag: str, attributes: dict[str, str], hidden: bool
    ) -> None:
        self.end_block()
        self._close(["p"])
        if tag in _IMPLICIT_CLOSE_RULES:
            self._close(*_IMPLICIT_CLOSE_RULES[tag])
        self._open[-1].child_tags.add(tag)
        self._push(self._element(tag, attributes, hidden))

    def _start_wrapper(self, tag: str, attributes: dict[str, str]) -> None:
        """Open a wrapper. Blocks belong to the element open at their last word, so trailing text reassigns them."""
        can_wrap_block = (
            attributes
            and not (self._unseen or self._depths["pre"])
            and self._holder is not self._open[-1]
        )
        if can_wrap_block and self._stands_out(
            wrapper := self._element(tag, attributes, hidden=False)
        ):
            self.end_block()
            self._push(wrapper)
        elif self._open[-1].tag == tag:
            self._nested[self._open[-1]] += 1

    def _end_wrapper(self, tag: str) -> None:
        if self._open[-1].tag == tag:
            self._nested[self._open[-1]] -= 1
            if self._nested[self._open[-1]] < 0:
                self._close([tag])

    def _element(self, tag: str, attributes: dict[str, str], hidden: bool) -> Element:
        parent = self._open[-1]
        classes = attributes.get("class", "")
        names = f"{classes} {attributes.get('role', '')}".split()
        names += [
            name for name in [attributes.get("aria-label", "")] if name.isalpha()
        ] + [tag] * ("-" in tag)
        return Element(
            tag,
            parent,
            classes,
            attributes.get("id", ""),
            names,
            hidden or parent.hidden,
        )

    def _push(self, element: Element) -> None:
        self._depths[element.tag].append(len(self._open))
        self._open.append(element)
        self.page.elements.append(element)

    def _innermost(self, tags: Iterable[str]) -> int:
        return max(
            [self._depths[tag][-1] for tag in tags if self._depths[tag]], default=0
        )

    def _close(self, tags: Iterable[str], scope_tags: Iterable[str] = ()) -> None:
        depth = self._innermost(tags)
        if depth <= self._innermost(scope_tags):
            return
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()
        if depth < self._link_depth:
            self._link_depth = 0
        if depth < self._unseen_depth:
            self._unseen.clear()
