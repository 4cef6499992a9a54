"""A lenient HTML parser that builds a tree of block elements with text nodes as leaves, even from malformed markup."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

# Bit flags that make up an element's cues: the semantic role implied by its tag, and whether it is hidden.
CUES = tuple(1 << n for n in range(10))
ARTICLE, CONTENT, NAVIGATION, HEADER, FOOTER, ASIDE, NOTICE, FORM, CONTROL, HIDDEN = (
    CUES
)
TAG_CUES = {
    "article": ARTICLE,
    "main": CONTENT,
    "nav": NAVIGATION,
    "menu": NAVIGATION,
    "header": HEADER,
    "footer": FOOTER,
    "aside": ASIDE,
    "dialog": NOTICE,
    "form": FORM,
    "button": CONTROL,
    "select": CONTROL,
}

TEXT = "#text"
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = (
    HEADING_TAGS
    | TAG_CUES.keys()
    | set(
        "address blockquote caption center dd details div dl dt fieldset figcaption figure hgroup legend li ol p pre "
        "section summary table tbody td tfoot th thead tr ul".split()
    )
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# The open elements that each start tag implicitly closes, in addition to an open <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLIED_END_TAGS |= {"tr": {"td", "th", "tr"}} | dict.fromkeys(
    [*HEADING_TAGS, "p"], HEADING_TAGS
)

ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
MARKUP_RE = re.compile(
    r"<(?:!--(?:-?>|.*?(?:--!?>|\Z))"
    rf"|(script|style|title|textarea|noscript|template|iframe|svg)(?![^\s/>]){ATTRIBUTES_PATTERN}(?:(?<=/)>|.*?(?:</\1\s*>|\Z))"
    rf"|(/?)([a-z][^\s/>]*+)({ATTRIBUTES_PATTERN})>?"
    r"|[!?/][^>]*+>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
ATTRIBUTE_RE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
RELEVANT_ATTRIBUTE_RE = re.compile(
    r"class|\bid\b|role|itemprop|hidden|style", re.IGNORECASE
)
HIDDEN_ATTRIBUTE_RE = re.compile(
    r"(?is)^aria-hidden=.?true|^style=.*(display\s*:\s*none|visibility\s*:\s*hidden)"
)
# The attributes that identify an element, mapped to the selector prefix for their values.
SELECTOR_PREFIXES = {"class": ".", "id": "#", "role": "@", "itemprop": "@"}


def parse_attributes(attributes: str) -> tuple[str, bool]:
    """Parse a start tag's attribute text into its selectors, such as ``.post .wide #top``, and a hidden flag."""
    selectors, hidden = [], False
    for attribute, value in (
        ATTRIBUTE_RE.findall(attributes)
        if RELEVANT_ATTRIBUTE_RE.search(attributes)
        else ()
    ):
        attribute = attribute.lower()
        if prefix := SELECTOR_PREFIXES.get(attribute):
            selectors += (prefix + name for name in value.strip("\"'").split())
        elif attribute == "hidden" or HIDDEN_ATTRIBUTE_RE.search(
            f"{attribute}={value}"
        ):
            hidden = True
    return " ".join(selectors), hidden


@dataclass
class _InlineWrapper:
    """The outermost open inline element that has selectors."""

    tag: str
    names: str
    depth: int
    n_open: int = 1


class DomForest:
    """The DOM nodes of multiple pages, stored in document order as parallel lists. Each page's root has parent -1.

    An inline element becomes a node only if it is hidden, or has selectors and contains block elements. A text node
    entirely inside any other inline element inherits that element's selectors, which are stored in ``names``.
    """

    def __init__(self):
        self.parents: list[int] = []
        self.depths: list[int] = []
        self.tags: list[str] = []
        self.cues: list[int] = []
        self.names: list[str] = []
        self.texts: list[str] = []
        self.link_chars: list[int] = []
        self._open: list[int] = []
        self._n_open: Counter[str] = Counter()
        self._wrapper: _InlineWrapper | None = None
        self._run: list[str] = []
        self._run_names: set[str] = set()
        self._linked = 0

    def add_page(self, html: str) -> None:
        """Parse one page and append its tree."""
        self._start("html", 0, "")
        position, in_link = 0, False
        for match in MARKUP_RE.finditer(html):
            if match.start() > position:
                self._extend_run(html[position : match.start()], in_link)
            position = match.end()
            _, closing, tag, attributes = match.groups()
            if tag:
                tag = tag.lower()
                if tag == "a":
                    in_link = not closing and "href" in attributes.lower()
                elif closing and tag in ("li", "p", "td", "nav"):
                    in_link = False
                if closing:
                    self._end_tag(tag)
                else:
                    self._start_tag(tag, attributes)
        self._extend_run(html[position:], False)
        self._end_run()
        while self._open:
            self._end()

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            self._run.extend(" " if tag in ("br", "hr") else "")
            return
        selectors, hidden = parse_attributes(attributes) if attributes else ("", False)
        if "-" in tag:
            selectors = f".{tag} {selectors}"
        cues = TAG_CUES.get(tag, 0) | HIDDEN * hidden
        if tag in BLOCK_TAGS:
            self._end_run()
            tags_to_close = IMPLIED_END_TAGS.get(tag, ())
            while (
                (current_tag := self.tags[self._open[-1]]) in tags_to_close
                or current_tag == "p"
                and not cues & CONTROL
            ):
                self._end()
            if wrapper := self._wrapper:
                self._wrapper = None
                for _ in range(wrapper.n_open):
                    self._start(wrapper.tag, 0, wrapper.names)
            self._start(tag, cues, selectors)
        elif hidden or self._n_open[tag]:
            self._end_run()
            self._start(tag, cues, selectors)
        elif self._wrapper:
            self._wrapper.n_open += tag == self._wrapper.tag
        elif selectors:
            self._wrapper = _InlineWrapper(tag, selectors, len(self._open))

    def _end_tag(self, tag: str) -> None:
        if tag != "html" and self._n_open[tag]:
            self._end_run()
            while self._end() != tag:
                pass
        elif tag in BLOCK_TAGS or tag == "br":
            self._run.append(" ")
        elif self._wrapper and self._wrapper.tag == tag:
            self._wrapper.n_open -= 1
            self._wrapper = self._wrapper if self._wrapper.n_open else None

    def _start(self, tag: str, cues: int, selectors: str) -> None:
        self._add(tag, cues, selectors, "", 0)
        self._open.append(len(self.tags) - 1)
        self._n_open[tag] += 1

    def _end(self) -> str:
        if self._wrapper and self._wrapper.depth == len(self._open):
            self._wrapper = None
        tag = self.tags[self._open.pop()]
        self._n_open[tag] -= 1
        return tag

    def _extend_run(self, raw_text: str, in_link: bool) -> None:
        self._run.append(text := unescape(raw_text))
        if stripped := text.strip():
            self._run_names.add(self._wrapper.names if self._wrapper else "")
            self._linked += len(stripped) * in_link

    def _end_run(self) -> None:
        if self._run:
            if text := " ".join("".join(self._run).split()):
                selectors = self._run_names.pop() if len(self._run_names) == 1 else ""
                self._add(TEXT, 0, selectors, text, min(self._linked, len(text)))
            self._run, self._run_names, self._linked = [], set(), 0

    def _add(
        self, tag: str, cues: int, selectors: str, text: str, link_chars: int
    ) -> None:
        self.parents.append(self._open[-1] if self._open else -1)
        self.depths.append(len(self._open))
        self.tags.append(tag)
        self.cues.append(cues)
        self.names.append(selectors)
        self.texts.append(text)
        self.link_chars.append(link_chars)
