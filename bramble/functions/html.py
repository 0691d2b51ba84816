"""A lenient HTML tree for extracting article blocks, pagination links and post bodies.

Built on the standard library's ``html.parser`` with the browser rules that
matter for these pages: void elements never hold children, a block start tag
closes an open paragraph, a link start tag closes an open link, an end tag
closes every element opened after its match (and is ignored without one),
and script and style content is raw text.  Entities are decoded in text and
attribute values.  Each element remembers where its content starts and ends
in the source, so inner HTML is the page's own text.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
CLOSES_P = {"address", "article", "aside", "blockquote", "div", "dl", "fieldset", "figure", "footer", "form", "h1",
            "h2", "h3", "h4", "h5", "h6", "header", "hr", "main", "nav", "ol", "p", "pre", "section", "table", "ul"}
RAW_TEXT = {"script", "style"}


class Element:
    __slots__ = ("tag", "attrs", "children", "parent", "inner_start", "inner_end")

    def __init__(self, tag: str, attrs: dict, parent: Element | None, inner_start: int):
        self.tag, self.attrs, self.parent = tag, attrs, parent
        self.children: list = []
        self.inner_start, self.inner_end = inner_start, None

    @property
    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()

    def iter(self):
        """This element and its descendants in document order."""
        stack = [self]
        while stack:
            node = stack.pop()
            yield node
            stack.extend(reversed([c for c in node.children if isinstance(c, Element)]))

    def find_all(self, tag: str, cls: str | None = None) -> list[Element]:
        return [e for e in self.iter() if e is not self and e.tag == tag and (cls is None or cls in e.classes)]

    def find(self, tag: str, cls: str | None = None) -> Element | None:
        for e in self.iter():
            if e is not self and (tag is None or e.tag == tag) and (cls is None or cls in e.classes):
                return e
        return None

    def text(self) -> str:
        """Concatenated text of the element, script and style excluded."""
        out = []
        stack = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                out.append(node)
            elif node.tag not in RAW_TEXT:
                stack.extend(reversed(node.children))
        return "".join(out)


class _TreeBuilder(HTMLParser):
    def __init__(self, source: str):
        super().__init__(convert_charrefs=True)
        self.source = source
        self._line_starts = [0] + [m.end() for m in re.finditer("\n", source)]
        self.root = Element("#document", {}, None, 0)
        self.stack = [self.root]

    def _offset(self) -> int:
        line, col = self.getpos()
        return self._line_starts[line - 1] + col

    def _close_to(self, index: int, at: int) -> None:
        while len(self.stack) > index:
            self.stack.pop().inner_end = at

    def _open_index(self, tag: str) -> int | None:
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                return i
        return None

    def handle_starttag(self, tag, attrs):
        start = self._offset()
        if tag in CLOSES_P or tag == "a":
            i = self._open_index("p" if tag in CLOSES_P else "a")
            if i is not None:
                self._close_to(i, start)
        raw = self.get_starttag_text() or ""
        node = Element(tag, {k: (v if v is not None else "") for k, v in attrs}, self.stack[-1], start + len(raw))
        self.stack[-1].children.append(node)
        if tag not in VOID:
            self.stack.append(node)
        else:
            node.inner_end = node.inner_start

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID and self.stack[-1].tag == tag:
            self.stack.pop().inner_end = self._offset() + len(self.get_starttag_text() or "")

    def handle_endtag(self, tag):
        i = self._open_index(tag)
        if i is not None:
            self._close_to(i, self._offset())

    def handle_data(self, data):
        self.stack[-1].children.append(data)

    def close(self):
        super().close()
        self._close_to(1, len(self.source))


def parse(source: str) -> Element:
    builder = _TreeBuilder(source)
    builder.feed(source)
    builder.close()
    return builder.root


def inner_html(source: str, element: Element) -> str:
    return source[element.inner_start:element.inner_end]


def listing_blocks(root: Element) -> list[tuple[str | None, str | None, list[str]]]:
    """(title, link, tags) per ``article.post`` in document order."""
    out = []
    for art in root.find_all("article", "post"):
        first = art.find("a")
        title = first.text().strip() if first is not None else None
        link = first.attrs.get("href") if first is not None else None
        footer = art.find("footer", "post-meta")
        tags = [] if footer is None else [a.text() for a in footer.find_all("a") if "/tag/" in a.attrs.get("href", "")]
        out.append((title, link, tags))
    return out


def older_posts_link(root: Element) -> str | None:
    """Href of the first ``a.older-posts`` in the first ``nav.pagination``."""
    nav = root.find("nav", "pagination")
    if nav is None:
        return None
    link = nav.find("a", "older-posts")
    return None if link is None else link.attrs.get("href")


def post_body(source: str, root: Element) -> tuple[str | None, str | None]:
    """(inner HTML, visible text) of the first ``.post-content`` element."""
    body = root.find(None, "post-content")
    if body is None:
        return None, None
    text = re.sub(r"\s+", " ", body.text()).strip()
    return inner_html(source, body), text
