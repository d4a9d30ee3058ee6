"""Parse an HTML page into an element tree.

Follows the HTML5 parsing rules for the edge cases found in listings: omitted and unmatched end tags,
misnested inline tags, markup inside scripts and comments, misplaced content in tables, self-closing
tags in SVG and MathML, and truncated bodies. SVG names are lower-cased like all others.
"""

import re
from collections.abc import Iterator
from html import unescape
from html.entities import html5 as ENTITIES


def _tag_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Element categories from the HTML standard.
_VOID_TAGS = _tag_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_RAW_TEXT_TAGS = _tag_set("iframe noembed noframes noscript script style xmp")
_HEAD_TAGS = _tag_set("base link meta noscript script style title")
_HEADING_TAGS = _tag_set("h1 h2 h3 h4 h5 h6")
_FORMATTING_TAGS = _tag_set("a b big code em font i nobr s small strike strong tt u")
_CELLS = _tag_set("caption td th")
_SECTIONS = _tag_set("colgroup tbody tfoot thead")
_TABLE_PART_TAGS = _CELLS | _SECTIONS | {"tr"}
_BLOCK_TAGS = _HEADING_TAGS | _tag_set(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption "
    "figure footer form header hgroup hr li main menu nav ol p pre section summary table ul"
)
_SCOPE_TAGS = _CELLS | _tag_set("marquee object table template")
_SPECIAL_TAGS = _BLOCK_TAGS | _TABLE_PART_TAGS | _SCOPE_TAGS | _tag_set("button select")
_DOCUMENT_TAGS = _tag_set("html head body")
_STRUCTURAL_TAGS = _DOCUMENT_TAGS | _BLOCK_TAGS | _TABLE_PART_TAGS | {"option"}
_TABLE_CONTEXT_TAGS = _tag_set("table tbody tfoot thead tr")
_ALLOWED_TABLE_CHILD_TAGS = _TABLE_PART_TAGS | _tag_set(
    "col form script style table template"
)
_FOREIGN = _tag_set("math svg")
_HTML_AGAIN = _SPECIAL_TAGS | _tag_set("desc foreignobject mi mo mn ms mtext")

# Start tag -> (open tags it implicitly closes, scope boundary tags that stop the search).
_LIST_ITEM_SCOPE_TAGS = _SPECIAL_TAGS - _tag_set("address div p")
_IMPLIED_END_TAGS = {
    "li": ({"li"}, _LIST_ITEM_SCOPE_TAGS),
    "option": ({"option"}, _SPECIAL_TAGS),
    "tr": ({"tr"}, {"table"}),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, _LIST_ITEM_SCOPE_TAGS)),
    **dict.fromkeys(_CELLS, (_CELLS, {"table"})),
    **dict.fromkeys(_SECTIONS, (_SECTIONS, {"table"})),
}

_ATTRIBUTE_VALUE_PATTERN = r"""=\s*+(?:"[^"]*+"?+|'[^']*+'?+|[^\s>]*+)"""
_TAG_BODY_PATTERN = rf"(?:[^>=]++|{_ATTRIBUTE_VALUE_PATTERN})*+"
_TOKEN = re.compile(
    rf"""(?P<text>[^<]++|<(?![a-z/!?]))
    | </(?P<end>[a-z][^\s/>]*+){_TAG_BODY_PATTERN}>
    | <(?P<start>(?P<opaque>title|textarea|{"|".join(_RAW_TEXT_TAGS)})(?=[\s/>])|[a-z][^\s/>]*+)
      (?P<attributes>{_TAG_BODY_PATTERN})>
      (?(opaque)(?P<content>.*?)(?:</(?P=opaque)(?=[\s/>])[^>]*+>?|\Z))
    | (?P<comment><!--(?:(?=-?>)|.*?(?=--!?>|-?-?\Z)))-*!?>?
    | <(?:/?[a-z].*|[^>]*+>?)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/][^\s/=]*)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
# A trailing slash in an unquoted attribute value is part of the value.
_SELF_CLOSING = re.compile(
    rf"(?:[^=/]++|/(?!\Z)|{_ATTRIBUTE_VALUE_PATTERN})*+/", re.ASCII
)
_ENTITY = re.compile(r"&(?:#[0-9]+;?|#[xX][0-9a-fA-F]+;?|([a-zA-Z0-9]+[;=]?))")
# int() rejects strings with thousands of digits. Eight digits already exceed the maximum code point.
_OVERLONG_CHAR_REF = re.compile(r"&#(?=[0-9]{100})0*([0-9]{1,8})[0-9]*")
_TEXT_ESCAPES = str.maketrans(
    {"&": "&amp;", "\xa0": "&nbsp;", "<": "&lt;", ">": "&gt;"}
)
_VALUE_ESCAPES = str.maketrans({"&": "&amp;", "\xa0": "&nbsp;", '"': "&quot;"})


class RawMarkup(str):
    """Markup, such as a comment or end tag, serialized verbatim and excluded from extracted text."""


class Element:
    __slots__ = ("tag", "attributes", "parent", "children")

    def __init__(self, tag: str, attributes: dict[str, str], parent: "Element | None"):
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.children: list[Element | str] = []
        if parent:
            parent.children.append(self)

    def elements(self) -> list["Element"]:
        """Return all descendant elements in document order."""
        return self._descendants(Element)

    def text(self) -> str:
        """Return all descendant text nodes joined by spaces."""
        return " ".join(self._descendants(str))

    def ancestors(self) -> Iterator["Element"]:
        element = self
        while element := element.parent:
            yield element

    def inner_html(self) -> str:
        parts, stack = [], self.children[::-1]
        while stack:
            node = stack.pop()
            if type(node) is not Element:
                parts.append(
                    node.translate(_TEXT_ESCAPES) if type(node) is str else node
                )
                continue
            attributes = (
                f' {k}="{v.translate(_VALUE_ESCAPES)}"'
                for k, v in node.attributes.items()
            )
            parts.append(f"<{node.tag}{''.join(attributes)}>")
            if node.tag not in _VOID_TAGS:
                children = (
                    [RawMarkup(node.text())]
                    if node.tag in _RAW_TEXT_TAGS
                    else node.children[::-1]
                )
                stack += [RawMarkup(f"</{node.tag}>"), *children]
        return "".join(parts)

    def _descendants(self, kind: type) -> list:
        matches, stack = [], self.children[::-1]
        while stack:
            node = stack.pop()
            if type(node) is kind:
                matches.append(node)
            if type(node) is Element and node.children:
                stack += node.children[::-1]
        return matches


def parse(html: str) -> Element:
    """Parse a page and return its root ``html`` element. Accepts any string."""
    builder = _TreeBuilder()
    # List items repeat the same few attribute strings, so parse each one only once.
    attribute_cache: dict[str, dict[str, str]] = {"": {}}
    html = _OVERLONG_CHAR_REF.sub(
        r"&#\1", html.replace("\r\n", "\n").replace("\r", "\n")
    )
    tokens = _TOKEN.finditer(html)
    while token := next(tokens, None):
        text, end_tag, start_tag, text_only_tag, attributes, content, comment = (
            token.groups()
        )
        if text:
            builder.add_text(unescape(text) if "&" in text else text)
        elif end_tag:
            builder.end(end_tag.lower())
        elif start_tag:
            tag = start_tag.lower()
            if attributes not in attribute_cache:
                attribute_cache[attributes] = _parse_attributes(attributes)
            builder.start(tag, attribute_cache[attributes])
            if attributes.endswith("/") and builder.is_foreign(tag):
                if _SELF_CLOSING.fullmatch(attributes):
                    builder.close(builder.open)
                if text_only_tag:
                    tokens = _TOKEN.finditer(html, token.start("content"))
            elif text_only_tag:
                builder.open.children.append(
                    content if tag in _RAW_TEXT_TAGS else unescape(content)
                )
                builder.close(builder.open)
        elif comment and builder.body.children:
            builder.open.children.append(RawMarkup(f"{comment}-->"))
    for table in builder.tables:
        _foster_parent_misnested_nodes(table)
    return builder.root


def _foster_parent_misnested_nodes(table: Element) -> None:
    """Move table content that is outside any cell to just before the table (foster parenting)."""

    def detach_misnested_nodes(parent: Element) -> Iterator[Element | str]:
        children, parent.children = parent.children, []
        for node in children:
            if type(node) is Element:
                is_hidden = (
                    node.tag == "input" and node.attributes.get("type") == "hidden"
                )
                is_misnested = (
                    node.tag not in _ALLOWED_TABLE_CHILD_TAGS and not is_hidden
                )
            else:
                is_misnested = type(node) is str and node.strip(" \t\n\f")
            if is_misnested:
                yield node
                continue
            parent.children.append(node)
            if type(node) is Element and node.tag in _TABLE_CONTEXT_TAGS - {"table"}:
                yield from detach_misnested_nodes(node)

    siblings = table.parent.children
    for node in detach_misnested_nodes(table):
        table_index = siblings.index(table)
        if type(node) is Element:
            node.parent = table.parent
        if table_index and type(node) is type(siblings[table_index - 1]) is str:
            siblings[table_index - 1] += node
        else:
            siblings.insert(table_index, node)


def _parse_attributes(source: str) -> dict[str, str]:
    attributes: dict[str, str] = {}
    for name, double_quoted, single_quoted, unquoted in _ATTRIBUTE.findall(source):
        value = double_quoted or single_quoted or unquoted
        attributes.setdefault(
            name.lower(),
            _ENTITY.sub(_decode_attribute_entity, value) if "&" in value else value,
        )
    return attributes


def _decode_attribute_entity(entity: re.Match) -> str:
    """Decode an entity in an attribute. Names must match in full, so ``?a=1&copy=2`` is preserved."""
    return ENTITIES.get(entity[1], entity[0]) if entity[1] else unescape(entity[0])


class _TreeBuilder:
    """Incremental element tree builder. New nodes are appended to the ``open`` element."""

    def __init__(self) -> None:
        self.root = Element("html", {}, None)
        self.head, self.body = Element("head", {}, self.root), Element(
            "body", {}, self.root
        )
        self.open = self.body
        # Formatting elements implicitly closed by the end of a block, reopened for the next text.
        self.interrupted: list[Element] = []
        self.tables: list[Element] = []

    def is_foreign(self, tag: str) -> bool:
        """Return whether the element just opened for ``tag`` is an SVG or MathML element."""
        in_body = tag == self.open.tag and self.open.parent is not self.head
        return in_body and self._find(_FOREIGN, _HTML_AGAIN) is not None

    def add_text(self, text: str) -> None:
        if self.interrupted:
            self._resume()
        siblings = self.open.children
        if siblings and type(siblings[-1]) is str:
            siblings[-1] += text
        elif self.body.children or text.strip(" \t\n\f"):
            siblings.append(text)

    def start(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in _STRUCTURAL_TAGS:
            if tag in _DOCUMENT_TAGS or (
                tag in _TABLE_PART_TAGS and not self._find({"table"})
            ):
                return
            self._make_room_for(tag)
        elif tag not in _HEAD_TAGS:
            if tag == "a" and (self.interrupted or self._find({"a"}, _SCOPE_TAGS)):
                self.end("a")
            if self.interrupted:
                self._resume()
        in_head = tag in _HEAD_TAGS and not self.body.children
        element = Element(tag, attributes, self.head if in_head else self.open)
        if tag not in _VOID_TAGS:
            self.open = element
        if tag == "table":
            self.tables.append(element)

    def _make_room_for(self, tag: str) -> None:
        """Close elements that cannot contain ``tag`` and open any implied parent elements."""
        if tag in _IMPLIED_END_TAGS:
            self.close(self._find(*_IMPLIED_END_TAGS[tag]))
        if tag in _TABLE_PART_TAGS:
            self.open = self._find(_TABLE_CONTEXT_TAGS)
        if tag in _BLOCK_TAGS and (paragraph := self._find({"p"}, _SPECIAL_TAGS)):
            self.close(paragraph)
        if tag in _HEADING_TAGS and self.open.tag in _HEADING_TAGS:
            self.close(self.open)
        elif tag in ("tr", "td", "th"):
            if self.open.tag == "table":
                self.open = Element("tbody", {}, self.open)
            if tag != "tr" and self.open.tag in _SECTIONS:
                self.open = Element("tr", {}, self.open)

    def end(self, tag: str) -> None:
        if self.interrupted and (
            matches := [e for e in self.interrupted if e.tag == tag]
        ):
            self.interrupted.remove(matches[-1])
        elif tag == self.open.tag != "body":
            self.close(self.open)
        elif tag == "br":
            self.start("br", {})
        elif tag == "p" and not self._find({"p"}, _SCOPE_TAGS):
            Element("p", {}, self.open)
        elif tag in _FORMATTING_TAGS:
            self._end_formatting(self._find({tag}, _SCOPE_TAGS))
        elif tag == "table" or tag in _TABLE_PART_TAGS:
            self.close(self._find({tag}, {"table"}))
        else:
            target_tags = _HEADING_TAGS if tag in _HEADING_TAGS else {tag}
            self.close(
                self._find(
                    target_tags, _SCOPE_TAGS if tag in _SPECIAL_TAGS else _SPECIAL_TAGS
                )
            )

    def close(self, element: Element | None) -> None:
        """Close an element and its open descendants."""
        if element is None:
            return
        while self.open is not element:
            if self.open.tag in _FORMATTING_TAGS:
                self.interrupted.insert(0, self.open)
            self.open = self.open.parent
        if self.interrupted and (
            element.tag in _SCOPE_TAGS or element.tag in _TABLE_PART_TAGS
        ):
            self.interrupted = []
        self.open = self.body if element.parent is self.head else element.parent

    def _end_formatting(self, inline: Element | None) -> None:
        """Close an inline element, moving open blocks out and wrapping their children in a clone."""
        if inline is None:
            return
        path = [self.open, *self.open.ancestors()]
        for block in reversed(
            [e for e in path[: path.index(inline)] if e.tag in _SPECIAL_TAGS]
        ):
            block.parent.children.remove(block)
            block.parent = inline.parent
            block.parent.children.append(block)
            children, block.children = block.children, []
            inline = Element(inline.tag, inline.attributes, block)
            inline.children = children
            for child in children:
                if type(child) is Element:
                    child.parent = inline
            if self.open is block:
                self.open = inline
        self.close(inline)

    def _find(self, tags, boundary_tags=()) -> Element | None:
        """Return the innermost open element matching ``tags``, stopping at ``boundary_tags``."""
        element = self.open
        while element is not self.body:
            if element.tag in tags:
                return element
            if element.tag in boundary_tags:
                break
            element = element.parent
        return None

    def _resume(self) -> None:
        seen = []
        for element in self.interrupted:
            seen.append((element.tag, element.attributes))
            # HTML5 reopens at most three identical formatting elements.
            if seen.count(seen[-1]) <= 3:
                self.open = Element(element.tag, element.attributes, self.open)
        self.interrupted = []
