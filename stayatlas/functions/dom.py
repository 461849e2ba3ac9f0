"""Parse an HTML page into a flat list of elements. Runs in Python on executors because Spark's
XPath functions reject the unclosed tags found in real pages.

The parser runs in linear time and follows HTML5 for tokenization, entities, raw text, templates,
implied tags and misnested inline tags. It does not insert a missing html, head or body element,
or move misplaced content out of a table (foster parenting).
"""

import re
from collections import defaultdict
from collections.abc import Iterable
from html import unescape
from html.entities import html5
from itertools import takewhile
from operator import attrgetter

# Element categories from the HTML standard.
_VOID = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE = set("a b big code em font i nobr s small strike strong tt u".split())
_HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
_BLOCKS = _HEADINGS | set(
    """address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption
    figure footer form header hgroup hr li main menu nav ol p pre section summary
    table ul""".split()
)
_SCOPES = set("applet caption html marquee object table td template th".split())
_ROW_GROUPS = {"tbody", "tfoot", "thead"}
_TABLE_PARTS = _ROW_GROUPS | set("caption col colgroup table td th tr".split())
_SPECIAL = _BLOCKS | _SCOPES | _TABLE_PARTS | {"body", "button", "head", "select"}

# Start tag -> (open elements it implicitly closes, scope boundaries that prevent this).
_IMPLIED_ENDS = {
    "li": ({"li"}, _SPECIAL - {"address", "div", "p"}),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, _SPECIAL - {"address", "div", "p"})),
    "option": ({"option"}, _SPECIAL),
    "body": ({"head"}, set()),
}

# Table tag -> (valid parents, parent to insert if none is open).
_REQUIRED_PARENTS = {
    **dict.fromkeys(("td", "th"), ({"tr"}, "tr")),
    "tr": (_ROW_GROUPS, "tbody"),
    "col": ({"colgroup"}, "colgroup"),
}
# The HTML standard's limit on how many blocks one misnested end tag can reparent.
_MAX_REPARENT_STEPS = 8

# Inside a comment in a script, a nested script's end tag does not close the outer script.
_SCRIPT = r"script[\s/>]"
_IN_COMMENT = rf"(?!-->|</{_SCRIPT})."
_SCRIPT_COMMENT = (
    rf"<!(?=--)(?:<{_SCRIPT}(?:{_IN_COMMENT})*+(?:</{_SCRIPT})?|{_IN_COMMENT})*+"
)
_TOKEN = re.compile(
    rf"""([^<]*+(?:<(?![A-Za-z!?]|/.)[^<]*+)*+)                                   # text, and then
    (?:<(/)?((?<!/)(?i:(?=[instx])((script)|style|title|textarea                  # a raw-text tag
                                   |iframe|noembed|noframes|xmp))(?=[\s/>])
            |[A-Za-z][^\s/>]*+)                                                   # or another,
        ([^>=]*+(?:=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+)[^>=]*+)*+)(>?)           # its attributes,
        (?(5)(?i:[^<]++|{_SCRIPT_COMMENT}|<(?!/{_SCRIPT}))*+                      # its script
            |(?(4)([^<]*+(?:<(?!/(?i:\4)[\s/>])[^<]*+)*+)))                       # or raw text;
      |(<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*+>?)                               # or a comment
      |\Z)""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/][^\s/=]*)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_ENTITY = re.compile(r"&(#[0-9]+;?|#[xX][0-9a-fA-F]+;?|[A-Za-z0-9]+[;=]?)")
_OVERLONG_NUMBER = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


def _decode(text: str) -> str:
    return unescape(_OVERLONG_NUMBER.sub(r"&#\1", text)) if "&" in text else text


def _decode_in_attribute(entity: re.Match) -> str:
    """Decode an entity in an attribute, leaving query string parts like '&copy=1' unchanged."""
    return (
        _decode(entity[0]) if entity[1][0] == "#" or entity[1] in html5 else entity[0]
    )


class Element:
    """An HTML element whose descendants are ``page[index + 1 : stop]`` in the flattened page."""

    __slots__ = "tag source parent children opened index stop pieces start end".split()

    def __init__(self, tag: str, source: str, parent: "Element | None", depth: float):
        self.tag = tag
        self.source = source
        self.parent = parent
        self.opened = depth
        # Child elements, text nodes, and None for each comment.
        self.children = []

    def attributes(self) -> dict[str, str]:
        attrs = {}
        for name, double_quoted, single_quoted, unquoted in _ATTRIBUTE.findall(
            self.source
        ):
            value = double_quoted or single_quoted or unquoted
            if "&" in value:
                value = _ENTITY.sub(_decode_in_attribute, value)
            attrs.setdefault(name.lower(), value)
        return attrs

    def text(self) -> str:
        """Return all descendant text, excluding scripts and styles."""
        return "".join(map(_decode, self.pieces[self.start : self.end]))

    def lead_text(self) -> str | None:
        """Return the text before the first child element or comment, or None if there is none."""
        text_nodes = takewhile(lambda child: isinstance(child, str), self.children)
        return "".join(map(_decode, text_nodes)) or None


class _TreeBuilder:
    """Tracks open elements as ``top`` and its ancestors. ``opened`` is depth, or 0 once closed."""

    def __init__(self):
        self.root = self.top = Element("", "", None, 1)
        self.by_tag = defaultdict(list)
        self.interrupted = {}

    def open(self, tag: str, source: str = "") -> None:
        element = Element(tag, source, self.top, self.top.opened + 1)
        self.top.children.append(element)
        self.by_tag[tag].append(element)
        self.top = element

    def finish(self) -> None:
        self.forget(self.top)
        self.top = self.top.parent

    def forget(self, element: Element) -> None:
        element.opened, tag_stack = 0, self.by_tag[element.tag]
        while tag_stack and not tag_stack[-1].opened:
            tag_stack.pop()

    def innermost(self, tags: Iterable[str]) -> Element:
        """Return the innermost open element matching ``tags``, or the root if there is none."""
        candidates = (
            tag_stack[-1] for tag_stack in map(self.by_tag.get, tags) if tag_stack
        )
        return max(candidates, key=attrgetter("opened"), default=self.root)

    def unwind(self, ancestor: Element) -> None:
        """Close all open descendants of ``ancestor``."""
        while self.top is not ancestor:
            if self.top.tag in _INLINE and ancestor.tag not in _TABLE_PARTS | {
                "template"
            }:
                self.interrupted = {self.top.tag: self.top.source} | self.interrupted
            self.finish()

    def close(self, tags: Iterable[str], boundaries: Iterable[str]) -> None:
        """Close the innermost open element in ``tags`` unless a scope boundary is nested deeper."""
        target = self.innermost(tags)
        if target is self.root:
            return
        if target is not self.top and self.innermost(boundaries).opened > target.opened:
            return
        # Hoisting only opens and closes inline elements, so the innermost block does not change.
        block = self.innermost(_SPECIAL) if target.tag in _INLINE else None
        for _ in range(_MAX_REPARENT_STEPS):
            if block is None or block.opened < target.opened:
                self.unwind(target)
                self.finish()
                return
            target = self.hoist(target)

    def hoist(self, inline: Element) -> Element:
        """Move the first open block out of ``inline``; wrap its children in an ``inline`` clone."""
        block = inline
        while block.tag not in _SPECIAL:
            self.forget(block)
            block = block.children[-1]
        inline.parent.children.append(block.parent.children.pop())
        clone = Element(inline.tag, inline.source, block, block.opened + 0.5)
        block.parent, block.children, clone.children = (
            inline.parent,
            [clone],
            block.children,
        )
        if self.top is block:
            self.top = clone
        else:
            clone.children[-1].parent = clone
        self.by_tag[clone.tag].append(clone)
        return clone

    def resume_inline(self) -> None:
        """Reopen inline elements that were implicitly closed by another tag."""
        for tag, source in self.interrupted.items():
            self.open(tag, source)
        self.interrupted = {}

    def start_tag(self, tag: str, source: str) -> None:
        if tag in _TABLE_PARTS and tag != "table":
            if not self.make_room_in_table(tag):
                return
        elif tag in _IMPLIED_ENDS:
            self.close(*_IMPLIED_ENDS[tag])
        if tag in _BLOCKS and self.by_tag["p"]:
            self.close({"p"}, _SCOPES)
        if tag == "a" or (tag in _HEADINGS and self.top.tag in _HEADINGS):
            self.end_tag(tag)
        if self.interrupted and tag not in _SPECIAL:
            self.resume_inline()
        self.open(tag, source)
        if tag in _VOID or (self.by_tag["svg"] and source.endswith("/")):
            self.finish()

    def make_room_in_table(self, tag: str) -> bool:
        """Make ``top`` a valid parent for a table tag. Return False when outside a table."""
        parent_tags, implied_tag = _REQUIRED_PARENTS.get(tag, ({"table"}, None))
        ancestor = self.innermost([*parent_tags, "table", "template"])
        if ancestor.tag in parent_tags:
            self.unwind(ancestor)
        elif ancestor.tag == "table":
            self.start_tag(implied_tag, "")
        return ancestor.tag in _TABLE_PARTS

    def end_tag(self, tag: str) -> None:
        if tag in ("body", "html") or self.interrupted.pop(tag, None) is not None:
            return
        if self.top.tag == tag:
            self.finish()
        elif tag in _HEADINGS:
            self.close(_HEADINGS, _SCOPES)
        elif self.by_tag[tag]:
            self.close({tag}, _get_scope_boundaries(tag))
        elif tag in ("p", "br"):
            self.open(tag)
            self.finish()


def _get_scope_boundaries(tag: str) -> set[str]:
    """Return the tags that stop the search for an end tag's matching open element."""
    if tag == "template":
        return set()
    if tag in _TABLE_PARTS:
        return {"table", "template"}
    if tag == "li":
        return _SCOPES | {"ol", "ul"}
    return _SCOPES if tag in _SPECIAL or tag in _INLINE else _SPECIAL


def _flatten_tree(root: Element) -> list[Element]:
    """Index elements and text nodes in document order, replacing ``parent`` with its index."""
    page, text_nodes, root.index = [], [], -1
    stack = [(root, iter(root.children))]
    while stack:
        element, children = stack[-1]
        for child in children:
            if isinstance(child, str):
                text_nodes.append(child)
            elif child:
                child.index, child.parent = len(page), element.index
                child.pieces, child.start = text_nodes, len(text_nodes)
                if child.tag == "template":
                    child.children = []
                page.append(child)
                stack.append((child, iter(child.children)))
                break
        else:
            element.stop, element.end = len(page), len(text_nodes)
            stack.pop()
    return page


def parse_elements(html: str) -> list[Element]:
    """Parse HTML into elements in document order. Accepts any string, even malformed HTML."""
    tree = _TreeBuilder()
    tokens = _TOKEN.findall(html.replace("\r\n", "\n").replace("\r", "\n"))
    for (
        text,
        end_slash,
        tag,
        raw_tag,
        _,
        source,
        end_bracket,
        content,
        comment,
    ) in tokens:
        if text:
            if tree.interrupted:
                tree.resume_inline()
            tree.top.children.append(text)
        if comment:
            tree.top.children.append(None)
        elif end_bracket and end_slash:
            tree.end_tag(tag.lower())
        elif end_bracket:
            tree.start_tag(tag.lower(), source)
            if content and raw_tag.lower() != "style":
                has_entities = raw_tag.lower() in ("title", "textarea")
                tree.top.children.append(
                    content if has_entities else content.replace("&", "&amp;")
                )
    return _flatten_tree(tree.root)
