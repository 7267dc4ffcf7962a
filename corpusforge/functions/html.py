"""The tree that a browser builds from a stored page.

The standard library's tokenizer feeds a tree builder that follows the HTML
standard for the body of a page: implied end tags, formatting elements that end
in the middle of a block (``<b><p>one</b> two</p>``), text that stands between
table rows, and script and style content kept as raw text. Text nodes keep
their exact content, including white space.

Selectors support type, ``*``, ``.class``, ``#id`` and ``:nth-child(n)``
compounds joined by the descendant, child (``>``), adjacent (``+``) and
general sibling (``~``) combinators.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

VOID = frozenset("area base basefont bgsound br col embed frame hr img input keygen link meta param source track wbr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that start a block: they end an open paragraph, and their own end
#: tags also end what is still open inside them.
BLOCKS = frozenset(
    "address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form header "
    "hgroup listing main menu nav ol pre search section summary ul".split()
)
FORMATTING = frozenset("a b big code em font i nobr s small strike strong tt u".split())
SECTIONS = frozenset(("tbody", "thead", "tfoot"))
CELLS = frozenset(("td", "th"))
#: Elements inside which formatting starts anew.
APART = CELLS | {"caption", "applet", "marquee", "object"}
#: An end tag does not look for its element beyond these.
SCOPE = APART | {"html", "table", "template"}
TABLE_SCOPE = frozenset(("html", "table", "template"))
#: Text and other elements that stand directly in these move before the table.
TABLE_PARTS = SECTIONS | {"table", "tr"}
IMPLIED_END = frozenset("dd dt li optgroup option p rb rp rt rtc".split())
#: Elements that the end tag of an inline element cannot close.
SPECIAL = (
    VOID | HEADINGS | BLOCKS | APART | TABLE_PARTS
    | frozenset("body button colgroup dd dt frameset head html iframe li noembed noframes noscript p plaintext script select "
                "style template textarea title xmp".split())
)
_SPACES = " \t\n\f\r"


class Text:
    __slots__ = ("data", "order", "parent")

    def __init__(self, data: str):
        self.data = data


class Comment:
    """Keeps the texts before and after it apart."""

    __slots__ = ("parent",)


class Element:
    __slots__ = ("attrs", "children", "classes", "elements", "open", "order", "parent", "tag")

    def __init__(self, tag: str, attrs: dict):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.parent: Element | None = None
        self.open = False  # whether its end tag is still to come
        self.classes = frozenset((attrs.get("class") or "").split())

    def get(self, name: str):
        return self.attrs.get(name)

    def add(self, node, at: int | None = None) -> None:
        """Put a node among the children: at the end, or at a position."""
        node.parent = self
        self.children.insert(len(self.children) if at is None else at, node)

    def texts(self) -> list[Text]:
        """Every text node in this subtree (own and descendants'), in order."""
        out: list[Text] = []
        stack = [iter(self.children)]
        while stack:
            for node in stack[-1]:
                if isinstance(node, Text):
                    out.append(node)
                elif isinstance(node, Element):
                    stack.append(iter(node.children))
                    break
            else:
                stack.pop()
        return out

    def first_direct_text(self) -> str | None:
        return next((n.data for n in self.children if isinstance(n, Text)), None)

    def first_text(self) -> str | None:
        t = self.texts()
        return t[0].data if t else None

    def descendants(self) -> list[Element]:
        out: list[Element] = []
        stack = list(reversed(self.elements))
        while stack:
            el = stack.pop()
            out.append(el)
            stack.extend(reversed(el.elements))
        return out


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {})
        self.stack = [self.root]
        # Formatting elements that go on in the next block; None where they start anew.
        self.formatting: list[Element | None] = []
        self.after_pre = False

    # -- the stack of open elements ---------------------------------------
    def _find(self, tags: frozenset, scope: frozenset = SCOPE) -> int:
        """Place of the innermost open element of some tags, 0 if there is
        none within ``scope``."""
        for i in range(len(self.stack) - 1, 0, -1):
            tag = self.stack[i].tag
            if tag in tags:
                return i
            if tag in scope:
                return 0
        return 0

    def _close(self, i: int) -> None:
        """End the open elements from place i on."""
        for el in self.stack[i:]:
            el.open = False
            if el.tag in APART:
                while self.formatting and self.formatting.pop() is not None:
                    pass
        del self.stack[i:]

    def _close_implied(self, but: str = "") -> None:
        while self.stack[-1].tag in IMPLIED_END and self.stack[-1].tag != but:
            self._close(len(self.stack) - 1)

    def _close_paragraph(self) -> None:
        if i := self._find(frozenset("p"), SCOPE | {"button"}):
            self._close(i)

    def _close_to(self, tags: frozenset) -> None:
        """End open elements up to the innermost of some tags, which stays."""
        if i := self._find(tags, TABLE_SCOPE - tags):
            self._close(i + 1)

    # -- nodes ---------------------------------------------------------------
    def _place(self, node, parent: Element) -> None:
        """Add a node to an element, or before the table if it may not stand there."""
        if parent.tag not in TABLE_PARTS:
            parent.add(node)
            return
        table = next((el for el in reversed(self.stack) if el.tag == "table"), None)
        if table is None or table.parent is None:
            parent.add(node)
            return
        siblings = table.parent.children
        at = next(i for i in range(len(siblings) - 1, -1, -1) if siblings[i] is table)
        before = siblings[at - 1] if at else None
        if isinstance(node, Text) and isinstance(before, Text):
            before.data += node.data
        else:
            table.parent.add(node, at)

    def _push(self, tag: str, attrs: dict, in_table: bool = False) -> Element:
        el = Element(tag, attrs)
        if in_table:
            self.stack[-1].add(el)
        else:
            self._place(el, self.stack[-1])
        if tag not in VOID:
            el.open = True
            self.stack.append(el)
            if tag in APART:
                self.formatting.append(None)
        return el

    def _go_on(self) -> None:
        """Open formatting elements again that a block has cut off."""
        entries = self.formatting
        if not entries or entries[-1] is None or entries[-1].open:
            return
        i = len(entries)
        while i and entries[i - 1] is not None and not entries[i - 1].open:
            i -= 1
        for k in range(i, len(entries)):
            entries[k] = self._push(entries[k].tag, entries[k].attrs)

    def _entry(self, tag: str) -> Element | None:
        for el in reversed(self.formatting):
            if el is None or el.tag == tag:
                return el
        return None

    # -- tokenizer callbacks ------------------------------------------------
    def handle_starttag(self, tag, attrs):
        attrs = {k: ("" if v is None else v) for k, v in reversed(attrs)}
        self.after_pre = tag in ("pre", "listing", "textarea")
        if tag in ("html", "body") and any(el.tag == tag for el in self.stack):
            return
        if tag == "body" and (i := self._find(frozenset(("head",)))):
            self._close(i)
        if tag in CELLS or tag in SECTIONS or tag in ("tr", "caption", "colgroup", "col"):
            self._start_table_part(tag, attrs)
            return
        if tag in BLOCKS or tag in HEADINGS or tag in ("p", "hr", "table", "xmp", "plaintext"):
            self._close_paragraph()
            if tag in HEADINGS and self.stack[-1].tag in HEADINGS:
                self._close(len(self.stack) - 1)
        elif tag in ("li", "dd", "dt"):
            self._end_item(frozenset(("li",)) if tag == "li" else frozenset(("dd", "dt")))
            self._close_paragraph()
        elif tag in ("option", "optgroup"):
            if self.stack[-1].tag == "option":
                self._close(len(self.stack) - 1)
            self._go_on()
        elif tag in ("a", "nobr") and (old := self._entry(tag)) is not None:
            self._end_formatting(tag)  # links do not nest
            self.formatting = [el for el in self.formatting if el is not old]
            if old.open:
                old.open = False
                self.stack.remove(old)
            self._go_on()
        elif tag not in ("script", "style", "template", "head", "base", "link", "meta", "title", "param", "source", "track"):
            self._go_on()
        el = self._push(tag, attrs, in_table=tag in ("script", "style", "template"))
        if tag in FORMATTING:
            self.formatting.append(el)

    def _end_item(self, tags: frozenset) -> None:
        """End an open item of the same list before the next one starts."""
        for i in range(len(self.stack) - 1, 0, -1):
            tag = self.stack[i].tag
            if tag in tags:
                self._close(i)
                return
            if tag in SPECIAL and tag not in ("address", "div", "p"):
                return

    def _start_table_part(self, tag: str, attrs: dict) -> None:
        if not self._find(frozenset(("table",)), frozenset(("html", "template"))):
            return  # rows and cells stand in tables only
        if tag in CELLS:
            self._close_to(SECTIONS | {"table", "tr"})
            if self.stack[-1].tag == "table":
                self._push("tbody", {}, True)
            if self.stack[-1].tag in SECTIONS:
                self._push("tr", {}, True)
        elif tag == "tr":
            self._close_to(SECTIONS | {"table"})
            if self.stack[-1].tag == "table":
                self._push("tbody", {}, True)
        elif tag == "col" and self.stack[-1].tag == "colgroup":
            pass
        else:
            self._close_to(frozenset(("table",)))
        self._push(tag, attrs, True)

    def handle_startendtag(self, tag, attrs):
        # A trailing slash has no effect on HTML elements.
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        self.after_pre = False
        if tag in ("html", "body"):
            return
        if tag in FORMATTING:
            self._end_formatting(tag)
        elif tag == "p":
            if not self._find(frozenset("p"), SCOPE | {"button"}):
                self._push("p", {})
            self._close_paragraph()
        elif tag == "br":
            self.handle_starttag("br", [])
        elif tag in TABLE_PARTS or tag in APART:
            if i := self._find(frozenset((tag,)), SCOPE if tag in ("applet", "marquee", "object") else TABLE_SCOPE - {tag}):
                self._close(i)
        elif tag in BLOCKS or tag in HEADINGS or tag in ("li", "dd", "dt", "button"):
            scope = SCOPE | {"ol", "ul"} if tag == "li" else SCOPE
            if i := self._find(HEADINGS if tag in HEADINGS else frozenset((tag,)), scope):
                self._close(i)
        else:
            self._end_inline(tag)

    def _end_inline(self, tag: str) -> None:
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                self._close(i)
                return
            if self.stack[i].tag in SPECIAL:
                return

    def _end_formatting(self, tag: str) -> None:
        """End a formatting element. If a block inside it is still open, the
        block leaves it, and a copy holds what the block has so far."""
        for _ in range(8):
            old = self._entry(tag)
            if old is None:
                self._end_inline(tag)
                return
            if not old.open:
                self.formatting.remove(old)
                return
            at = self.stack.index(old)
            if any(el.tag in SCOPE for el in self.stack[at + 1 :]):
                return
            inner = next((i for i in range(at + 1, len(self.stack)) if self.stack[i].tag in SPECIAL), None)
            if inner is None:
                self._close(at)
                self.formatting.remove(old)
                return
            block = last = self.stack[inner]
            mark = self.formatting.index(old)
            between = self.stack[at + 1 : inner]
            for steps, el in enumerate(reversed(between), 1):
                el.open = False
                if el not in self.formatting or steps > 3:
                    if el in self.formatting:
                        gone = self.formatting.index(el)
                        del self.formatting[gone]
                        mark -= gone < mark
                    self.stack.remove(el)
                    continue
                copy = Element(el.tag, el.attrs)
                copy.open = True
                self.formatting[self.formatting.index(el)] = copy
                self.stack[self.stack.index(el)] = copy
                if last is block:
                    mark = self.formatting.index(copy) + 1
                if last.parent:
                    last.parent.children.remove(last)
                copy.add(last)
                last = copy
            if last.parent:
                last.parent.children.remove(last)
            self._place(last, self.stack[at - 1])
            copy = Element(old.tag, old.attrs)
            copy.open = True
            for node in block.children:
                copy.add(node)
            block.children = []
            block.add(copy)
            gone = self.formatting.index(old)
            del self.formatting[gone]
            self.formatting.insert(mark - (gone < mark), copy)
            old.open = False
            self.stack.remove(old)
            self.stack.insert(self.stack.index(block) + 1, copy)

    def handle_comment(self, data):
        self.stack[-1].add(Comment())

    handle_pi = unknown_decl = handle_comment

    def handle_data(self, data):
        if self.after_pre:
            self.after_pre = False
            data = data.removeprefix("\n")
        if not data:
            return
        parent = self.stack[-1]
        if parent.tag in TABLE_PARTS and data.strip(_SPACES):
            self._go_on()
            self._place(Text(data), self.stack[-1])
            return
        if parent.tag not in ("script", "style", "title", "textarea"):
            self._go_on()
            parent = self.stack[-1]
        if parent.children and isinstance(parent.children[-1], Text):
            parent.children[-1].data += data
        else:
            parent.add(Text(data))


def _number(root: Element) -> None:
    """Number all nodes in document order and list element children."""
    count, stack = 0, [root]
    while stack:
        node = stack.pop()
        if isinstance(node, Comment):
            continue
        node.order = count
        count += 1
        if isinstance(node, Element):
            node.elements = [n for n in node.children if isinstance(n, Element)]
            stack.extend(reversed(node.children))


def parse(html: str) -> Element:
    """Parse a page into a tree; the returned node is the document root."""
    b = _Builder()
    b.feed(html.replace("\r\n", "\n").replace("\r", "\n").replace("\x00", ""))
    b.close()
    _number(b.root)
    return b.root


# ---------------------------------------------------------------------------
# Selectors

_TOKEN = re.compile(
    r"\s*([>+~])\s*|(\s+)|([A-Za-z*][\w-]*)|\.([\w-]+)|#([\w-]+)|:nth-child\((\d+)\)|:first-child"
)


def compile_selector(sel: str) -> list:
    """Compile a selector into [(combinator, compound), ...], left to right."""
    parts: list = []
    comb = None
    cur: dict = {}
    pos = 0
    sel = sel.strip()
    while pos < len(sel):
        m = _TOKEN.match(sel, pos)
        if not m or m.end() == pos:
            raise ValueError(f"unsupported selector: {sel!r}")
        pos = m.end()
        if m.group(1) or m.group(2):
            parts.append((comb, cur))
            comb = m.group(1) or " "
            cur = {}
        elif m.group(3):
            if m.group(3) != "*":
                cur["tag"] = m.group(3).lower()
        elif m.group(4):
            cur.setdefault("classes", []).append(m.group(4))
        elif m.group(5):
            cur["id"] = m.group(5)
        elif m.group(6):
            cur["nth"] = int(m.group(6))
        else:
            cur["nth"] = 1
    parts.append((comb, cur))
    return parts


def _compound_ok(el: Element, c: dict) -> bool:
    if el.parent is None:
        return False
    if "tag" in c and el.tag != c["tag"]:
        return False
    if "id" in c and el.attrs.get("id") != c["id"]:
        return False
    for k in c.get("classes", ()):
        if k not in el.classes:
            return False
    if "nth" in c:
        sibs = el.parent.elements
        if len(sibs) < c["nth"] or sibs[c["nth"] - 1] is not el:
            return False
    return True


def _prev_siblings(el: Element) -> list[Element]:
    sibs = el.parent.elements
    i = next(k for k, s in enumerate(sibs) if s is el)
    return sibs[:i]


def _matches(el: Element, parts: list, i: int) -> bool:
    comb, comp = parts[i]
    if not _compound_ok(el, comp):
        return False
    if i == 0:
        return True
    if comb == " ":
        p = el.parent
        while p is not None and p.parent is not None:
            if _matches(p, parts, i - 1):
                return True
            p = p.parent
        return False
    if comb == ">":
        p = el.parent
        return p is not None and p.parent is not None and _matches(p, parts, i - 1)
    prev = _prev_siblings(el)
    if comb == "+":
        return bool(prev) and _matches(prev[-1], parts, i - 1)
    return any(_matches(s, parts, i - 1) for s in prev)


def select(scope: Element, selector: str | list) -> list[Element]:
    """Elements under ``scope`` (not ``scope`` itself) that match, in order."""
    parts = compile_selector(selector) if isinstance(selector, str) else selector
    return [el for el in scope.descendants() if _matches(el, parts, len(parts) - 1)]


def texts_under(elements: list[Element]) -> list[str]:
    """Text nodes inside any of the elements, each once, in document order."""
    seen: dict[int, Text] = {}
    for el in elements:
        for t in el.texts():
            seen.setdefault(t.order, t)
    return [seen[k].data for k in sorted(seen)]


def anchors_under(elements: list[Element]) -> list[Element]:
    """``a`` elements inside any of the elements, each once, in document order."""
    seen: dict[int, Element] = {}
    for el in elements:
        for d in el.descendants():
            if d.tag == "a":
                seen.setdefault(d.order, d)
    return [seen[k] for k in sorted(seen)]
