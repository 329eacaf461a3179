"""Parse possibly malformed HTML into properly nested block elements and the text between them."""

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

# HTML tags grouped by their role in a page.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | set(
    "p pre blockquote ul ol li dl dt dd caption th td figure figcaption address summary".split()
)
BOILERPLATE_TAGS = frozenset("nav header footer aside menu dialog".split())
TABLE_STRUCTURE_TAGS = frozenset("table thead tbody tfoot tr".split())
CONTAINER_TAGS = TABLE_STRUCTURE_TAGS | set(
    "article main section div center details hgroup form fieldset".split()
)
BLOCK_TAGS = PROSE_TAGS | BOILERPLATE_TAGS | CONTAINER_TAGS
BREAK_TAGS = frozenset({"br", "hr"})
RAW_TEXT_TAGS = frozenset({"script", "style"})
NON_CONTENT_TAGS = RAW_TEXT_TAGS | set(
    "title noscript template textarea select button iframe object svg canvas audio video".split()
)
# Open elements that each start tag implicitly closes, in addition to paragraphs and headings.
IMPLICIT_CLOSE_RULES = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in a class, id or role that commonly indicate boilerplate around an article.
BOILERPLATE_KEYWORDS = frozenset("""
    ad ads advert advertisement sponsor sponsored promo banner nav navbar navigation menu breadcrumb breadcrumbs
    pagination header masthead footer contentinfo sidebar complementary widget related recommended share sharing
    social notice cookie cookies consent alert dialog modal popup newsletter subscribe signup login search comment
    comments reply replies
    """.split())
# Names with one of these prefixes, such as "has-comments", describe an element's state or topic rather than its role.
QUALIFIER_WORDS = frozenset("has with without no tag category".split())

MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?""",
    re.DOTALL,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
MAX_DEPTH = 64
MAX_NAME_LENGTH = 40
MIN_LINK_DENSITY = 0.7


@dataclass
class Block:
    """A text block with inline markup stripped. ``number`` is its index among the page's blocks."""

    number: int
    text: str
    is_link: bool


@dataclass
class Element:
    """A block-level element. ``name`` is its first class, falling back to its id, with digits removed.

    ``is_furniture`` marks boilerplate, and ``is_suspect`` marks a candidate whose name suggests boilerplate.
    """

    tag: str
    name: str = ""
    is_furniture: bool = False
    is_suspect: bool = False
    is_header: bool = False
    children: list["Element | Block"] = field(default_factory=list)

    def descendants(self) -> Iterator["Element | Block"]:
        """Yield all descendants in document order, without recursing into boilerplate elements."""
        for child in self.children:
            yield child
            if isinstance(child, Element) and not child.is_furniture:
                yield from child.descendants()

    def prose(self) -> list[str]:
        return [
            node.text
            for node in self.descendants()
            if isinstance(node, Block) and not node.is_link
        ]


class Page:
    """A parsed page. ``root`` is the root of the element tree, and ``texts`` holds the text of each block."""

    def __init__(self, source: str):
        self.root = Element("body")
        self.texts: list[str] = []
        self._open = [self.root]
        self._pending: list[str] = []
        self._in_link = False
        self._linked_length = 0
        for text, tag, is_end_tag, attributes in _tokenize_html(source):
            if text:
                self._pending.append(html.unescape(text))
                self._linked_length += (
                    len(self._pending[-1].strip()) if self._in_link else 0
                )
            if tag == "a":
                self._in_link = not is_end_tag and "href" in attributes.lower()
            elif tag in BREAK_TAGS:
                self._end_block()
            elif tag in BLOCK_TAGS and is_end_tag:
                self._end_element(tag)
            elif tag in BLOCK_TAGS:
                self._start_element(tag, attributes)
        self._end_block()
        self._judge_suspects()
        _hoist_titles(self.root)

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pending).split()):
            is_link = self._linked_length >= MIN_LINK_DENSITY * len(text)
            self._open[-1].children.append(Block(len(self.texts), text, is_link))
            self.texts.append(text)
        self._pending, self._linked_length = [], 0

    def _start_element(self, tag: str, attributes: str) -> None:
        self._end_block()
        while (
            (open_tag := self._open[-1].tag) == "p"
            or open_tag in HEADING_TAGS
            or open_tag in IMPLICIT_CLOSE_RULES.get(tag, ())
        ):
            self._open.pop()
        # Elements nested deeper than MAX_DEPTH are flattened into siblings.
        del self._open[MAX_DEPTH:]
        element = _build_element(tag, attributes)
        element.is_suspect |= tag == "form"
        self._open[-1].children.append(element)
        self._open.append(element)

    def _end_element(self, tag: str) -> None:
        self._end_block()
        self._in_link = False
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag == tag:
                del self._open[depth:]
                return

    def _judge_suspects(self) -> None:
        """Mark candidates as boilerplate unless they wrap the article, as "sidebar-layout" or a page-wide form may."""
        candidates = [
            node
            for node in self.root.descendants()
            if isinstance(node, Element) and node.is_suspect
        ]
        half_prose_length = sum(map(len, self.root.prose())) / 2
        for candidate in candidates:
            tags = {
                node.tag
                for node in candidate.descendants()
                if isinstance(node, Element) and not node.is_suspect
            }
            candidate.is_furniture |= not (
                tags & {"main", "h1"}
                and sum(map(len, candidate.prose())) > half_prose_length
            )


def _hoist_titles(element: Element, landmark: str = "") -> None:
    """Hoist titles out of an article's header, inserting them just before it.

    ``landmark`` is the nearest enclosing ``article`` or ``main`` tag. Outside an ``article`` the title could be the
    site name, so it is named "header" to let an extraction wrapper drop it.
    """
    landmark = element.tag if element.tag in ("article", "main") else landmark
    child_elements = [
        (index, child)
        for index, child in enumerate(element.children)
        if isinstance(child, Element)
    ]
    contains_article = landmark or (
        element.tag != "body" and any(child.tag == "p" for _, child in child_elements)
    )
    for index, child in reversed(child_elements):
        if not child.is_furniture:
            _hoist_titles(child, landmark)
        elif child.is_header and contains_article:
            element.children[index:index] = (
                Element(
                    "h1",
                    "" if landmark == "article" else "header",
                    children=node.children,
                )
                for node in (child, *child.descendants())
                if isinstance(node, Element)
                and node.tag == "h1"
                and (node.is_header or not node.is_furniture)
            )


def _tokenize_html(source: str) -> Iterator[tuple[str, str, bool, str]]:
    """Yield (text, tag, is_end_tag, attributes) for each run of visible text and the tag that follows it."""
    pos, unclosed_tags = 0, set()
    while markup := MARKUP_PATTERN.search(source, pos):
        slash, tag, attributes = markup.groups("")
        tag = tag.lower()
        yield source[pos : markup.start()], tag, bool(slash), attributes
        pos = markup.end()
        if (
            tag in NON_CONTENT_TAGS
            and not slash
            and tag not in unclosed_tags
            and not attributes.endswith("/")
        ):
            if end_tag := re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE).search(
                source, pos
            ):
                pos = end_tag.start()
            elif tag in RAW_TEXT_TAGS:
                return
            else:
                unclosed_tags.add(tag)
    yield source[pos:], "", False, ""


def _build_element(tag: str, attributes: str) -> Element:
    if not attributes:
        return Element(
            tag, is_furniture=tag in BOILERPLATE_TAGS, is_header=tag == "header"
        )
    attr_values = {
        name.lower(): "".join(value_groups)
        for name, *value_groups in ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = " ".join(
        attr_values.get(attribute, "") for attribute in ("class", "id", "role")
    ).split()
    is_hidden = "hidden" in attr_values or "display:none" in attr_values.get(
        "style", ""
    ).replace(" ", "")
    name_parts = [NAME_PART_PATTERN.findall(name) for name in names]
    words = {
        part.lower()
        for parts in name_parts
        if parts and parts[0].lower() not in QUALIFIER_WORDS
        for part in parts
    }
    return Element(
        tag,
        name="-".join(name_parts[0])[:MAX_NAME_LENGTH] if names else "",
        is_furniture=is_hidden or tag in BOILERPLATE_TAGS,
        is_suspect=tag != "main" and not words.isdisjoint(BOILERPLATE_KEYWORDS),
        is_header=not is_hidden and "header" in (tag, *words),
    )
