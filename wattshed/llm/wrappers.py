"""Wrapper induction: infer union-free regular expressions for a site's pages (Crescenzi, Mecca and Merialdo, 2001).

Each page is itself such an expression, and aligning two expressions yields one that matches both. A text mismatch
turns a constant into a slot. On a tag mismatch, repetitions are folded into a repeated group and the remaining
unmatched terms become optional.
"""

import json
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from difflib import SequenceMatcher
from typing import NamedTuple

import xxhash

from wattshed.llm.html_blocks import CONTAINER_TAGS, Block, Element, Page

TEXT, LINK, GROUP = "#text", "#link", "#group"
# Maximum number of terms in the repeating unit of a group.
MAX_PERIOD = 4


class Term(NamedTuple):
    """A node of a wrapper expression: an element with its children, a group of terms, or a text node.

    Two terms match if their ``key`` is equal. For a text node, ``length`` is the total length of all text observed at
    that position. ``text`` and ``page`` are hashes of the text and of its page's prose; each becomes ``None`` once
    differing values are observed. ``blocks`` holds the node's block numbers in the page being extracted.
    """

    tag: str
    key: str
    children: tuple["Term", ...] = ()
    is_furniture: bool = False
    optional: bool = False
    repeated: bool = False
    length: int = 0
    text: int | None = None
    page: int | None = None
    blocks: tuple[int, ...] = ()

    @property
    def is_constant(self) -> bool:
        """Whether this text was identical across pages with different content."""
        return self.text is not None and self.page is None

    def size(self) -> int:
        return 1 + sum(child.size() for child in self.children)

    def expression(self) -> str:
        """Render the term in regular expression notation, such as ``<ul>(<li>#link</li>)+</ul>``."""
        content = "".join(child.expression() for child in self.children)
        if self.tag in (TEXT, LINK):
            content = "#constant" if self.is_constant else self.tag
        elif self.tag != GROUP:
            content = f"<{self.key.partition('>')[0]}>{content}</{self.tag}>"
        quantifier = ("", "?", "+", "*")[self.optional + 2 * self.repeated]
        return f"({content}){quantifier}" if quantifier else content

    def skeleton(self) -> set[str]:
        """Return the paths of nested container and boilerplate elements, which pages with the same layout share."""
        paths = set()
        for child in self.children:
            if child.tag == GROUP:
                paths |= child.skeleton()
            elif child.tag in CONTAINER_TAGS or child.is_furniture:
                paths |= {
                    f"{child.key.partition('>')[0]}/{path}"
                    for path in ("", *child.skeleton())
                }
        return paths

    def to_json(self) -> str:
        return json.dumps(self, separators=(",", ":"))


def from_json(encoded: str) -> Term:
    def decode_term(fields: list) -> Term:
        tag, key, children, *rest, blocks = fields
        return Term(tag, key, tuple(map(decode_term, children)), *rest, tuple(blocks))

    return decode_term(json.loads(encoded))


def hash_text(text: str, seed: int = 0) -> int:
    """Return a non-negative hash that fits in a ``bigint``."""
    return xxhash.xxh3_64_intdigest(text.encode(), seed) >> 1


def build_page_pattern(page: Page, with_blocks: bool = False) -> Term:
    """Build the most specific expression for a page.

    Elements without text are dropped, and each boilerplate element is collapsed into a single term.
    """
    page_hash = hash_text("\n".join(page.root.prose()))

    def iter_terms(nodes: Sequence[Element | Block]) -> Iterator[Term]:
        for node in nodes:
            if isinstance(node, Block):
                tag = LINK if node.is_link else TEXT
                text_hash = hash_text(node.text)
                blocks = (node.number,) if with_blocks else ()
                yield Term(
                    tag,
                    tag,
                    length=len(node.text),
                    text=text_hash,
                    page=page_hash,
                    blocks=blocks,
                )
            elif children := _fold_repetitions(list(iter_terms(node.children))):
                content = () if node.is_furniture else children
                yield Term(
                    node.tag,
                    _element_key(node, children[0]),
                    content,
                    node.is_furniture,
                )

    return Term("body", "body", _fold_repetitions(list(iter_terms(page.root.children))))


def generalise(first: Term, second: Term) -> Term:
    """Merge two terms with equal keys into an expression that matches everything either one matches."""
    return Term(
        first.tag,
        first.key,
        (
            _align_terms(first.children, second.children)
            if first.children or second.children
            else ()
        ),
        first.is_furniture,
        first.optional or second.optional,
        first.repeated or second.repeated,
        first.length + second.length,
        first.text if first.text == second.text else None,
        first.page if first.page == second.page else None,
        first.blocks + second.blocks,
    )


def map_slots(wrapper: Term, transform: Callable[[int, Term], Term]) -> Term:
    """Replace each text node with ``transform(path_hash, term)``. Path hashes are comparable across wrappers."""

    def visit(term: Term, path_hash: int, sibling_counts: Counter) -> Term:
        if term.tag != GROUP:
            sibling_counts[term.key] += 1
            path_hash, sibling_counts = (
                hash_text(f"{sibling_counts[term.key]} {term.key}", path_hash),
                Counter(),
            )
        if term.tag in (TEXT, LINK):
            return transform(path_hash, term)
        return term._replace(
            children=tuple(
                visit(child, path_hash, sibling_counts) for child in term.children
            )
        )

    return visit(wrapper, 0, Counter())


def _element_key(element: Element, first_child: Term) -> str:
    """Build an element's match key. Unnamed containers all look alike, so their key includes the first child's tag."""
    key = "!" * element.is_furniture + element.tag
    if element.name:
        return f"{key}.{element.name}"
    return (
        f"{key}>{first_child.tag}"
        if element.tag in CONTAINER_TAGS or element.tag == "td"
        else key
    )


def _term_keys(terms: Sequence[Term]) -> list[str]:
    return [term.key for term in terms]


def _align_terms(first: Sequence[Term], second: Sequence[Term]) -> tuple[Term, ...]:
    if _term_keys(first) == _term_keys(second):
        return tuple(map(generalise, first, second))
    first, second = _fold_repetitions(first, known_from=second), _fold_repetitions(
        second, known_from=first
    )
    aligned: list[Term] = []
    opcodes = SequenceMatcher(None, _term_keys(first), _term_keys(second)).get_opcodes()
    for operation, first_start, first_end, second_start, second_end in opcodes:
        first_span, second_span = (
            first[first_start:first_end],
            second[second_start:second_end],
        )
        if operation == "equal":
            aligned += map(generalise, first_span, second_span)
        else:
            aligned += (
                term._replace(optional=True) for term in (*first_span, *second_span)
            )
    return tuple(aligned)


def _fold_repetitions(
    terms: Sequence[Term], known_from: Sequence[Term] = ()
) -> tuple[Term, ...]:
    """Fold consecutive repetitions into repeated terms, shortest period first.

    A single occurrence is also folded if it matches a group in ``known_from``.
    """
    known_groups = {term.key for term in known_from if term.tag == GROUP}
    for period in range(1, MAX_PERIOD + 1):
        if len(terms) < (period if known_groups else 2 * period):
            break
        keys, folded, start = _term_keys(terms), [], 0
        while start < len(terms):
            unit_keys, end = keys[start : start + period], start + period
            while keys[end : end + period] == unit_keys:
                end += period
            if end > start + period or (
                known_groups
                and len(unit_keys) == period
                and _group_key(unit_keys) in known_groups
            ):
                folded.append(
                    _build_repeated_term(
                        [
                            terms[index:end:period]
                            for index in range(start, start + period)
                        ]
                    )
                )
                start = end
            else:
                folded.append(terms[start])
                start += 1
        terms = folded
    return tuple(terms)


def _group_key(unit_keys: Sequence[str]) -> str:
    return f"({' '.join(unit_keys)})"


def _build_repeated_term(terms_by_position: Sequence[Sequence[Term]]) -> Term:
    """Build one repeated term from the terms observed at each position of the repeating unit."""
    body = tuple(map(_generalise_all, terms_by_position))
    term = (
        body[0] if len(body) == 1 else Term(GROUP, _group_key(_term_keys(body)), body)
    )
    return term._replace(repeated=True)


def _generalise_all(terms: Sequence[Term]) -> Term:
    middle = len(terms) // 2
    return (
        generalise(_generalise_all(terms[:middle]), _generalise_all(terms[middle:]))
        if middle
        else terms[0]
    )
