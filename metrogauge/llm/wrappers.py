"""Wrapper induction: infer a site's template as a union-free regular expression, called a *wrapper*.

See Crescenzi, Mecca and Merialdo, "RoadRunner: towards automatic data extraction from large web sites" (VLDB 2001).
Each page starts as an expression that matches only itself. Two expressions are aligned token by token and generalized
at each mismatch: differing text becomes a slot, extra markup that repeats its neighbours becomes a repeated group,
and any other extra markup becomes optional. Each term also tracks match statistics.
"""

import json
import zlib
from collections import Counter
from collections.abc import Callable, Hashable, Iterator, Sequence
from difflib import SequenceMatcher
from operator import attrgetter
from typing import NamedTuple

import xxhash

from metrogauge.llm.html_blocks import PROSE_TAGS, Element, Label, Text
from metrogauge.session import register_module_by_value

register_module_by_value(__name__)

TEXT, GROUP = Label("#text"), Label("#group")

_MAX_GROUP_LENGTH = 6
# Longer sibling lists are collapsed into repeats even without a mismatch, to keep alignments small.
_MAX_SIBLINGS = 32


class Term(NamedTuple):
    """A node in a wrapper expression: a text node, an element with its children, or a group of siblings."""

    label: Label
    body: tuple["Term", ...] = ()
    optional: bool = False
    repeated: bool = False
    # Occurrence count and, for text nodes, character counts summed over all occurrences.
    seen: int = 1
    chars: int = 0
    link_chars: int = 0
    # Hash of the text if it is identical in every occurrence; None for a slot.
    constant: int | None = None
    # Text nodes captured from the page being extracted. Never serialized.
    captures: tuple[Text, ...] = ()

    def walk(self) -> Iterator["Term"]:
        stack = [self]
        while stack:
            yield (term := stack.pop())
            stack += term.body

    def pattern(self) -> str:
        """Format the expression in regex notation, such as ``<ul>(<li>#SLOT</li>)+</ul>``."""
        tag, name, _ = self.label
        inner = "".join(term.pattern() for term in self.body)
        if self.label == TEXT:
            inner = "#SLOT" if self.constant is None else "#CONSTANT"
        elif self.label != GROUP:
            inner = f"<{tag}{'.' if name else ''}{name}>{inner}</{tag}>"
        quantifier = ["", "?", "+", "*"][self.optional + 2 * self.repeated]
        return f"({inner}){quantifier}" if quantifier else inner


def build_expression(node: Element | Text, capture: bool = False) -> Term:
    """Build the expression that matches a single page."""
    if isinstance(node, Text):
        digest = xxhash.xxh3_64_intdigest(node.text.encode())
        captures = (node,) if capture else ()
        return Term(
            TEXT,
            chars=len(node.text),
            link_chars=node.link_chars,
            constant=digest,
            captures=captures,
        )
    return Term(
        node.label,
        _collapse_siblings(
            [build_expression(child, capture) for child in node.children]
        ),
    )


def generalize(first: Term, second: Term) -> Term:
    """Merge two expressions with the same label into one that matches everything either of them matches."""
    return Term(
        first.label,
        _align_terms(first.body, second.body),
        first.optional or second.optional,
        first.repeated or second.repeated,
        first.seen + second.seen,
        first.chars + second.chars,
        first.link_chars + second.link_chars,
        first.constant if first.constant == second.constant else None,
        first.captures + second.captures,
    )


def outline(term: Term) -> Hashable:
    """Return the structural signature used to match terms. For unnamed elements, it includes the child labels."""
    is_anonymous = (
        not term.label.name and term.label.tag not in PROSE_TAGS and term.label != GROUP
    )
    return term.label, frozenset(_get_labels(term.body) if is_anonymous else ())


def prune_wrapper(wrapper: Term, most_terms: int) -> Term:
    """Drop the least frequent terms if the wrapper has more than ``most_terms``."""
    counts = sorted((term.seen for term in wrapper.walk()), reverse=True)

    def prune(term: Term) -> Term:
        return term._replace(
            body=tuple(
                prune(child) for child in term.body if child.seen > counts[most_terms]
            )
        )

    return prune(wrapper) if len(counts) > most_terms else wrapper


def to_bytes(wrapper: Term) -> bytes:
    def encode_term(term: Term) -> tuple:
        return term.label, [encode_term(child) for child in term.body], *term[2:-1]

    return zlib.compress(json.dumps(encode_term(wrapper)).encode(), 1)


def from_bytes(stored: bytes) -> Term:
    def decode_term(label: list, body: list, *fields: object) -> Term:
        return Term(
            Label(*label), tuple(decode_term(*child) for child in body), *fields
        )

    return decode_term(*json.loads(zlib.decompress(stored)))


def _get_labels(terms: Sequence[Term]) -> list[Label]:
    return [term.label for term in terms]


def _align_terms(left: Sequence[Term], right: Sequence[Term]) -> tuple[Term, ...]:
    if _get_labels(left) == _get_labels(right):
        return tuple(map(generalize, left, right))
    units = [
        _get_labels(_flatten_groups(term))
        for term in (*left, *right)
        if term.label == GROUP
    ]
    while True:
        for unit in units:
            left, right = _group_by_unit(left, unit), _group_by_unit(right, unit)
        terms = _merge_repeats(_pair_terms(left, right, (outline, attrgetter("label"))))
        if not (repeat_unit := _find_tandem_repeat(terms)):
            return _collapse_siblings(terms)
        units = [repeat_unit]


def _pair_terms(
    left: Sequence[Term],
    right: Sequence[Term],
    keys: Sequence[Callable[[Term], Hashable]],
) -> list[Term]:
    """Align terms on the first key, then align the gaps on the remaining keys. Unmatched terms become optional."""
    if not (keys and left and right):
        return [term._replace(optional=True) for term in (*left, *right)]
    matcher = SequenceMatcher(
        None, [*map(keys[0], left)], [*map(keys[0], right)], autojunk=False
    )
    terms = []
    for opcode, *bounds in matcher.get_opcodes():
        segments = left[slice(*bounds[:2])], right[slice(*bounds[2:])]
        terms += (
            map(generalize, *segments)
            if opcode == "equal"
            else _pair_terms(*segments, keys[1:])
        )
    return terms


def _merge_repeats(terms: Sequence[Term]) -> list[Term]:
    """Merge adjacent terms with the same outline into one repeated term, if either is optional or repeated."""
    merged: list[Term] = []
    for term in terms:
        while merged and outline(merged[-1]) == outline(term):
            if not any(
                candidate.optional or candidate.repeated
                for candidate in (merged[-1], term)
            ):
                break
            previous = merged.pop()
            term = generalize(previous, term)._replace(
                optional=previous.optional and term.optional, repeated=True
            )
        merged.append(term)
    return merged


def _find_tandem_repeat(terms: Sequence[Term]) -> list[Label] | None:
    """Return the labels of a sequence of optional terms that repeats an adjacent sequence, or None if not found."""
    outlines = [outline(term) for term in terms]
    for size in range(2, _MAX_GROUP_LENGTH + 1):
        for middle in range(size, len(terms) - size + 1):
            halves = slice(middle - size, middle), slice(middle, middle + size)
            if outlines[halves[0]] == outlines[halves[1]] and GROUP not in (
                unit := _get_labels(terms[halves[0]])
            ):
                if any(all(term.optional for term in terms[half]) for half in halves):
                    return unit
    return None


def _group_by_unit(terms: Sequence[Term], unit: Sequence[Label]) -> list[Term]:
    """Wrap each run of terms whose labels form a subsequence of ``unit`` in a repeated group."""
    label_to_index = {label: index for index, label in enumerate(unit)}
    result = []
    previous_index = None
    for term in terms:
        index = label_to_index.get(term.label)
        if index is None:
            result.append(term)
        elif previous_index is None or index <= previous_index:
            result.append(Term(GROUP, (term,), repeated=True, seen=term.seen))
        else:
            result[-1] = result[-1]._replace(body=(*result[-1].body, term))
        previous_index = index
    return result


def _collapse_siblings(terms: Sequence[Term]) -> tuple[Term, ...]:
    """Collapse the repeating span of a long sibling list into ``(a?b?c?)+``, which matches its terms in any order."""
    if len(terms) <= _MAX_SIBLINGS:
        return tuple(terms)
    outline_counts = Counter(map(outline, terms))
    repeat_indices = [
        index for index, term in enumerate(terms) if outline_counts[outline(term)] > 1
    ]
    if not repeat_indices:
        return tuple(terms)
    start = repeat_indices[0]
    end = repeat_indices[-1] + 1
    terms_by_outline = {}
    for term in terms[start:end]:
        for member in _flatten_groups(term):
            terms_by_outline.setdefault(outline(member), []).append(member)
    members = [
        _generalize_all(matching_terms) for matching_terms in terms_by_outline.values()
    ]
    if len(members) == 1:
        repeated_term = members[0]._replace(
            repeated=True,
            optional=any(term.optional for term in (*terms[start:end], *members)),
        )
    else:
        body = tuple(member._replace(optional=True) for member in members)
        repeated_term = Term(
            GROUP, body, repeated=True, seen=max(member.seen for member in members)
        )
    return *terms[:start], repeated_term, *terms[end:]


def _flatten_groups(term: Term) -> list[Term]:
    return (
        [member for child in term.body for member in _flatten_groups(child)]
        if term.label == GROUP
        else [term]
    )


def _generalize_all(terms: Sequence[Term]) -> Term:
    middle = len(terms) // 2
    return (
        generalize(_generalize_all(terms[:middle]), _generalize_all(terms[middle:]))
        if middle
        else terms[0]
    )
