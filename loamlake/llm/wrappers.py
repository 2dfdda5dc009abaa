"""Infer a site's page template as a union-free regular expression (Crescenzi, Mecca and Merialdo, 2001).

An expression consists of elements, sequences `( )`, repetitions `+`, optionals `?`, text literals and text slots. It is
initialised from one page and generalised by aligning it with one more page or expression at a time:

* mismatched text becomes a slot;
* a consecutively repeated subsequence becomes a repeated group, which also matches a single occurrence in the other
  expression;
* terms present in only one expression become optional.

Each text term accumulates match statistics, which are used to locate the article content.
"""

import json
import zlib
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from functools import reduce
from typing import NamedTuple

from loamlake.llm.markup import PLAIN, TextBlock, StartTag, Token

TEXT, GROUP, ROOT = "#text", "#group", "#page"
_MAX_GROUP_LENGTH = 6


class Term(NamedTuple):
    """An expression tree node: an element or group with child terms, or a text leaf."""

    tag: str
    # Terms can be aligned if their labels are equal.
    label: str
    role: str = PLAIN
    inside: tuple["Term", ...] = ()
    optional: bool = False
    repeated: bool = False
    # Checksum of the matched text if all matches are identical. None marks a slot.
    literal: int | None = None
    # Checksum of the page that contained this text, or None if it matched on multiple distinct pages.
    witness: int | None = None
    matches: int = 0
    chars: int = 0
    link_chars: int = 0
    # Indices of the matched text blocks in the current page.
    blocks: tuple[int, ...] = ()

    def __str__(self) -> str:
        content = "".join(map(str, self.inside))
        if self.tag == TEXT:
            body = "#slot" if self.literal is None else "#literal"
        else:
            body = (
                content
                if self.tag in (GROUP, ROOT)
                else f"<{self.label}>{content}</{self.tag}>"
            )
        quantifier = ("", "?", "+", "*")[self.optional + 2 * self.repeated]
        return f"({body}){quantifier}" if quantifier else body

    def terms(self) -> Iterator["Term"]:
        """Yield this term and all its descendants."""
        stack = [self]
        while stack:
            yield (term := stack.pop())
            stack += term.inside


def build_page_expression(tokens: Sequence[Token], numbered: bool = False) -> Term:
    """Build the expression for a single page. If `numbered`, each text term records its matched block indices."""
    checksums = [
        zlib.crc32(token.text.encode())
        for token in tokens
        if isinstance(token, TextBlock)
    ]
    page_checksum = zlib.crc32(repr(checksums).encode())
    block_index = 0
    open_tags, levels = [], [[]]
    for token in tokens:
        if isinstance(token, StartTag):
            open_tags.append(token)
            levels.append([])
        elif token:
            stats = (
                checksums[block_index],
                page_checksum,
                1,
                len(token.text),
                token.link_chars,
            )
            levels[-1].append(
                Term(
                    TEXT,
                    TEXT,
                    PLAIN,
                    (),
                    False,
                    False,
                    *stats,
                    (block_index,) if numbered else (),
                )
            )
            block_index += 1
        else:
            start_tag = open_tags.pop()
            children = levels.pop()
            if children:
                label = " ".join(
                    dict.fromkeys(
                        filter(None, (start_tag.tag, start_tag.style, start_tag.role))
                    )
                )
                levels[-1].append(
                    Term(
                        start_tag.tag,
                        label,
                        start_tag.role,
                        _collapse_repeats(children),
                    )
                )
    return Term(ROOT, ROOT, PLAIN, _collapse_repeats(levels[0]))


def generalise(first: Term, second: Term) -> Term:
    """Merge two expressions into one that matches everything either input matches."""
    return Term(
        first.tag,
        first.label,
        first.role,
        _align_terms(first.inside, second.inside),
        first.optional or second.optional,
        first.repeated or second.repeated,
        first.literal if first.literal == second.literal else None,
        first.witness if first.witness == second.witness else None,
        first.matches + second.matches,
        first.chars + second.chars,
        first.link_chars + second.link_chars,
        first.blocks + second.blocks,
    )


def to_json(expression: Term) -> str:
    """Serialise an expression to JSON for storage in a table."""
    return json.dumps(expression, separators=(",", ":"))


def from_json(text: str) -> Term:
    """Deserialise an expression produced by `to_json`."""

    def parse_term(fields: list) -> Term:
        tag, label, role, children, *scalar_fields, blocks = fields
        return Term(
            tag,
            label,
            role,
            tuple(map(parse_term, children)),
            *scalar_fields,
            tuple(blocks),
        )

    return parse_term(json.loads(text))


def _align_terms(first: Sequence[Term], second: Sequence[Term]) -> tuple[Term, ...]:
    if _labels(first) == _labels(second):
        return tuple(
            [generalise(left, right) for left, right in zip(first, second, strict=True)]
        )
    first, second = _wrap_matching_groups(second, first), _wrap_matching_groups(
        first, second
    )
    terms = []
    alignment = SequenceMatcher(None, _labels(first), _labels(second))
    for (
        opcode,
        left_start,
        left_stop,
        right_start,
        right_stop,
    ) in alignment.get_opcodes():
        left_terms, right_terms = (
            first[left_start:left_stop],
            second[right_start:right_stop],
        )
        if opcode == "equal":
            terms += _align_terms(left_terms, right_terms)
        else:
            terms += [term._replace(optional=True) for term in left_terms + right_terms]
    return tuple(terms)


def _collapse_repeats(terms: list[Term]) -> tuple[Term, ...]:
    """Collapse consecutive repeats of a subsequence into one repeated term, shortest subsequences first."""
    for length in range(1, min(_MAX_GROUP_LENGTH, len(terms) // 2) + 1):
        labels, collapsed, start = _labels(terms), [], 0
        while start < len(terms):
            stop = start + length
            while labels[stop : stop + length] == labels[start : start + length]:
                stop += length
            if stop == start + length:
                collapsed.append(terms[start])
                start += 1
            else:
                body = [
                    _generalise_all(terms[start + offset : stop : length])
                    for offset in range(length)
                ]
                collapsed.append(_make_repeated_group(body))
                start = stop
        terms = collapsed
    return tuple(terms)


def _wrap_matching_groups(other: Sequence[Term], terms: Sequence[Term]) -> list[Term]:
    """Wrap each single occurrence of a group that repeats in `other`, so that the two sequences can be aligned."""
    terms = list(terms)
    for group_labels in {
        term.label: _labels(term.inside) for term in other if term.tag == GROUP
    }.values():
        start = 0
        while start + len(group_labels) <= len(terms):
            span = slice(start, start + len(group_labels))
            if _labels(terms[span]) == group_labels:
                terms[span] = [_make_repeated_group(terms[span])]
            start += 1
    return terms


def _make_repeated_group(terms: list[Term]) -> Term:
    if len(terms) == 1:
        return terms[0]._replace(repeated=True)
    return Term(
        GROUP, f"({','.join(_labels(terms))})", PLAIN, tuple(terms), repeated=True
    )


def _generalise_all(terms: list[Term]) -> Term:
    """Merge all terms, splitting long runs recursively to avoid copying the block indices once per term."""
    if len(terms) > 32:
        terms = [
            _generalise_all(terms[: len(terms) // 2]),
            _generalise_all(terms[len(terms) // 2 :]),
        ]
    return reduce(generalise, terms)


def _labels(terms: Sequence[Term]) -> list[str]:
    return [term.label for term in terms]
