"""Wrapper induction: infer union-free regular expressions over the tags and text nodes of a site's pages.

Follows RoadRunner (Crescenzi, Mecca and Merialdo, VLDB 2001). Each page starts as a wrapper that matches only itself,
and ``generalise`` aligns two wrappers into one that matches the pages of both. A text mismatch becomes a slot. A tag
mismatch becomes a repeated group if it repeats the adjacent terms, and an optional term otherwise.
"""

import json
import sys
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from difflib import SequenceMatcher
from functools import wraps
from itertools import groupby
from typing import NamedTuple

TEXT, GROUP = "#text", "#group"

# Approximate number of most frequent texts tracked per slot, and maximum number of sample articles stored per text.
_TALLIED_TEXTS, WITNESSES_KEPT = 24, 8

# Maps a text hash to its occurrence count and the hashes of a sample of articles that contain it.
TextCounts = Mapping[int, tuple[int, Sequence[int]]]


class Term(NamedTuple):
    """A node in a wrapper tree: an element with its children, a group of terms that repeat together, or a text slot."""

    label: str
    children: Sequence["Term"] = ()
    optional: bool = False
    repeated: bool = False
    # Hash of the term's text, or None once its occurrences differ.
    digest: int | None = None
    # Running statistics on the content this term has matched.
    n_blocks: int = 0
    n_chars: int = 0
    n_link_chars: int = 0
    texts: TextCounts = {}
    # Indices of the blocks that a slot matches on the current page.
    blocks: Sequence[int] = ()


def at_any_depth(walk: Callable) -> Callable:
    """Decorate a tree traversal to lift the recursion limit while it runs, so it can handle deeply nested pages.

    This is safe because Python-to-Python calls do not consume the native stack. The traversal must therefore recurse
    directly or in a list comprehension, never through ``map`` or a generator.
    """

    @wraps(walk)
    def call_without_limit(*args, **kwargs):
        original_limit = sys.getrecursionlimit()
        sys.setrecursionlimit(2**30)
        try:
            return walk(*args, **kwargs)
        finally:
            sys.setrecursionlimit(original_limit)

    return call_without_limit


def _merge_text_counts(one: TextCounts, other: TextCounts) -> TextCounts:
    if not (one and other):
        return one or other
    merged = {**one, **other}
    for digest in one.keys() & other.keys():
        (count, articles), (other_count, other_articles) = one[digest], other[digest]
        merged[digest] = (
            count + other_count,
            sorted({*articles, *other_articles})[:WITNESSES_KEPT],
        )
    if len(merged) <= 2 * _TALLIED_TEXTS:
        return merged
    return dict(
        sorted(merged.items(), key=lambda entry: (-entry[1][0], entry[0]))[
            :_TALLIED_TEXTS
        ]
    )


def _merge_terms(one: Term, other: Term) -> Term:
    # Group members are unordered. Aligning them could create nested groups, whose slots no page would ever match.
    if one.label == GROUP:
        return _build_repeated_term([one, other], one.optional or other.optional)
    return Term(
        one.label,
        _align(one.children, other.children) if one.children or other.children else (),
        one.optional or other.optional,
        one.repeated or other.repeated,
        one.digest if one.digest == other.digest else None,
        one.n_blocks + other.n_blocks,
        one.n_chars + other.n_chars,
        one.n_link_chars + other.n_link_chars,
        _merge_text_counts(one.texts, other.texts),
        (*one.blocks, *other.blocks),
    )


@at_any_depth
def generalise(one: Term, other: Term) -> Term:
    """Merge two terms with the same label into a term that matches everything either of them matches."""
    return _merge_terms(one, other)


def _merge_pairwise(left: Sequence[Term], right: Sequence[Term]) -> list[Term]:
    return [_merge_terms(one, other) for one, other in zip(left, right)]


def _generalise_all(terms: Sequence[Term]) -> Term:
    if len(terms) == 1:
        return terms[0]
    return _merge_terms(
        _generalise_all(terms[: len(terms) // 2]),
        _generalise_all(terms[len(terms) // 2 :]),
    )


def members(terms: Sequence[Term]) -> list[Term]:
    """Flatten the terms by replacing each group with its children."""
    return [
        member
        for term in terms
        for member in (term.children if term.label == GROUP else (term,))
    ]


def _build_repeated_term(terms: Sequence[Term], optional: bool) -> Term:
    """Build a single repeated term that matches any sequence of the given terms."""
    by_label = {}
    for term in members(terms):
        by_label.setdefault(term.label, []).append(term)
    body = [_generalise_all(occurrences) for occurrences in by_label.values()]
    if len(body) == 1:
        return body[0]._replace(optional=optional, repeated=True)
    return Term(
        GROUP, [term._replace(optional=True) for term in body], optional, repeated=True
    )


def _is_same_constant(one: Term, other: Term) -> bool:
    return (
        one.digest is not None
        and one.digest == other.digest
        and one.label == other.label
    )


def _align_runs(left: Sequence[Term], right: Sequence[Term]) -> list[Term]:
    """Align two runs of terms of the same kind, keeping any shared constant prefix and suffix out of the repetition."""
    if [term.label for term in left] == [term.label for term in right]:
        return _merge_pairwise(left, right)
    n_prefix = 0
    n_suffix = 0
    min_len = min(len(left), len(right))
    while n_prefix < min_len and _is_same_constant(left[n_prefix], right[n_prefix]):
        n_prefix += 1
    while n_prefix + n_suffix < min_len and _is_same_constant(
        left[-1 - n_suffix], right[-1 - n_suffix]
    ):
        n_suffix += 1
    sides = (
        left[n_prefix : len(left) - n_suffix],
        right[n_prefix : len(right) - n_suffix],
    )
    mismatch = [*sides[0], *sides[1]]
    optional = any(all(term.optional for term in side) for side in sides)
    middle = (
        mismatch[0]._replace(optional=True)
        if len(mismatch) == 1
        else _build_repeated_term(mismatch, optional)
    )
    suffix = _merge_pairwise(
        left[len(left) - n_suffix :], right[len(right) - n_suffix :]
    )
    return [*_merge_pairwise(left[:n_prefix], right[:n_prefix]), middle, *suffix]


def _collapse_repeats(terms: list[Term]) -> list[Term]:
    """Where a run of optional terms repeats its neighbours, collapse them together into one repeated group."""
    result, pos = [], 0
    while pos < len(terms):
        end = pos + 1
        if terms[pos].optional:
            while end < len(terms) and terms[end].optional:
                end += 1
            labels = {term.label for term in members(terms[pos:end])}
            first, last = len(result), end
            while first and _continues_repetition(result[first - 1], labels):
                first -= 1
            while last < len(terms) and _continues_repetition(terms[last], labels):
                last += 1
            span = [*result[first:], *terms[pos:last]]
            if len({term.label for term in members(span)}) < len(members(span)):
                result[first:], pos = [
                    _build_repeated_term(span, all(term.optional for term in span))
                ], last
                continue
        result += terms[pos:end]
        pos = end
    return result


def _continues_repetition(term: Term, labels: set[str]) -> bool:
    return (term.digest is None or term.optional) and any(
        member.label in labels for member in members([term])
    )


def _align(left: Sequence[Term], right: Sequence[Term]) -> list[Term]:
    if len(left) == len(right) == 1 and left[0].label == right[0].label:
        return [_merge_terms(left[0], right[0])]
    if [term.label for term in left] == [term.label for term in right]:
        return _merge_pairwise(left, right)
    grouped = {
        member.label
        for term in (*left, *right)
        if term.label == GROUP
        for member in term.children
    }

    def split_into_runs(terms: Sequence[Term]) -> tuple[list[str], list[list[Term]]]:
        runs = [
            (kind, list(run))
            for kind, run in groupby(
                terms, lambda t: GROUP if t.label in grouped else t.label
            )
        ]
        return [kind for kind, _ in runs], [run for _, run in runs]

    (left_kinds, left_runs), (right_kinds, right_runs) = split_into_runs(
        left
    ), split_into_runs(right)
    if left_kinds == right_kinds:
        pairs = list(zip(left_runs, right_runs))
    else:
        pairs = []
        for opcode, a, a_end, b, b_end in SequenceMatcher(
            None, left_kinds, right_kinds
        ).get_opcodes():
            a_runs, b_runs = left_runs[a:a_end], right_runs[b:b_end]
            pairs += (
                zip(a_runs, b_runs)
                if opcode == "equal"
                else ((run, []) for run in a_runs + b_runs)
            )
    return _collapse_repeats(
        [term for a_run, b_run in pairs for term in _align_runs(a_run, b_run)]
    )


def _iter_path_hashes(wrapper: Term) -> Iterator[int]:
    """Yield a hash of each term's label path from the root. Only terms with the same path are ever aligned."""
    queue = [(0, wrapper)]
    for parent_path, term in queue:
        yield (path := hash((parent_path, term.label)))
        queue += ((path, child) for child in members(term.children))


@at_any_depth
def narrower(wrapper: Term) -> Callable[[Term], Term]:
    """Return a function that prunes the wrapper to the terms relevant to a page, avoiding the cost of other layouts.

    An optional term whose path is unique in the wrapper and absent from the page only separates its neighbours, so a
    run of such terms can be reduced to a single one.
    """
    path_counts = Counter(_iter_path_hashes(wrapper))

    def build_pruner(term: Term, parent_path: int) -> Callable[[set], Term] | None:
        path = parent_path if term.label == GROUP else hash((parent_path, term.label))
        children = term.children
        optional = {
            hash((path, child.label)): i
            for i, child in enumerate(children)
            if child.optional
        }
        prunable = {
            child_path: i
            for child_path, i in optional.items()
            if path_counts[child_path] == 1
        }
        pruners = [build_pruner(child, path) for child in children]
        if not prunable and not any(pruners):
            return None
        required = {0} | (set(range(len(children))) - set(prunable.values()))

        def prune(page_paths: set) -> Term:
            needed = required | {
                prunable[child_path] for child_path in prunable.keys() & page_paths
            }
            indices = sorted(needed | {i + 1 for i in needed if i + 1 < len(children)})
            return term._replace(
                children=[
                    pruners[i](page_paths) if pruners[i] else children[i]
                    for i in indices
                ]
            )

        return prune

    prune_root = build_pruner(wrapper, 0)
    return at_any_depth(
        lambda page: prune_root(set(_iter_path_hashes(page))) if prune_root else wrapper
    )


def to_json(wrapper: Term, min_articles: int = 0) -> str:
    """Serialise the wrapper as a flat pre-order list, omitting texts seen in fewer than ``min_articles`` articles."""
    rows, stack = [], [wrapper]
    while stack:
        term = stack.pop()
        texts = [
            entry
            for entry in sorted(term.texts.items())
            if len(entry[1][1]) >= min_articles
        ]
        rows.append(term._replace(children=len(term.children), texts=texts))
        stack += reversed(term.children)
    return json.dumps(rows, separators=(",", ":"))


def from_json(text: str) -> Term:
    stack = []
    for row in map(Term._make, reversed(json.loads(text))):
        stack.append(
            row._replace(
                children=[stack.pop() for _ in range(row.children)],
                texts=dict(row.texts),
            )
        )
    return stack.pop()


def to_pattern(term: Term) -> str:
    """Render the term as a pattern string, such as ``<ul>(<li>#text</li>)+</ul>``."""
    inner = "".join(map(to_pattern, term.children))
    body = {TEXT: TEXT, GROUP: inner}.get(
        term.label, f"<{term.label}>{inner}</{term.label}>"
    )
    if term.repeated:
        return f"({body})*" if term.optional else f"({body})+"
    return f"({body})?" if term.optional else body
