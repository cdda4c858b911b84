"""Vectorized HTML element lookup for a batch of portal pages, based on a single scan for tags.

The portal uses lower-case tags with double-quoted attributes, leaves `br` and `input` unclosed and never nests
tables. This is not valid XML, so Spark's `xpath` cannot parse it. Instead, the pages of an Arrow batch are treated
as one byte array addressed by offset, and every step is a NumPy search over all pages at once. Nesting depth is
computed from a prefix sum of opening and closing tags, so there is no limit on page length or depth.
"""

from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

# HTML elements that have no closing tag.
_VOID_ELEMENTS = (
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "source",
    "track",
    "wbr",
)

# Tag names are compared by their first eight bytes, packed into a uint64.
_MAX_TAG_NAME_BYTES = 8
_IS_TAG_NAME_BYTE = np.array(
    [code < 128 and (chr(code).isalnum() or chr(code) in "_:-") for code in range(256)]
)


class Spans(NamedTuple):
    """Byte ranges in the markup. A span with `start > stop` means no match was found."""

    start: np.ndarray
    stop: np.ndarray

    @property
    def found(self) -> np.ndarray:
        return self.start <= self.stop

    def take(self, indices: np.ndarray) -> "Spans":
        return Spans(self.start[indices], self.stop[indices])


class ChildElements(NamedTuple):
    """Rows, cells or options, each with its `parent` span and `index` within it, plus the `counts` per parent."""

    spans: Spans
    parent: np.ndarray
    index: np.ndarray
    counts: np.ndarray


def _enumerate_groups(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given the group sizes, return each member's group ID and its index within that group."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return (
        group_ids,
        np.arange(len(group_ids)) - (np.cumsum(counts) - counts)[group_ids],
    )


def _find_closing_tags(names: np.ndarray, depth_deltas: np.ndarray) -> np.ndarray:
    """Return the index of each opening tag's matching closing tag, or `len(names)` if it has none.

    `depth_deltas` is 1 for an opening tag, -1 for a closing tag and 0 for a standalone tag.
    """
    paired = np.flatnonzero(depth_deltas)
    paired = paired[np.argsort(names[paired], kind="stable")]
    depths = np.cumsum(depth_deltas[paired]) + (depth_deltas[paired] < 0)
    order = np.lexsort((depths, names[paired]))
    paired, depths = paired[order], depths[order]
    has_next = (names[paired[1:]] == names[paired[:-1]]) & (depths[1:] == depths[:-1])
    closing_indices = np.full(len(names), len(names))
    closing_indices[paired[:-1][has_next]] = paired[1:][has_next]
    return closing_indices


class TagIndex:
    """An index of the HTML tags in a batch of pages. Null pages are treated as empty."""

    def __init__(self, pages: pa.Array) -> None:
        self._markup = pages.fill_null("").cast(pa.large_binary())
        _, offsets, content = self._markup.buffers()
        bounds = np.frombuffer(
            offsets, np.int64, len(pages) + 1, 8 * self._markup.offset
        )
        self._text = np.pad(
            np.frombuffer(content or b"", np.uint8)[bounds[0] : bounds[-1]],
            (0, 2 * _MAX_TAG_NAME_BYTES),
        )
        self._nowhere = len(self._text)
        self.pages = Spans(bounds[:-1] - bounds[0], bounds[1:] - bounds[0])

        self._at = np.flatnonzero(self._text == ord("<"))
        self._closes = self._text[self._at + 1] == ord("/")
        name_bytes = sliding_window_view(self._text, _MAX_TAG_NAME_BYTES)[
            self._at + 1 + self._closes
        ]
        names = (
            (
                name_bytes
                * np.logical_and.accumulate(_IS_TAG_NAME_BYTE[name_bytes], axis=1)
            )
            .view("<u8")
            .ravel()
        )
        self._names = names * (
            (name_bytes[:, 0] >= ord("a")) & (name_bytes[:, 0] <= ord("z"))
        )

    def after(self, marker: str) -> Spans:
        """Return the span after the first occurrence of the literal `marker` in each page."""
        offsets = pc.find_substring(self._markup, marker).to_numpy()
        return Spans(
            np.where(
                offsets < 0, self._nowhere, self.pages.start + offsets + len(marker)
            ),
            self.pages.stop,
        )

    def div_by_id(self, div_id: str, *path: int) -> Spans:
        """Return each page's span for the `div` with this id, or for its descendant at a `path` of child indices."""
        is_div = self._is_named("div")
        offsets = np.append(self._at[is_div], [self._nowhere] * 2)
        is_opening = np.append(~self._closes[is_div], [False] * 2)
        sentinel = len(offsets) - 2
        closing_indices = np.append(
            _find_closing_tags(
                self._names[is_div], np.where(is_opening[:sentinel], 1, -1)
            ),
            sentinel,
        )
        current = np.searchsorted(offsets, self._first_with("div", "id", div_id))
        for child_index in path:
            for sibling_index in range(child_index + 1):
                candidate = (closing_indices[current] if sibling_index else current) + 1
                current = np.where(
                    is_opening[candidate] & (offsets[candidate] < self.pages.stop),
                    candidate,
                    sentinel,
                )
        return Spans(
            offsets[current] + 1,
            np.minimum(offsets[closing_indices[current]], self.pages.stop),
        )

    def select_by_name(self, name: str) -> Spans:
        return self._element_at(
            self._first_with("select", "name", name), "select", self.pages.stop
        )

    def element(self, spans: Spans, tag: str, index: int = 0) -> Spans:
        """Return the `tag` element at position `index` in each span. Elements with this tag must not be nested."""
        return self._element_at(
            self._following(self._openings(tag), spans.start, index), tag, spans.stop
        )

    def items(self, spans: Spans, tag: str, skip: int = 0) -> ChildElements:
        """Return each span's `tag` elements after the first `skip`. Each runs from its opening tag to the next one."""
        tag_starts = self._openings(tag)
        first_tag = np.searchsorted(tag_starts, spans.start) + skip
        counts = np.maximum(np.searchsorted(tag_starts, spans.stop) - first_tag, 0)
        parent, index = _enumerate_groups(counts)
        tag_indices = first_tag[parent] + index
        stops = np.minimum(
            np.append(tag_starts, self._nowhere)[tag_indices + 1], spans.stop[parent]
        )
        return ChildElements(
            Spans(tag_starts[tag_indices], stops), parent, index, counts
        )

    def attribute(self, elements: Spans, name: str) -> pa.Array:
        """Return the value of the named attribute for each element, or null if it is absent."""
        pattern = (
            rf'\A<[^\s/>]+(?:\s+[^\s=>]+(?:="[^"]*")?)*?\s+{name}="(?P<value>[^"]*)"'
        )
        return pc.struct_field(
            pc.extract_regex(
                self._texts(elements.start, self._tag_ends(elements)), pattern
            ),
            0,
        )

    def inner_markup(self, elements: Spans) -> pa.Array:
        """Return the raw inner HTML of each cell or option."""
        starts = self._tag_ends(elements)
        boundaries = self._at[self._is_named("td", "th", "tr", "table", "option")]
        return self._texts(
            starts, np.minimum(self._following(boundaries, starts), elements.stop)
        )

    def paragraph_texts(self, spans: Spans) -> tuple[pa.Array, np.ndarray]:
        """Return the direct text nodes of the top-level `p` elements in the spans, and each node's span index.

        Any other element is skipped up to its own closing tag, so unclosed tags inside it are harmless. Each tag
        thus has one successor inside a paragraph and one outside, and pointer doubling finds the visited tags.
        """
        first_tag = np.searchsorted(self._at, spans.start)
        parent, index = _enumerate_groups(
            np.maximum(np.searchsorted(self._at, spans.stop) - first_tag, 0)
        )
        tag_indices = first_tag[parent] + index
        tag_ends = self._token_ends(tag_indices, spans.stop[parent])
        # A `<` inside an attribute value does not start a tag.
        is_tag = (
            self._at[tag_indices] >= np.append(0, np.maximum.accumulate(tag_ends))[:-1]
        )
        tag_indices = tag_indices[is_tag]
        parent = parent[is_tag]
        tag_ends = tag_ends[is_tag]
        n = len(tag_indices)
        names = self._names[tag_indices]
        positions = np.arange(len(tag_indices))

        is_standalone = (
            (names == 0)
            | self._is_named(*_VOID_ELEMENTS)[tag_indices]
            | (self._text[tag_ends - 2] == ord("/"))
        )
        depth_deltas = np.where(
            is_standalone, 0, np.where(self._closes[tag_indices], -1, 1)
        )
        is_p = self._is_named("p")[tag_indices]
        group_end = np.searchsorted(parent, parent, "right")
        skip_to = np.where(
            (depth_deltas > 0) & ~is_p,
            _find_closing_tags(names, depth_deltas),
            positions,
        )
        next_p = np.append(positions[is_p], n)[
            np.searchsorted(positions[is_p], positions, "right")
        ]
        successors = np.stack([skip_to + 1, np.minimum(skip_to + 1, next_p)])
        in_paragraph = np.stack([is_p & (depth_deltas > 0), ~is_p | (depth_deltas > 0)])
        jump_table = np.append(
            np.where(successors < group_end, successors + n * in_paragraph, 2 * n),
            2 * n,
        )
        visited = group_starts = np.flatnonzero(np.diff(parent, prepend=-1))
        while (jump_table[group_starts] < 2 * n).any():
            visited = np.union1d(visited, jump_table[visited])
            jump_table = jump_table[jump_table]
        has_text = np.append(
            in_paragraph & (successors > skip_to) & (skip_to < group_end), False
        )
        preceding_tags = np.sort(np.tile(skip_to, 2)[visited[has_text[visited]]])

        stops = np.minimum(
            np.append(self._at[tag_indices], self._nowhere)[preceding_tags + 1],
            spans.stop[parent[preceding_tags]],
        )
        is_nonempty = tag_ends[preceding_tags] < stops
        return (
            self._texts(tag_ends[preceding_tags][is_nonempty], stops[is_nonempty]),
            parent[preceding_tags][is_nonempty],
        )

    def _is_named(self, *tags: str) -> np.ndarray:
        return np.logical_or.reduce(
            [
                self._names == np.uint64(int.from_bytes(tag.encode(), "little"))
                for tag in tags
            ]
        )

    def _openings(self, tag: str) -> np.ndarray:
        return self._at[self._is_named(tag) & ~self._closes]

    def _following(
        self, offsets: np.ndarray, starts: np.ndarray, skip: int = 0
    ) -> np.ndarray:
        return np.append(offsets, self._nowhere).take(
            np.searchsorted(offsets, starts) + skip, mode="clip"
        )

    def _element_at(self, starts: np.ndarray, tag: str, limits: np.ndarray) -> Spans:
        stops = np.minimum(
            self._following(self._at[self._is_named(tag)], starts + 1), limits
        )
        return Spans(np.where(starts < limits, starts, self._nowhere), stops)

    def _first_with(self, tag: str, name: str, value: str) -> np.ndarray:
        elements = self.items(self.pages, tag).spans
        is_match = (
            pc.equal(self.attribute(elements, name), value)
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        starts = self._following(elements.start[is_match], self.pages.start)
        return np.where(starts < self.pages.stop, starts, self._nowhere)

    @cached_property
    def _quote_parity(self) -> np.ndarray:
        return np.logical_xor.accumulate(self._text == ord('"'))

    @cached_property
    def _brackets(self) -> np.ndarray:
        return np.flatnonzero(self._text == ord(">"))

    def _tag_ends(self, elements: Spans) -> np.ndarray:
        """Return the end offset of each opening tag: just past the first `>` after an even number of quotes."""
        is_odd = self._quote_parity[self._brackets]
        next_odd, next_even = (
            self._following(self._brackets[mask], elements.start)
            for mask in (is_odd, ~is_odd)
        )
        ends = (
            np.where(
                self._quote_parity.take(elements.start, mode="clip"),
                next_odd,
                next_even,
            )
            + 1
        )
        return np.minimum(ends, elements.stop)

    def _token_ends(self, tag_indices: np.ndarray, limits: np.ndarray) -> np.ndarray:
        """Like `_tag_ends`, but an unnamed token, such as a comment, ends at the next `>` or else is a stray `<`."""
        starts = self._at[tag_indices]
        next_bracket = self._following(self._brackets, starts)
        unnamed_ends = (
            np.where(
                next_bracket
                < np.minimum(self._following(self._at, starts + 1), limits),
                next_bracket,
                starts,
            )
            + 1
        )
        return np.where(
            self._names[tag_indices] == 0,
            unnamed_ends,
            self._tag_ends(Spans(starts, limits)),
        )

    def _texts(self, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
        lengths = np.maximum(stops - starts, 0)
        offsets = np.append(0, np.cumsum(lengths)).astype(np.int32)
        content = self._text[
            np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
        ]
        return pa.StringArray.from_buffers(
            len(starts), pa.py_buffer(offsets), pa.py_buffer(content)
        )
