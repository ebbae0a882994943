"""Vectorized HTML element lookup over the raw bytes of an Arrow batch of pages.

No DOM tree is built. Tags are indexed sequentially across all pages. An element is identified by the
index of its start tag, and its content spans the indices up to its end tag. Pages from one site repeat
the same few tags, so tag strings are dictionary-encoded and each is parsed once per batch.
"""

import re
from collections import defaultdict
from collections.abc import Callable
from html import unescape

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from offermill.session import pickle_module_by_value

# HTML elements that have no end tag.
VOID_TAGS = (
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Arrow regexes applied to the text from a '<' to the next '>': tag prefix, complete tag and self-closing tag.
_COMPLETE_ATTRIBUTE_VALUES = r"""[^=]*(?:=\s*(?:"[^"]*"|'[^']*'|[^\s"']\S*\s)[^=]*)*"""
_TAG_START = r"^(?:<(?P<slash>/?)(?P<name>[^\s/>]+))?"
_WHOLE_TAG = rf"""^</?[a-zA-Z]{_COMPLETE_ATTRIBUTE_VALUES}(?:=[^\s"']*)?>$"""
_SELF_CLOSING = rf"^{_COMPLETE_ATTRIBUTE_VALUES}/>$"
_STARTS_RAW_TEXT = r"(?i)^<(?:script|style)[\s/>]"

# Fallback for other markup starting with '<': comments, scripts and styles, tags containing '<' or '>',
# truncated tags and declarations.
_TAG_BODY = r"""[^>=]*+(?:=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+)[^>=]*+)*+"""
_RAW_TEXT = rf"(?P<raw>(?i:script|style))(?=[\s/>]){_TAG_BODY}(?<!/)>[^<]*+(?:<(?!/(?i:(?P=raw))\s*>)[^<]*+)*+"
_MARKUP = re.compile(
    rf"(?s)<(?:!--(?:.*?-->|.*)|{_RAW_TEXT}|(?P<tag>/?[a-zA-Z]{_TAG_BODY}>)|[a-zA-Z].*|[!?/][^>]*+>?)".encode()
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)

_UNKNOWN = -1


class PageBatch:
    """Tag and text index for a batch of pages. Page ``n`` spans tags ``bounds[n]`` to ``bounds[n + 1]``."""

    def __init__(self, html: pa.Array):
        pages = pa.concat_arrays([html.cast(pa.large_binary()).fill_null(b"")])
        _, offsets, data = pages.buffers()
        page_starts = np.frombuffer(offsets, np.int64, len(pages) + 1)
        starts, stops, self._spellings, self._spelling_of = _find_markup(
            data, page_starts
        )
        self.bounds = np.searchsorted(starts, page_starts)
        self._page_of = np.repeat(np.arange(len(pages)), np.diff(self.bounds))
        text_stops = np.minimum(
            np.append(starts, page_starts[-1])[1:], page_starts[self._page_of + 1]
        )
        self._before_text = np.flatnonzero(stops < text_stops)
        self._texts = _slice_strings(
            data, stops[self._before_text], text_stops[self._before_text]
        )

        slashes, names = pc.extract_regex(self._spellings, _TAG_START).flatten()
        self._names = pc.ascii_lower(names)
        self._is_start = _to_numpy_mask(pc.equal(slashes, ""))
        is_void = _to_numpy_mask(
            pc.is_in(self._names, pa.array(["", *VOID_TAGS]))
        ) | _matches(self._spellings, _SELF_CLOSING)
        depth_deltas = np.where(self._is_start, ~is_void, -1)[self._spelling_of]
        distinct_names, name_ids = _dictionary_encode(self._names)
        # Codes are unique per page and tag name, so an end tag cannot close an element on another page.
        self._codes = depth_deltas * (
            1 + name_ids[self._spelling_of] + self._page_of * len(distinct_names)
        )
        self._ends, self._unpaired = _match_well_formed_tags(self._codes)

    def find(
        self, tag_name: str, keyword: str, predicate: Callable[[dict], bool]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and attributes of ``tag_name`` elements whose attributes satisfy ``predicate``.

        Start tags that contain neither ``keyword`` nor an entity that could encode it are skipped without parsing.
        """
        mask = self._is_start & _to_numpy_mask(pc.equal(self._names, tag_name.lower()))
        mask[mask] = _matches(self._spellings.filter(mask), rf"&|\Q{keyword}\E")
        attributes = np.empty(len(mask), object)
        attributes[mask] = [
            _parse_attributes(tag[len(tag_name) + 1 : -1])
            for tag in _filter_strings(self._spellings, mask)
        ]
        mask[mask] = list(map(predicate, attributes[mask]))
        elements = np.flatnonzero(mask.take(self._spelling_of))
        return elements, attributes[self._spelling_of[elements]]

    def ends(self, elements: np.ndarray) -> np.ndarray:
        """Return the index of each element's closing tag, or of the first tag after its page if it is unclosed."""
        malformed_pages = self._page_of[elements[self._ends[elements] == _UNKNOWN]]
        if len(malformed_pages):
            tags = self._unpaired[
                np.isin(self._page_of[self._unpaired], malformed_pages)
            ]
            self._ends[tags] = _match_tags_in_order(
                tags, self._codes[tags], self.bounds[self._page_of[tags] + 1]
            )
        return self._ends[elements]

    def texts(self, elements: np.ndarray) -> pa.Array:
        """Return each element's text content with entities decoded. Tags not followed by text add no overhead."""
        offsets, indices = expand_ranges(
            *np.searchsorted(self._before_text, [elements, self.ends(elements)])
        )
        fragments = self._texts.take(indices)
        has_entity = _matches(fragments, "&")
        decoded = pa.array(
            map(_decode_entities, _filter_strings(fragments, has_entity)),
            fragments.type,
        )
        fragment_lists = pa.LargeListArray.from_arrays(
            offsets, pc.replace_with_mask(fragments, pa.array(has_entity), decoded)
        )
        return pc.binary_join(fragment_lists, pa.scalar("", fragments.type))


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten half-open integer ranges, returning the list offsets and the concatenated values."""
    offsets = np.append(0, np.cumsum(stops - starts))
    return offsets, np.arange(offsets[-1]) + np.repeat(
        starts - offsets[:-1], stops - starts
    )


def _find_markup(
    data: pa.Buffer, page_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, pa.Array, np.ndarray]:
    """Tokenize markup into start offsets, stop offsets, a dictionary of tag strings and indices into it.

    Tokens that are not tags map to the empty string.
    """
    raw_bytes = np.frombuffer(data, np.uint8, page_starts[-1])
    brackets = np.flatnonzero((raw_bytes == ord("<")) | (raw_bytes == ord(">")))
    is_opening = raw_bytes[brackets] == ord("<")
    starts = brackets[is_opening]
    page_stops = np.repeat(
        page_starts[1:], np.diff(np.searchsorted(starts, page_starts))
    )
    stops = np.minimum(
        np.append(brackets + ~is_opening, len(raw_bytes))[1:][is_opening], page_stops
    )
    distinct_tags, tag_ids = _dictionary_encode(_slice_strings(data, starts, stops))
    is_plain_tag = _matches(distinct_tags, _WHOLE_TAG) & ~_matches(
        distinct_tags, _STARTS_RAW_TEXT
    )

    # The few remaining tokens (e.g. comments, scripts) can enclose later ones, so scan them sequentially.
    fallback_indices = np.flatnonzero(~is_plain_tag[tag_ids])
    source = memoryview(data)
    position = 0
    stops[fallback_indices], tag_ids[fallback_indices], extra_tags = (
        0,
        len(distinct_tags),
        [b""],
    )
    for index, start, page_stop in zip(
        fallback_indices.tolist(),
        starts[fallback_indices].tolist(),
        page_stops[fallback_indices].tolist(),
    ):
        if start >= position and (match := _MARKUP.match(source, start, page_stop)):
            stops[index] = position = match.end()
            if match.lastgroup == "tag":
                tag_ids[index] = len(distinct_tags) + len(extra_tags)
                extra_tags.append(match[0])
    is_markup = (stops > 0) & (
        starts >= np.append(0, np.maximum.accumulate(stops))[:-1]
    )
    return (
        starts[is_markup],
        stops[is_markup],
        pa.concat_arrays([distinct_tags, pa.array(extra_tags, distinct_tags.type)]),
        tag_ids[is_markup],
    )


def _parse_attributes(text: str) -> dict[str, str]:
    return {
        name.lower(): _decode_entities(double or single or unquoted)
        for name, double, single, unquoted in _ATTRIBUTE.findall(text)
    }


def _decode_entities(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # Python rejects integers with thousands of digits. Truncate to eight, which is still out of Unicode range.
        return unescape(re.sub("&#0*([0-9]{1,8})[0-9]*", r"&#\1", text))


def _match_well_formed_tags(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Repeatedly match and remove adjacent start/end tag pairs until a pass finds too few to be worthwhile.

    A start tag has a positive code and its end tag the negated code. Returns the end indices and unmatched tags.
    """
    ends = np.where(codes > 0, _UNKNOWN, np.arange(len(codes)))
    unmatched = np.flatnonzero(codes)
    while True:
        unmatched_codes = codes[unmatched]
        pairs = np.flatnonzero(
            (unmatched_codes[:-1] > 0) & (unmatched_codes[:-1] == -unmatched_codes[1:])
        )
        if len(pairs) <= len(unmatched) // 50:
            return ends, unmatched
        ends[unmatched[pairs]] = unmatched[pairs + 1]
        unmatched = np.delete(unmatched, np.append(pairs, pairs + 1))


def _match_tags_in_order(
    tags: np.ndarray, codes: np.ndarray, page_ends: np.ndarray
) -> list[int]:
    """Match tags using a stack. An end tag closes all elements back to its start tag, or is ignored if unmatched."""
    codes = codes.tolist()
    ends = page_ends.tolist()
    stack = []
    open_counts = defaultdict(int)
    for index, (tag, code) in enumerate(zip(tags.tolist(), codes)):
        if code > 0:
            stack.append(index)
            open_counts[code] += 1
        elif initial_count := open_counts.get(-code):
            while open_counts[-code] == initial_count:
                ends[stack[-1]] = tag
                open_counts[codes[stack.pop()]] -= 1
    return ends


def _slice_strings(data: pa.Buffer, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
    """Extract the strings at the given byte ranges, which must be in ascending order."""
    offsets = np.append(0, np.column_stack([starts, stops]))
    with_gaps = pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), data
    )
    return with_gaps[1::2]


def _dictionary_encode(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    encoded = texts.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy().astype(np.int64)


def _matches(texts: pa.Array, pattern: str) -> np.ndarray:
    return _to_numpy_mask(pc.match_substring_regex(texts, pattern))


def _filter_strings(texts: pa.Array, mask: np.ndarray) -> np.ndarray:
    return texts.filter(mask).to_numpy(zero_copy_only=False)


def _to_numpy_mask(mask: pa.Array) -> np.ndarray:
    return mask.to_numpy(zero_copy_only=False)


pickle_module_by_value(__name__)
