"""Incremental token counting that avoids re-tokenizing a whole document after each edit.

Text is split into segments at pre-token boundaries, so segment token counts sum to the exact total. A
segment tree stored alongside the text aggregates character and token counts. Each edit locates the
affected segments by character offset, re-encodes only those, and updates their ancestors.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import zip_longest
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from tiktoken import Encoding

from offermill.llm.batches import map_texts, sanitize_utf8, iter_slices
from offermill.llm.corpus import unused_column_name
from offermill.llm.tokens import encode
from offermill.session import pickle_module_by_value

SEGMENT_CHARS = 128

# Segments may grow by this factor before the tree is rebuilt with more leaves.
_MAX_GROWTH_FACTOR = 4

# Pre-token boundaries that depend only on the two adjacent characters: whitespace after
# non-whitespace, and punctuation after a Latin letter, a digit, kana or a Han character.
_BOUNDARY = re.compile(r"(?<=\S)[ \t\r\n]|(?<=[0-9A-Za-zぁ-んァ-ン一-龥])[,.;、。，]")

_TREE_TYPE = pa.struct(
    [("chars", pa.list_(pa.int32())), ("tokens", pa.list_(pa.int32()))]
)
_EDIT_RESULT_TYPE = pa.struct(
    [("text", pa.string()), ("tree", _TREE_TYPE), ("encoded", pa.int64())]
)


class _Edit(NamedTuple):
    start: int
    end: int
    replacement: str


@dataclass
class _Region:
    """A contiguous range of leaves, its span in the original text, and the edits within that span."""

    first: int
    last: int
    start: int
    end: int
    edits: list[_Edit] = field(default_factory=list)


@dataclass
class _Tree:
    """Array-backed segment tree: node 1 is the root, n has children 2n and 2n + 1, and leaves fill the second half."""

    chars: list[int]
    tokens: list[int]

    @classmethod
    def over(cls, leaves: list[tuple[int, int]]) -> "_Tree":
        width = 1 << max(len(leaves) - 1, 0).bit_length()
        chars, tokens = map(
            list, zip(*[(0, 0)] * width, *leaves, *[(0, 0)] * (width - len(leaves)))
        )
        for node in range(width - 1, 0, -1):
            chars[node] = chars[2 * node] + chars[2 * node + 1]
            tokens[node] = tokens[2 * node] + tokens[2 * node + 1]
        return cls(chars, tokens)

    def find(self, position: int) -> tuple[int, int]:
        """Return the leaf containing ``position`` and its start offset. Empty text resolves to the first leaf."""
        node = 1
        start = 0
        position = min(max(position, 0), self.chars[1] - 1)
        while 2 * node < len(self.chars):
            node *= 2
            if position >= start + self.chars[node]:
                node, start = node + 1, start + self.chars[node]
        return node, start

    def assign(self, leaf: int, chars: int, tokens: int) -> None:
        char_delta = chars - self.chars[leaf]
        token_delta = tokens - self.tokens[leaf]
        node = leaf
        while node:
            self.chars[node] += char_delta
            self.tokens[node] += token_delta
            node //= 2

    def widened(self, insertions: dict[int, list[tuple[int, int]]]) -> "_Tree":
        """Return a new tree with segments inserted after the given leaves and empty leaves removed."""
        leaves = range(len(self.chars) // 2, len(self.chars))
        sizes = (
            size
            for leaf in leaves
            for size in [
                (self.chars[leaf], self.tokens[leaf]),
                *insertions.get(leaf, ()),
            ]
        )
        return self.over([size for size in sizes if size[0]])


def index_tokens(
    docs: DataFrame, vocabulary: Encoding, *, segment_chars: int = SEGMENT_CHARS
) -> DataFrame:
    """Add each document's ``n_tokens`` and the ``token_tree`` maintained by ``apply_edits``.

    Null and empty texts have zero tokens. Only ``text`` is read, so null ids and duplicate rows get no special
    handling. Empty input gives empty output. The two columns are overwritten if present; all others are preserved.
    """

    def build_trees(texts: pa.Array) -> pa.Array:
        trees = (
            _Tree.over(_measure_segments(text, segment_chars, vocabulary))
            for text in texts.to_pylist()
        )
        return pa.array([(tree.chars, tree.tokens) for tree in trees], _TREE_TYPE)

    indexed = docs.withColumn(
        "token_tree", map_texts(build_trees, F.col("text"), _TREE_TYPE)
    )
    return indexed.withColumn("n_tokens", _total_tokens(F.col("token_tree")))


def apply_edits(
    indexed: DataFrame,
    edits: Column,
    vocabulary: Encoding,
    *,
    segment_chars: int = SEGMENT_CHARS
) -> DataFrame:
    """Edit ``text``, update ``token_tree`` and ``n_tokens``, and count re-encoded characters in ``n_encoded_chars``.

    edits: an array of structs with ``start``, ``end`` (code point offsets into the current text, end exclusive)
        and ``replacement``. The vocabulary must match the one used to build the trees.

    Edits are applied in (start, end) order, with ties in array order. Each is clipped to the text bounds and
    to avoid overlapping earlier edits. A null ``end`` inserts and a null ``replacement`` deletes; a null array,
    edit or ``start`` is a no-op. Null text is treated as empty and stays null unless something is inserted.
    A tree is rebuilt if it is null or does not match the text length. Rows are processed independently, and
    empty input gives empty output. Other columns are preserved.
    """

    @F.arrow_udf(from_arrow_type(_EDIT_RESULT_TYPE))
    def edit_texts(texts: pa.Array, trees: pa.Array, raw_edits: pa.Array) -> pa.Array:
        def edit_slice(row_slice: slice) -> pa.Array:
            columns = (
                column[row_slice].to_pylist() for column in (texts, trees, raw_edits)
            )
            return pa.array(
                [
                    _edit_document(*row, segment_chars, vocabulary)
                    for row in zip(*columns)
                ],
                _EDIT_RESULT_TYPE,
            )

        return pa.concat_arrays(
            [edit_slice(row_slice) for row_slice in iter_slices(texts)]
        )

    temp_name = unused_column_name(indexed, "edited")
    result = F.col(temp_name)
    updated_columns = {
        "text": F.when(
            F.col("text").isNotNull() | (result["text"] != ""), result["text"]
        ),
        "token_tree": result["tree"],
        "n_tokens": _total_tokens(result["tree"]),
        "n_encoded_chars": result["encoded"],
    }
    edit_expr = edit_texts.asNondeterministic()(
        sanitize_utf8(F.col("text")), "token_tree", edits
    )
    return (
        indexed.withColumn(temp_name, edit_expr)
        .withColumns(updated_columns)
        .drop(temp_name)
    )


def _total_tokens(tree: Column) -> Column:
    return tree["tokens"][1].cast("bigint")


def _edit_document(
    text: str,
    stored_tree: dict | None,
    raw_edits: list | None,
    segment_chars: int,
    vocabulary: Encoding,
) -> tuple:
    """Return the edited text, the updated tree arrays, and the number of characters encoded."""
    if stored_tree and stored_tree["chars"] and stored_tree["chars"][1] == len(text):
        tree, encoded_chars = _Tree(**stored_tree), 0
    else:
        tree = _Tree.over(_measure_segments(text, segment_chars, vocabulary))
        encoded_chars = len(text)
    edits = list(_normalize_edits(raw_edits or (), len(text)))
    overflow = {}
    for region in _find_dirty_regions(tree, edits):
        region_text = _splice(text, region.start, region.end, region.edits)
        leaves = range(region.first, region.last + 1)
        target_chars = max(segment_chars, len(region_text) // len(leaves) + 1)
        segments = _measure_segments(
            region_text,
            (
                target_chars
                if target_chars <= _MAX_GROWTH_FACTOR * segment_chars
                else segment_chars
            ),
            vocabulary,
        )
        for leaf, segment in zip_longest(
            leaves, segments[: len(leaves)], fillvalue=(0, 0)
        ):
            tree.assign(leaf, *segment)
        if len(segments) > len(leaves):
            overflow[region.last] = segments[len(leaves) :]
        encoded_chars += len(region_text)
    if overflow:
        tree = tree.widened(overflow)
    return _splice(text, 0, len(text), edits), (tree.chars, tree.tokens), encoded_chars


def _normalize_edits(
    raw_edits: Iterable[dict | None], text_length: int
) -> Iterator[_Edit]:
    """Yield sorted, non-overlapping edits clipped to the text bounds."""
    valid_edits = [edit for edit in raw_edits if edit and edit["start"] is not None]
    end = 0
    for edit in sorted(
        valid_edits, key=lambda e: (e["start"], max(e["start"], e["end"] or 0))
    ):
        start = min(max(edit["start"], end), text_length)
        end = min(max(edit["end"] or 0, start), text_length)
        yield _Edit(start, end, edit["replacement"] or "")


def _find_dirty_regions(tree: _Tree, edits: list[_Edit]) -> list[_Region]:
    """Return the leaf ranges to re-encode. Edits are padded by one character, since boundaries depend on it."""
    regions = []
    for edit in edits:
        (first_leaf, start), (last_leaf, last_start) = tree.find(
            edit.start - 1
        ), tree.find(edit.end)
        if not regions or first_leaf > regions[-1].last:
            regions.append(_Region(first_leaf, last_leaf, start, start))
        regions[-1].last, regions[-1].end = (
            last_leaf,
            last_start + tree.chars[last_leaf],
        )
        regions[-1].edits.append(edit)
    return regions


def _splice(text: str, start: int, end: int, edits: list[_Edit]) -> str:
    parts = []
    for edit in edits:
        parts += text[start : edit.start], edit.replacement
        start = edit.end
    return "".join([*parts, text[start:end]])


def _measure_segments(
    text: str, segment_chars: int, vocabulary: Encoding
) -> list[tuple[int, int]]:
    """Return character and token counts per segment, splitting at the first boundary after ``segment_chars``."""
    segments, start = [], 0
    while start < len(text):
        boundary = _BOUNDARY.search(text, start + max(segment_chars, 1))
        end = boundary.start() if boundary else len(text)
        segments.append((end - start, len(encode(vocabulary, text[start:end]))))
        start = end
    return segments


pickle_module_by_value(__name__)
