"""Task-level kernels for phrase counting, each operating on one text block or one stripe of a tile.

Word and phrase ids start at 1 in frequency order; 0 marks an infrequent item or a clause boundary.
A *pair* is a phrase and its next word, i.e. a cell in a phrase-by-word matrix. Both axes are split at 256,
512, 1024 and so on, which by Zipf's law gives *tiles* of roughly equal load. The small tiles of frequent ids are
dense and are counted in a directly indexed array. The large tiles of rare ids are sparse and are counted as
sorted coordinate lists.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from offermill.llm.batches import iter_slices
from offermill.session import pickle_module_by_value

# Phrases never span these characters.
CLAUSE_DELIMITERS = b".,;:!?\n\v\f\r"
_NORMALIZATION_TABLE = bytes.maketrans(
    CLAUSE_DELIMITERS + b"\t", b"." * len(CLAUSE_DELIMITERS) + b" "
).lower()

_TILE_BOUNDARIES = np.array([0, *(2**bits for bits in range(8, 63))])

# Use dense counting when a tile has at most this many cells per input pair.
_CELLS_PER_PAIR = 8


@dataclass(frozen=True)
class Tile:
    """A rectangular region of the matrix, with cells indexed in row-major order."""

    top: int
    left: int
    height: int
    width: int

    @classmethod
    def numbered(cls, tile_id: int) -> "Tile":
        row, column = divmod(tile_id, len(_TILE_BOUNDARIES))
        return cls(
            *map(
                int,
                (
                    _TILE_BOUNDARIES[row],
                    _TILE_BOUNDARIES[column],
                    *np.diff(_TILE_BOUNDARIES)[[row, column]],
                ),
            )
        )

    @staticmethod
    def numbers(phrases: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the tile id of each pair."""
        row, column = (
            np.frexp(ids // _TILE_BOUNDARIES[1])[1] for ids in (phrases, words)
        )
        return (row * len(_TILE_BOUNDARIES) + column).astype(np.uint16)


@dataclass(frozen=True)
class Block:
    """An encoded text block: the word id at each position and the id of the phrase ending there."""

    words: np.ndarray
    phrases: np.ndarray

    @classmethod
    def unpacked(cls, data: pa.Scalar) -> "Block":
        columns = _deserialize_int_arrays(data)
        return cls(columns[0], columns[-1])

    def as_row(self) -> pa.RecordBatch:
        """Serialize to a row of ``ids`` and per-tile ``loads``, dropping positions that longer phrases cannot cover."""
        ends_pair = np.append(False, self._continues())
        in_pair = ends_pair | np.roll(ends_pair, -1)
        keep_mask = in_pair | np.roll(in_pair, 1)
        columns = (
            [self.words] if self.phrases is self.words else [self.words, self.phrases]
        )
        loads = pa.array(
            [np.bincount(Tile.numbers(*self.pairs()))], pa.list_(pa.int64())
        )
        return pa.record_batch(
            {
                "ids": [_serialize_columns(*(col[keep_mask] for col in columns))],
                "loads": loads,
            }
        )

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the (phrase, next word) pairs whose word also ends a frequent phrase; only these can be frequent."""
        is_extendable = self._continues()
        return self.phrases[:-1][is_extendable], self.words[1:][is_extendable]

    def lengthened(self, pair_ids: np.ndarray) -> "Block":
        """Return a block with each phrase extended by one word, using ``pair_ids`` as the new phrase ids."""
        phrases = np.zeros_like(self.phrases)
        phrases[1:][self._continues()] = pair_ids
        return Block(self.words, phrases)

    def _continues(self) -> np.ndarray:
        return (self.phrases[:-1] > 0) & (self.phrases[1:] > 0)


class WordEncoder:
    """Encodes a ``split_words`` row as a block. Word keys have the form ``<lang>:<word>``."""

    def keys(self, row: pa.RecordBatch) -> pa.Array:
        return _deserialize_columns(row["vocabulary"][0])[0]

    def block(self, row: pa.RecordBatch, ids: np.ndarray) -> Block:
        words = np.append(0, ids)[_deserialize_int_arrays(row["slots"][0])[0]]
        return Block(words, words)


@dataclass(frozen=True)
class PairEncoder:
    """Extends a block's phrases by one word. Pair keys are ``phrase_id * radix + word_id``."""

    radix: int

    def keys(self, row: pa.RecordBatch) -> pa.Array:
        phrases, words = Block.unpacked(row["ids"][0]).pairs()
        return pa.array(phrases * self.radix + words)

    def block(self, row: pa.RecordBatch, ids: np.ndarray) -> Block:
        return Block.unpacked(row["ids"][0]).lengthened(ids)


BlockEncoder = WordEncoder | PairEncoder


def split_words(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Tokenize texts into single-``lang`` rows with ``n_words``, the ``vocabulary`` with counts, and ``slots``.

    ``slots`` is the dictionary-encoded text: index 0 marks a clause boundary and word indices start at 1.
    """
    for batch in batches:
        for lang in pc.unique(batch["lang"]).cast(pa.string()):
            texts = (
                batch["text"]
                .filter(pc.equal(batch["lang"], lang))
                .cast(pa.large_binary())
            )
            for row_slice in iter_slices(texts, block_bytes):
                normalized = b".".join(
                    [b"", *texts[row_slice].to_pylist(), b""]
                ).translate(_NORMALIZATION_TABLE)
                text = pa.array(
                    [normalized.replace(b".", b" . ").strip()], pa.large_binary()
                ).view(pa.large_string())
                tokens = pc.ascii_split_whitespace(text).flatten().dictionary_encode()
                indices = tokens.indices.to_numpy()
                keys = pc.binary_join_element_wise(
                    lang, tokens.dictionary[1:].cast(pa.string()), ":"
                )
                counts = np.bincount(indices)[1:]
                row = {
                    "lang": lang,
                    "n_words": counts.sum(),
                    "vocabulary": _serialize_columns(keys, counts),
                    "slots": _serialize_columns(indices),
                }
                yield pa.RecordBatch.from_pylist([row])


def list_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the ``key`` and ``count`` of every word in each ``split_words`` row."""
    for row in iter_rows(batches):
        keys, counts = _deserialize_columns(row["vocabulary"][0])
        yield pa.record_batch({"key": keys, "count": counts.cast(pa.int64())})


def encode_block(
    row: pa.RecordBatch, encoder: BlockEncoder, *dictionaries: pa.Table
) -> pa.RecordBatch:
    """Encode a row as its next block. Each frequent ``key`` has its ``id`` in exactly one of the dictionaries."""
    keys = encoder.keys(row)
    matched_ids = (
        table["id"].take(pc.index_in(keys, table["key"].cast(keys.type)))
        for table in dictionaries
    )
    return encoder.block(
        row, sum(ids.fill_null(0).to_numpy() for ids in matched_ids)
    ).as_row()


def count_tiles(
    batches: Iterator[pa.RecordBatch], stripes: Mapping[int, int]
) -> Iterator[pa.RecordBatch]:
    """Count each block's pairs, yielding a row per ``tile`` and ``stripe`` with its nonzero ``cells`` and counts.

    Cells are assigned round-robin to a tile's ``stripes``, so each stripe has the same density as the tile.
    """
    for row in iter_rows(batches):
        phrases, words = Block.unpacked(row["ids"][0]).pairs()
        rows = []
        for tile_id, pair_indices in _group_indices(Tile.numbers(phrases, words)):
            tile = Tile.numbered(tile_id)
            flat_indices = (
                (phrases[pair_indices] - tile.top) * tile.width
                + words[pair_indices]
                - tile.left
            )
            cells, counts = sum_cell_counts(
                flat_indices, None, tile.height * tile.width
            )
            offsets, stripe_ids = np.divmod(cells, stripes[tile_id])
            rows += [
                (tile_id, stripe_id, _serialize_columns(offsets[idx], counts[idx]))
                for stripe_id, idx in _group_indices(stripe_ids)
            ]
        if rows:
            yield pa.record_batch(
                list(map(pa.array, zip(*rows))), names=["tile", "stripe", "cells"]
            )


def sum_stripe(
    batches: Iterator[pa.RecordBatch],
    stripes: Mapping[int, int],
    radix: int,
    min_count: int,
) -> Iterator[pa.RecordBatch]:
    """Incrementally sum one stripe's ``count_tiles`` rows and yield the ``key`` and ``count`` of frequent pairs."""
    cells = counts = np.empty(0, np.int64)
    for batch in batches:
        tile_id = batch["tile"][0].as_py()
        stripe_id = batch["stripe"][0].as_py()
        tile = Tile.numbered(tile_id)
        cells, counts = map(
            np.concatenate,
            zip((cells, counts), *map(_deserialize_int_arrays, batch["cells"])),
        )
        cells, counts = sum_cell_counts(
            cells, counts, tile.height * tile.width // stripes[tile_id] + 1
        )
    is_frequent = counts >= min_count
    rows, columns = np.divmod(
        cells[is_frequent] * stripes[tile_id] + stripe_id, tile.width
    )
    yield pa.record_batch(
        {
            "key": (rows + tile.top) * radix + columns + tile.left,
            "count": counts[is_frequent],
        }
    )


def sum_cell_counts(
    cells: np.ndarray, counts: np.ndarray | None, num_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct cells and their summed counts.

    All cells must be less than ``num_cells``. If ``counts`` is None, each occurrence counts as 1.
    """
    if num_cells <= _CELLS_PER_PAIR * len(cells):
        totals = np.bincount(cells, counts)
        nonzero_cells = np.flatnonzero(totals)
        return nonzero_cells, totals[nonzero_cells].astype(np.int64)
    if counts is None:
        return np.unique(cells, return_counts=True)
    order = np.argsort(cells)
    starts = np.flatnonzero(np.diff(cells[order], prepend=-1))
    return cells[order[starts]], np.add.reduceat(counts[order], starts)


def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each row as a single-row batch."""
    return (batch.slice(i, 1) for batch in batches for i in range(len(batch)))


def _group_indices(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct key with the indices where it occurs."""
    order = np.argsort(_downcast(keys), kind="stable")
    starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    return zip(keys[order[starts]].tolist(), np.split(order, starts[1:]))


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def _serialize_columns(*columns: np.ndarray | pa.Array) -> bytes:
    """Serialize equal-length columns as a compressed Arrow IPC stream."""
    arrays = [
        _downcast(column) if isinstance(column, np.ndarray) else column
        for column in columns
    ]
    batch = pa.record_batch(arrays, names=[""] * len(arrays))
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _deserialize_columns(data: pa.Scalar) -> list[pa.Array]:
    reader = pa.ipc.open_stream(
        data.as_py(), options=pa.ipc.IpcReadOptions(use_threads=False)
    )
    return reader.read_next_batch().columns


def _deserialize_int_arrays(data: pa.Scalar) -> list[np.ndarray]:
    return [column.to_numpy().astype(np.int64) for column in _deserialize_columns(data)]


pickle_module_by_value(__name__)
