"""Runs Python over a text column in slices, so that a task's memory does not depend on the batch size."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from offermill.session import pickle_module_by_value

_SLICE_BYTES = 2**21


def sanitize_utf8(text: Column) -> Column:
    """The text as Python can decode it: null is empty, and broken UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def iter_slices(texts: pa.Array, slice_bytes: int = _SLICE_BYTES) -> Iterator[slice]:
    """Consecutive ranges of rows with about so many bytes of whole texts each."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    cuts = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // slice_bytes)) + 1
    return (
        slice(start, stop) for start, stop in pairwise([0, *cuts.tolist(), len(texts)])
    )


def map_texts(
    function: Callable[[pa.Array], pa.Array], text: Column, result: pa.DataType
) -> Column:
    """Apply a function of an Arrow array of ``readable`` texts, which gives one value per text."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(texts[rows]).cast(result) for rows in iter_slices(texts)]
        )

    apply.__name__ = function.__name__
    # Otherwise the optimizer copies the call into filters on its result, and runs it twice.
    return F.arrow_udf(apply, from_arrow_type(result)).asNondeterministic()(
        sanitize_utf8(text)
    )


pickle_module_by_value(__name__)
