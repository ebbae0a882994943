"""Path profiling and diffing for arbitrarily nested JSON documents.

Spark has no recursive expressions. Exploding a variant level by level works, but copies every subtree at
every level, loses precision on long numbers, and is slower than this traversal over Arrow batches.

A document is treated as unparseable if it is not a JSON object, is nested many thousands of levels deep,
or contains a number with an exponent of more than 18 digits.
"""

import json
from collections import Counter, defaultdict
from collections.abc import Iterator
from decimal import Decimal
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from offermill.session import pickle_module_by_value

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    Decimal: "number",
    bool: "boolean",
    type(None): "null",
}

_PATH_COUNTS = pa.schema(
    {"path": pa.string(), "json_type": pa.string()}
    | dict.fromkeys(
        ("occurrences", "records", "first", "last", "unreadable_id"), pa.int64()
    )
)


def path_counts(documents: DataFrame) -> DataFrame:
    """Compute partial counts of JSON paths, e.g. '$.params[].id', from ``record_id``, ``doc`` and integer ``time``.

    Each batch emits one row per ``path`` and ``json_type``, with ``occurrences``, ``records``, and the ``first`` and
    ``last`` time seen. An unparseable document emits a row with only ``unreadable_id`` set.
    """

    def count_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            occurrences, times_by_key, rows = Counter(), defaultdict(list), []
            for record_id, text, time in zip(*batch.to_pydict().values()):
                document = _parse_object(text)
                if document is None:
                    rows.append((*[None] * 6, record_id))
                group_keys = [node[:2] for node in _walk_values(document or {}, "{}[]")]
                occurrences.update(group_keys)
                for key in set(group_keys):
                    times_by_key[key].append(time)
            rows += [
                (*key, occurrences[key], len(times), min(times), max(times), None)
                for key, times in times_by_key.items()
            ]
            yield pa.RecordBatch.from_struct_array(
                pa.array(rows, pa.struct(_PATH_COUNTS))
            )

    return documents.select("record_id", "doc", "time").mapInArrow(
        count_paths, from_arrow_schema(_PATH_COUNTS)
    )


def changed_leaves(before: Column, after: Column) -> Column:
    """Diff the leaves of two documents into an array of ``path`` and ``change`` ('added', 'removed', 'changed').

    Paths look like '$.ad.images[2]'. Numbers are compared exactly. Returns null if either document is unparseable.
    """
    return_type = pa.list_(pa.struct({"path": pa.string(), "change": pa.string()}))

    def parse_leaves(text: str) -> dict[str, tuple] | None:
        document = _parse_object(text)
        nodes = _walk_values(document, "{}[{}]")
        return document and {
            path: (json_type, value)
            for path, json_type, value in nodes
            if json_type not in ("object", "array")
        }

    def diff_leaves(
        old: dict[str, tuple] | None, new: dict[str, tuple] | None
    ) -> list[tuple] | None:
        if old is None or new is None:
            return None
        paths = sorted(
            path for path in old.keys() | new.keys() if old.get(path) != new.get(path)
        )
        return [
            (
                path,
                "added" if path not in old else "changed" if path in new else "removed",
            )
            for path in paths
        ]

    @F.arrow_udf("array<struct<path: string, change: string>>")
    def changed_leaves(old_texts: pa.Array, new_texts: pa.Array) -> pa.Array:
        # Cache the last parse: one row's new document is usually the next row's old document.
        cached_parse = lru_cache(maxsize=1)(parse_leaves)
        return pa.array(
            map(
                diff_leaves,
                map(cached_parse, old_texts.to_pylist()),
                map(cached_parse, new_texts.to_pylist()),
            ),
            return_type,
        )

    return changed_leaves(before, after)


def _parse_object(text: str) -> dict | None:
    try:
        document = json.loads(
            text, parse_int=Decimal, parse_float=Decimal, parse_constant=Decimal
        )
    except (ValueError, ArithmeticError, RecursionError):
        return None
    return document if isinstance(document, dict) else None


def _walk_values(
    document: dict, array_path_format: str
) -> Iterator[tuple[str, str, object]]:
    """Yield the path, JSON type and value of every node below the root, breadth-first."""
    containers = [("$", document)]
    for parent_path, container in containers:
        is_object = isinstance(container, dict)
        for key, value in container.items() if is_object else enumerate(container):
            path = (
                f"{parent_path}.{key}"
                if is_object
                else array_path_format.format(parent_path, key)
            )
            if not path.isascii():
                # JSON allows unpaired surrogates, which cannot be encoded as UTF-8.
                path = path.encode(errors="replace").decode()
            json_type = _JSON_TYPES[type(value)]
            if json_type in ("object", "array"):
                containers.append((path, value))
            yield path, json_type, value


pickle_module_by_value(__name__)
