"""Strict, typed access to JSON text through Spark's VARIANT type.

``from_json`` would coerce "5" to a number and return partial results for truncated documents. A variant
preserves each value's type and distinguishes a JSON null from a missing key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offermill.functions.columns import evaluate_once, let

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_TOKEN = _STRING + r'|[{}\[\],]|[^"{}\[\],]++'


def with_json(
    df: DataFrame, output_col: str, text: Column | str, parsed: Column | None = None
) -> DataFrame:
    """Add ``output_col`` with the first JSON value in ``text`` as a variant, or null. Intended for validated input.

    For duplicate keys, the last value is kept. Spark only supports this via a session config, which this enables.

    parsed: previously parsed values. Rows where it is not null reuse it instead of parsing ``text`` again.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    value = F.try_parse_json(text)
    return df.withColumn(
        output_col,
        evaluate_once(value if parsed is None else F.coalesce(parsed, value)),
    )


def with_json_object(df: DataFrame, output_col: str, text: Column) -> DataFrame:
    """Add ``output_col`` with ``text`` as a variant if it is exactly one JSON object, otherwise null.

    ``text`` is evaluated several times, so it should be cheap.
    """
    # Spark stops parsing after the first value. To detect trailing content, wrap the text in an array with
    # its hash as a sentinel: anything after the first value either fails to parse or displaces the sentinel.
    sentinel = F.xxhash64(text)
    starts_with_brace = text.startswith("{") | text.rlike(r"^\s+\{")
    wrapped = F.when(
        starts_with_brace,
        F.concat(F.lit("["), text, F.lit(","), sentinel.cast("string"), F.lit("]")),
    )
    is_valid = F.try_variant_get(output_col, "$[1]", "bigint") == sentinel
    return with_json(df, output_col, wrapped).withColumn(
        output_col, evaluate_once(F.when(is_valid, value_at(output_col, "$[0]")))
    )


def value_at(document: Column | str, path: str) -> Column:
    """Return the variant at ``path``. Only a missing path yields SQL null; a JSON null is returned as a value."""
    return F.try_variant_get(document, path, "variant")


def array_at(document: Column | str, path: str) -> Column:
    """Return the elements of the array at ``path``, or null for any other type."""
    return F.try_variant_get(document, path, "array<variant>")


def string_at(document: Column | str, path: str) -> Column:
    """Return the JSON string at ``path``, or null if it is missing or of another type."""
    # Cast via binary as a type check: any variant casts to string, but only strings cast to binary.
    return F.try_variant_get(document, path, "binary").cast("string")


def integer_at(document: Column | str, path: str) -> Column:
    """Return the JSON number at ``path`` if it fits in 64 bits and has no decimal point or exponent, otherwise null."""
    value = value_at(document, path)
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def number_at(document: Column | str, path: str) -> Column:
    """Return the JSON number at ``path`` as a double, or null if it is missing or of another type."""
    value = value_at(document, path)
    return F.when(
        ~F.schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast("double")
    )


def members(document: Column) -> Column:
    """Return an object's keys and values as a map, or null for any other type."""
    return document.try_cast("map<string,variant>")


def to_json_object(*columns: Column | str) -> Column:
    """Serialize the columns as one JSON object, including null fields."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})


def drop_json_keys(document: Column, text: Column, keys: Sequence[str]) -> Column:
    """Remove top-level ``keys`` from the source ``text`` of a parsed object, preserving other members verbatim."""

    def should_keep(member: Column) -> Column:
        key = string_at(F.try_parse_json(F.regexp_extract(member, _STRING, 0)), "$")
        return ~key.isin(*keys)

    has_any_key = F.coalesce(
        *(value_at(document, f"$.{key}") for key in keys)
    ).isNotNull()
    remaining_members = F.filter(
        let(F.regexp_extract_all(text, F.lit(_TOKEN), 0), _split_members), should_keep
    )
    return F.when(
        has_any_key,
        F.concat(F.lit("{"), F.array_join(remaining_members, ","), F.lit("}")),
    ).otherwise(text)


def merge_json_objects(left: Column, right: Column) -> Column:
    """Merge the output of ``to_json_object`` with a valid JSON object without parsing. Keys must not overlap."""
    right_members = F.substr(right, F.instr(right, "{") + 1)
    merged = F.concat(F.left(left, F.length(left) - 1), F.lit(","), right_members)
    return F.when(right.rlike(r"^\s*\{\s*\}"), left).otherwise(merged)


def _split_members(tokens: Column) -> Column:
    """Split an object's tokens at top-level braces and commas, returning one string per member."""

    def scan_token(state: Column, index: Column) -> Column:
        token, depth = tokens[index], state["depth"]
        next_depth = depth + F.when(token.isin("{", "["), 1).when(
            token.isin("}", "]"), -1
        ).otherwise(0)
        is_boundary = (depth + next_depth == 1) | ((depth == 1) & (token == ","))
        boundaries = F.when(
            is_boundary, F.array_append(state["cuts"], index)
        ).otherwise(state["cuts"])
        return F.struct(next_depth.alias("depth"), boundaries.alias("cuts"))

    def build_members(state: Column) -> Column:
        starts, ends = (
            F.slice(state["cuts"], offset, F.size(state["cuts"]) - 1)
            for offset in (1, 2)
        )
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.array_join(
                F.slice(tokens, start + 2, end - start - 1), ""
            ),
        )

    initial_state = F.struct(
        F.lit(0).alias("depth"), F.array().cast("array<int>").alias("cuts")
    )
    return F.aggregate(
        F.sequence(F.lit(0), F.size(tokens) - 1),
        initial_state,
        scan_token,
        build_members,
    )
