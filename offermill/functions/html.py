"""Extract selected elements from an HTML column.

Spark's XPath functions reject real-world markup and its regular expressions cannot handle nesting,
so this step runs in a Python UDF on Arrow batches. It returns raw strings only: trimming, casting and
validation are done in Spark expressions.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType
from pyspark.sql.pandas.types import to_arrow_type

from offermill.functions.html_batch import PageBatch, expand_ranges
from offermill.session import pickle_module_by_value

# Parsing uses about ten times the input size in memory, so each batch is processed in slices.
_SLICE_BYTES = 6_000_000


@dataclass(frozen=True)
class Selector:
    """Specifies which elements to match and what to extract from them.

    tag: the tag name. Inside ``fields``, None refers to the enclosing match itself.
    css_class: a single class matches any element that has it; multiple classes must equal the whole class list.
    attribute: extract this attribute instead of the element's text.
    having: match only elements that have this attribute.
    many: return all matches in document order instead of the first.
    fields: return a struct, with each field extracted from the first matching descendant.
    """

    tag: str | None = None
    css_class: str = ""
    attribute: str | None = None
    having: str | None = None
    many: bool = False
    fields: Mapping[str, "Selector"] = field(default_factory=dict)

    def accepts(self, attributes: Mapping[str, str]) -> bool:
        """Check whether an element's attributes match this selector. The tag name is not checked."""
        if self.having and self.having not in attributes:
            return False
        expected = self.css_class.split()
        actual = attributes.get("class", "").split()
        return not expected or (
            expected[0] in actual if len(expected) == 1 else expected == actual
        )

    def spark_type(self) -> DataType:
        """Return the Spark data type of this selector's result."""
        struct_fields = [
            StructField(name, child.spark_type()) for name, child in self.fields.items()
        ]
        element_type = StructType(struct_fields) if struct_fields else StringType()
        return ArrayType(element_type) if self.many else element_type


Profile = Mapping[str, Selector]


def profile_from_dict(settings: Mapping[str, Mapping]) -> dict[str, Selector]:
    """Build selectors from parsed JSON or TOML, whose keys are the attributes of ``Selector``."""
    return {
        name: Selector(**{**spec, "fields": profile_from_dict(spec.get("fields", {}))})
        for name, spec in settings.items()
    }


def select_elements(html: Column, profile: Profile) -> Column:
    """Parse HTML into a struct with one field per selector; null HTML is treated as an empty page.

    An element's text includes its descendants, with entities decoded and no trimming. Comments, scripts and
    styles contribute neither text nor elements. An end tag closes all open elements back to its start tag,
    unmatched end tags are ignored, and any remaining elements are closed at the end of the page.
    """
    if untagged := [name for name, selector in profile.items() if selector.tag is None]:
        raise ValueError(f"these selectors need a tag: {', '.join(untagged)}")
    result_type = Selector(fields=profile).spark_type()

    @F.arrow_udf(result_type)
    def select_elements(bodies: pa.Array) -> pa.Array:
        slice_bounds = np.linspace(
            0, len(bodies), bodies.nbytes // _SLICE_BYTES + 2, dtype=int
        )
        slices = [
            _read_pages(bodies[start:stop], profile)
            for start, stop in pairwise(slice_bounds)
        ]
        return pa.concat_arrays(slices).cast(to_arrow_type(result_type))

    return select_elements(F.make_valid_utf8(html))


def _read_pages(bodies: pa.Array, profile: Profile) -> pa.Array:
    pages = PageBatch(bodies)
    values = [
        _read_between(pages, selector, pages.bounds[:-1], pages.bounds[1:])
        for selector in profile.values()
    ]
    return pa.StructArray.from_arrays(values, list(profile))


def _read_between(
    pages: PageBatch, selector: Selector, starts: np.ndarray, stops: np.ndarray
) -> pa.Array:
    """Apply a selector to each ``[start, stop)`` range of tag indices."""
    longest_class = max(selector.css_class.split(), key=len, default="")
    elements, attributes = pages.find(selector.tag, longest_class, selector.accepts)
    lower = np.searchsorted(elements, starts)
    upper = np.searchsorted(elements, np.maximum(starts, stops))
    offsets, match_indices = expand_ranges(
        lower, upper if selector.many else np.minimum(upper, lower + 1)
    )
    values = _read_elements(
        pages, selector, elements[match_indices], attributes[match_indices]
    )
    if selector.many:
        return pa.LargeListArray.from_arrays(offsets, values)
    return values.take(pa.array(offsets[:-1], mask=lower == upper))


def _read_elements(
    pages: PageBatch, selector: Selector, elements: np.ndarray, attributes: np.ndarray
) -> pa.Array:
    """Extract each element's nested fields, attribute value or text, as specified by the selector."""

    def read_field(child: Selector) -> pa.Array:
        if child.tag is None:
            return _read_elements(pages, child, elements, attributes)
        return _read_between(pages, child, elements + 1, pages.ends(elements))

    if selector.fields:
        return pa.StructArray.from_arrays(
            map(read_field, selector.fields.values()), list(selector.fields)
        )
    if selector.attribute:
        return pa.array(
            [attrs.get(selector.attribute) for attrs in attributes], pa.large_string()
        )
    return pages.texts(elements)


pickle_module_by_value(__name__)
