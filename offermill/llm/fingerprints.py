"""Order MinHash fingerprints, which unlike shingle sets are sensitive to reordered and repeated passages.

Each signature entry selects the smallest few k-mers under its own random permutation, sorts them by text
position and hashes the tuple. Repeated k-mers are first numbered by occurrence, so they count as distinct elements
(Marçais et al., "Locality-sensitive hashing for the edit distance", 2019).

The permutations are rotations of a single hash ring. Each is uniformly random on its own, and together they
cost one sort plus one binary search per entry. Only column expressions are used, so there is no shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offermill.functions.columns import constant_array, count_below, let

WORDS = r"\s+"
CHARACTERS = ""

# Excludes whitespace and scripts written without spaces: Thai, Lao, Tibetan, Burmese, Khmer, kana and Han.
_IN_WORD = (
    r"[^\s\x{0E00}-\x{109F}\x{1780}-\x{17FF}\x{3000}-\x{9FFF}\x{20000}-\x{3FFFF}]"
)
_WORD_OR_CHARACTER = rf"(?<!{_IN_WORD}){_IN_WORD}{{1,64}}+(?!{_IN_WORD})|\S"


def fingerprint_documents(docs: DataFrame, **options) -> DataFrame:
    """Add the ``order_minhash`` of each full text as ``signature``, and its hex encoding as ``fingerprint``.

    Signatures depend only on the text, so identical texts and duplicate rows get the same one regardless of id.
    Empty input returns no rows. Existing columns with either name are overwritten; all others are preserved.
    """
    with_signature = docs.withColumn(
        "signature", order_minhash(F.col("text"), **options)
    )
    return with_signature.withColumn("fingerprint", to_hex(F.col("signature")))


def order_minhash(
    text: Column,
    *,
    k: int = 2,
    tuple_size: int = 2,
    entries: int = 64,
    split: str | None = None,
) -> Column:
    """Compute the Order MinHash signature of a text as an array of ``entries`` integers.

    k: the number of tokens per k-mer.
    tuple_size: the number of k-mers whose order each entry encodes. A value of 1 gives weighted MinHash.
    split: the token delimiter pattern, such as ``WORDS`` or ``CHARACTERS``. By default tokens are words, falling
        back to characters for scripts without spaces and for unbroken runs of more than 64 characters.

    A text with fewer than ``k`` tokens is a single k-mer. Null, empty and blank texts have the same signature.
    Runs in O(n log n) time, even for a text that repeats a single word.
    """
    if min(k, tuple_size, entries) < 1:
        raise ValueError("k, tuple_size and entries must be positive")
    origins = constant_array(
        [entry * 2**64 // entries - 2**63 for entry in range(entries)], "bigint"
    )

    def build_sorted_kmers(tokens: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(tokens) - k, F.lit(0)))
        kmers = F.transform(
            starts,
            lambda pos: _pack_pair(
                F.hash(*(F.get(tokens, pos + offset) for offset in range(k))), pos
            ),
        )
        return F.sort_array(kmers)

    def select_ordered_tuple(ring: Column, start: Column) -> Column:
        selected = F.array(
            *(ring[(start + offset) % F.size(ring)] for offset in range(tuple_size))
        )
        return F.transform(
            F.sort_array(
                F.transform(
                    selected, lambda pair: _pack_pair(_low_bits(pair), _high_bits(pair))
                )
            ),
            _low_bits,
        )

    def build_signature(ring: Column) -> Column:
        starts = F.transform(origins, lambda origin: count_below(ring, origin))
        return F.transform(
            starts,
            lambda start, entry: F.hash(entry, select_ordered_tuple(ring, start)),
        )

    tokens = _tokenize(F.coalesce(text, F.lit("")), split)
    return let(let(let(tokens, build_sorted_kmers), _build_hash_ring), build_signature)


def likeness(left: Column, right: Column) -> Column:
    """Return the fraction of matching signature entries: 1 for identical texts, decreasing with edit distance."""
    matches = F.zip_with(left, right, lambda x, y: x == y)
    return F.size(F.array_remove(matches, False)) / F.size(left)


def to_hex(signature: Column) -> Column:
    """Encode a signature as a string with eight hex digits per entry."""
    return F.lower(
        F.array_join(
            F.transform(
                signature, lambda entry: F.lpad(F.hex(_low_bits(entry)), 8, "0")
            ),
            "",
        )
    )


def _tokenize(text: Column, split: str | None) -> Column:
    if split is None:
        return F.regexp_extract_all(text, F.lit(_WORD_OR_CHARACTER), 0)
    return F.array_remove(F.split(text, split), "")


def _build_hash_ring(kmers: Column) -> Column:
    """Convert sorted (k-mer, position) pairs to sorted (hash(k-mer, occurrence), position) pairs."""

    def hash_occurrence(pair: Column, index: Column) -> Column:
        is_repeat = _high_bits(F.get(kmers, index - 1)) == _high_bits(pair)
        occurrence = F.when(
            is_repeat, index - count_below(kmers, pair - _low_bits(pair))
        ).otherwise(0)
        return _pack_pair(F.hash(_high_bits(pair), occurrence), pair)

    return F.sort_array(F.transform(kmers, hash_occurrence))


def _pack_pair(high: Column, low: Column) -> Column:
    """Pack two 32-bit values into one bigint, which sorts much faster than a struct."""
    return F.shiftleft(high.cast("bigint"), 32).bitwiseOR(_low_bits(low))


def _high_bits(pair: Column) -> Column:
    return F.shiftright(pair, 32)


def _low_bits(pair: Column) -> Column:
    return pair.bitwiseAND(2**32 - 1)
