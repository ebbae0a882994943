"""Packs documents into training sequences of several allowed lengths, using best-fit decreasing.

A document is split into chunks only if it exceeds the maximum length. Each chunk goes into the open sequence
with the tightest fit. If none has room, a new sequence is opened at the length with the lowest cost per token.
Finally, every sequence is resized to the cheapest length that fits its contents (based on Kang and Park,
"Algorithms for the variable sized bin packing problem", 2003).

Chunks are hash-partitioned into pools of bounded size, which are packed independently. Each pool has the same
length distribution as the corpus, so the result is nearly as efficient as global packing.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Iterable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tiktoken import Encoding

from offermill.llm.corpus import ROW_KEY, row_key
from offermill.llm.tokens import token_count, token_ids
from offermill.operators.fanout import explode_range
from offermill.operators.skew import lookup, materialize_and_measure
from offermill.session import materialize, pickle_module_by_value

_CHUNK_COLUMNS = ["doc_id", "text_hash", "start", "n_tokens"]
_PLACEMENT_SCHEMA = "sequence_id bigint, capacity bigint, n_used bigint, offset bigint"


def training_costs(
    lengths: Iterable[int], *, overhead: float = 64, attention_span: float = 49_152
) -> dict[int, float]:
    """Return the cost in tokens of each sequence length: a fixed ``overhead``, the length, and an attention term.

    The attention term is quadratic in the length and equals the linear term at ``attention_span``.
    """
    return {
        length: overhead + length * (1 + length / attention_span) for length in lengths
    }


DEFAULT_COSTS = training_costs((512, 1024, 2048, 4096, 8192))


def pack_documents(
    docs: DataFrame,
    encoding: Encoding,
    *,
    costs: Mapping[int, float] = DEFAULT_COSTS,
    pool_size: int = 20_000,
) -> DataFrame:
    """Assign every token, including an EOS token appended to each document, to exactly one sequence.

    costs: maps each allowed sequence length to the cost of one sequence.
    pool_size: the approximate number of chunks packed together in one task.

    Returns one row per chunk: ``sequence_id``, the sequence's ``capacity`` and ``n_used`` tokens, the chunk's
    ``offset`` in the sequence, ``doc_id``, ``text_hash``, the chunk's ``start`` in the document, and ``n_tokens``.

    Null and empty texts produce no chunks. Null ids and duplicate rows are packed normally. Chunks of equal length
    are ordered by id, and ties between sequences go to the oldest or shortest, so the result does not depend on
    input partitioning. Empty input yields empty output. Other columns are ignored.
    """
    if not costs or min(costs) < 1:
        raise ValueError("at least one positive sequence length must be permitted")
    costs, max_length = dict(sorted(costs.items())), max(costs)
    doc_lengths = docs.select(
        "doc_id", *row_key(), (token_count(F.col("text"), encoding) + 1).alias("length")
    )
    # Salt duplicate rows with an index so they do not all hash to the same pool.
    row_counts = (
        doc_lengths.filter(F.col("length") > 1)
        .groupBy("doc_id", "text_hash", "length")
        .count()
    )
    chunks = materialize(
        explode_range(row_counts, "repeat", 1, F.col("count"))
        .withColumn(
            "start",
            F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(max_length))),
        )
        .withColumn(
            "n_tokens", F.least(F.col("length") - F.col("start"), F.lit(max_length))
        )
        .select(*_CHUNK_COLUMNS, "repeat")
    )
    num_pools = max(1, math.ceil(chunks.count() / pool_size))

    def pack_pool(pool: pa.Table) -> pa.Table:
        sorted_chunks = pool.sort_by(
            [
                ("n_tokens", "descending"),
                *((name, "ascending") for name in _CHUNK_COLUMNS),
            ]
        )
        sequence_ids, offsets, used = map(
            np.array, _best_fit_decreasing(sorted_chunks["n_tokens"].to_pylist(), costs)
        )
        capacities = np.array(
            [
                min((length for length in costs if length >= n_used), key=costs.get)
                for n_used in used
            ]
        )
        placements = {
            "sequence_id": sequence_ids * num_pools + pool["pool"][0].as_py(),
            "capacity": capacities[sequence_ids],
            "n_used": used[sequence_ids],
            "offset": offsets,
        }
        return pa.table(
            placements | {name: sorted_chunks[name] for name in _CHUNK_COLUMNS}
        )

    schema = StructType(
        [*StructType.fromDDL(_PLACEMENT_SCHEMA), *chunks.select(*_CHUNK_COLUMNS).schema]
    )
    pooled = chunks.withColumn(
        "pool", F.pmod(F.xxhash64(*_CHUNK_COLUMNS, "repeat"), F.lit(num_pools))
    )
    return pooled.groupBy("pool").applyInArrow(pack_pool, schema)


def build_sequences(
    chunks: DataFrame, docs: DataFrame, encoding: Encoding
) -> DataFrame:
    """Build token sequences from the ``pack_documents`` output for ``docs``.

    Returns ``sequence_id``, ``tokens``, ``doc_ids`` and ``lengths`` (the chunk lengths, for the attention mask).
    The first id beyond the vocabulary is both the EOS token and the padding that fills a sequence to capacity.
    Duplicate rows are tokenized once and the result is reused for all their placements.
    """
    eos_token = F.lit(encoding.n_vocab)
    placements, key_stats = materialize_and_measure(
        chunks.withColumn("id_hash", F.xxhash64("doc_id")), ROW_KEY
    )
    spans = placements.groupBy(*ROW_KEY).agg(
        F.collect_set(F.struct("start", "n_tokens")).alias("cuts")
    )
    texts = docs.select(*row_key(), "text").dropDuplicates(ROW_KEY).join(spans, ROW_KEY)
    encoded = texts.withColumn(
        "ids", F.array_append(token_ids(F.col("text"), encoding), eos_token)
    )
    slices = F.transform(
        "cuts",
        lambda span: span.withField(
            "ids", F.slice("ids", span["start"] + 1, span["n_tokens"])
        ),
    )
    encoded_chunks = lookup(
        placements,
        encoded.select(*ROW_KEY, F.inline(slices)),
        [*ROW_KEY, "start", "n_tokens"],
        load=key_stats,
    )
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "n_tokens", "ids"))
    )
    sequences = encoded_chunks.groupBy("sequence_id", "capacity", "n_used").agg(
        sorted_chunks.alias("parts")
    )
    padding = F.array_repeat(
        eos_token, (F.col("capacity") - F.col("n_used")).cast("int")
    )
    return sequences.select(
        "sequence_id",
        F.concat(F.flatten("parts.ids"), padding).alias("tokens"),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.n_tokens").alias("lengths"),
    )


def _best_fit_decreasing(
    chunk_lengths: list[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Return each chunk's sequence id and offset, and the number of tokens used in each sequence.

    ``chunk_lengths`` must be sorted in descending order.
    """
    sequence_ids, offsets, used, open_sequences, remaining = (
        [],
        [],
        [],
        [],
        sum(chunk_lengths),
    )
    for n_tokens in chunk_lengths:
        best_fit = bisect_left(open_sequences, (n_tokens, 0))
        if best_fit < len(open_sequences):
            free_space, sequence_id = open_sequences.pop(best_fit)
        else:
            # When computing cost per token, ignore capacity that the remaining chunks cannot fill.
            free_space = min(
                (size for size in costs if size >= n_tokens),
                key=lambda size: costs[size] / min(size, remaining),
            )
            sequence_id = len(used)
            used.append(0)
        sequence_ids.append(sequence_id)
        offsets.append(used[sequence_id])
        used[sequence_id] += n_tokens
        remaining -= n_tokens
        if free_space > n_tokens:
            insort(open_sequences, (free_space - n_tokens, sequence_id))
    return sequence_ids, offsets, used


pickle_module_by_value(__name__)
