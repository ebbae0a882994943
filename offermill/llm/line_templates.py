"""Removes boilerplate lines, including those whose dates, counters or names vary between pages.

Lines are parsed like log messages, using a fixed-depth parse tree (He et al., "Drain", 2017):

1. Obvious variables (tokens containing a digit, ``@`` or ``://``) are masked as ``<*>``. Each distinct masked line
   is a ``form``, identified by its hash.
2. Each line is assigned to a leaf by its token count and leading tokens.
3. Within a leaf, each line is clustered with the first similar line in hash order. If that cluster is too small to
   count as recurring, the line is reassigned to the first recurring cluster with a similar representative. The
   template has ``<*>`` wherever the lines of a cluster differ.

Drain processes lines sequentially and compares each with every cluster in its leaf. To avoid depending on input order
or loading a whole leaf into one task, this implementation uses blocking. A line that allows k differences is split
into k + 1 token groups, each hashed to a blocking key (``run``), so similar lines share at least one block. Blocks are
searched in hash order, in batches of growing size, until no earlier match can remain. This avoids all-pairs comparison
within large templates. Lines in oversized blocks are paired by their rarest tokens instead (prefix filtering), which
finds the same matches with few false candidates.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offermill.functions.columns import evaluate_once, let
from offermill.llm.corpus import ROW_KEY, to_keyed_rows, row_key
from offermill.operators.skew import (
    KeyDistribution,
    lookup,
    lookup_small,
    estimate_broadcast_bytes,
    measure_keys,
    prune_by_keys,
)
from offermill.session import materialize

WILDCARD = "<*>"

_VALUE = r"(?<!\S)\S*?(?:[0-9@]|://)\S*+"
# Most prose lines have no variables and only single spaces, so they can skip the slow regex replacements.
_NEEDS_REWRITING = r"[\t-\r/-9@]"

# Approximate number of lines per block searched in the first batch, and the growth factor for later batches.
_FIRST_WAVE, _WAVE_GROWTH = 4, 16
_LINES_PER_TASK = 20_000

# A block with more lines than this may hold dissimilar lines that only share common tokens.
_CROWDED_RUN = 64

_Store = Callable[[DataFrame], DataFrame]
_Match = Callable[..., DataFrame]


@dataclass(frozen=True)
class TemplateConfig:
    """Thresholds for clustering lines into templates and classifying templates as boilerplate.

    min_documents: the minimum number of distinct texts containing a template. Exact duplicates count once.
    leading_tokens: the number of tokens at the start of a line that must match exactly.
    similarity: the minimum fraction of token positions at which two lines must match.
    passage_tokens: lines with more tokens than this are passages, which rarely repeat by chance.
    min_passage_documents: a lower distinct-text threshold for passages; None disables it.
    """

    min_documents: int = 5
    leading_tokens: int = 2
    similarity: float = 0.75
    passage_tokens: int = 50
    min_passage_documents: int | None = 2

    def needed_texts(self, token_count: Column) -> Column:
        """Return the minimum number of distinct texts for a line of this length to count as recurring."""
        passage_min = F.when(
            token_count > self.passage_tokens,
            F.lit(self.min_passage_documents).cast("int"),
        )
        return F.least(passage_min, F.lit(self.min_documents))

    def allowed_differences(self, tokens: Column) -> Column:
        """Return the maximum Hamming distance between ``tokens`` and the tokens of a similar line."""
        return F.floor(F.size(tokens) * (1 - self.similarity) + 1e-9).cast("int")


def drop_template_lines(
    docs: DataFrame,
    rules: TemplateConfig = TemplateConfig(),
    *,
    keep_first: bool = False,
) -> DataFrame:
    """Remove lines matching recurring templates from ``text`` and list their zero-based indices in ``dropped_lines``.

    A passage is kept in the document with the smallest id and its exact duplicates, so it is never removed from the
    corpus entirely. ``keep_first`` extends this to shorter lines. Null ids sort last; ties are broken by text hash.

    Lines are split on line feeds and have no length limit. Blank lines are kept, as are lines that occur in too few
    distinct texts, regardless of their total count. Every row is returned: a null text stays null, and a text with
    all lines removed becomes empty. Identical texts and duplicate rows get identical results. Empty input yields
    empty output. An existing ``dropped_lines`` column is overwritten; all other columns are preserved.
    """
    lines, _, _ = _assign_templates(docs, rules)
    should_keep = (F.col("text_hash") == F.col("first_text")) & (
        F.col("is_passage") | F.lit(keep_first)
    )
    lines_to_drop = lookup(lines, _filter_recurring(lines), ["template_id"]).filter(
        ~should_keep
    )
    dropped = lines_to_drop.groupBy(*ROW_KEY).agg(
        F.sort_array(F.collect_set("line_no")).alias("numbers")
    )

    def rebuild_text(text_lines: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(text_lines) - 1), "numbers"
        )
        return F.array_join(
            F.transform(retained_indices, lambda index: text_lines[index]), "\n"
        )

    text = F.when(F.col("numbers").isNull(), F.col("row.text")).otherwise(
        let(F.split("row.text", "\n"), rebuild_text)
    )
    row = (
        F.col("row")
        .withField("text", text)
        .withField("dropped_lines", F.coalesce("numbers", F.array()))
    )
    # A shuffle hash join built on the small line-number table avoids sorting the texts.
    joined = to_keyed_rows(docs).join(dropped.hint("shuffle_hash"), ROW_KEY, "left")
    return joined.select(evaluate_once(row).alias("row")).select("row.*")


def find_recurring_templates(
    docs: DataFrame, rules: TemplateConfig = TemplateConfig()
) -> DataFrame:
    """Return the templates that ``drop_template_lines`` removes.

    The output columns are ``template_id``, ``template``, ``n_texts`` and ``n_lines``.
    """
    lines, forms, assignments = _assign_templates(docs, rules)
    diff_positions = assignments.select(
        "template_id", F.explode("differences").alias("place")
    )
    wildcard_positions = diff_positions.groupBy("template_id").agg(
        F.collect_set("place").alias("places")
    )
    masked = F.transform(
        "tokens",
        lambda token, pos: F.when(F.array_contains("places", pos), WILDCARD).otherwise(
            token
        ),
    )
    return (
        _filter_recurring(lines)
        .join(forms.select(F.col("form").alias("template_id"), "tokens"), "template_id")
        .join(wildcard_positions, "template_id", "left")
        .select(
            "template_id",
            F.array_join(masked, " ").alias("template"),
            "n_texts",
            "n_lines",
        )
    )


def _assign_templates(
    docs: DataFrame, rules: TemplateConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return candidate lines with their ``template_id``, their distinct forms, and the form-to-template assignments."""
    parsed = _parse_lines(docs, rules)
    # A leaf with too few lines cannot hold a recurring template. This prunes most prose before any text is shuffled.
    frequent_leaves = materialize(
        parsed.groupBy("leaf", "needed")
        .count()
        .filter(F.col("count") >= F.col("needed"))
        .select("leaf")
    )
    lines = materialize(
        prune_by_keys(
            parsed, frequent_leaves, measure_keys(frequent_leaves, ["leaf"])
        ).withColumn("form", F.xxhash64("masked"))
    )
    form_stats = measure_keys(lines, ["form"])
    num_partitions = max(
        docs.sparkSession.sparkContext.defaultParallelism,
        form_stats.rows // _LINES_PER_TASK,
    )

    def checkpoint(df: DataFrame) -> DataFrame:
        # The search has many small steps, so writing one file per shuffle partition would dominate the runtime.
        return materialize(df.coalesce(num_partitions))

    def add_template_ids(assignments: DataFrame) -> DataFrame:
        joined = lookup(
            lines.drop("leaf", "masked"),
            assignments.select("form", "template_id"),
            ["form"],
            "left",
            form_stats,
        )
        return joined.withColumn("template_id", F.coalesce("template_id", "form"))

    forms = checkpoint(lines.select("leaf", "form", "masked").distinct()).withColumn(
        "tokens", F.split("masked", " ")
    )
    blocks = _shared_runs(forms, rules, checkpoint)
    block_stats = measure_keys(blocks, ["run"])
    candidate_forms = checkpoint(blocks.select("form").distinct())
    form_texts = checkpoint(
        prune_by_keys(
            forms.select("form", "masked"),
            candidate_forms,
            measure_keys(candidate_forms, ["form"]),
        )
    )

    def match(
        probes: DataFrame, candidates: DataFrame, condition: Column = F.lit(True)
    ) -> DataFrame:
        pairs = (
            _candidate_pairs(probes, candidates, block_stats)
            .filter(condition)
            .select("form", "template_id")
        )
        return _compare(checkpoint(pairs.distinct()), form_texts, rules)

    assignments = _join_similar(blocks, match, checkpoint)
    recurring = checkpoint(
        _filter_recurring(add_template_ids(assignments)).select("template_id")
    )
    assignments = _reassign_unmatched_forms(
        assignments, recurring, blocks, match, checkpoint
    )
    return checkpoint(add_template_ids(assignments)), forms, assignments


def _parse_lines(docs: DataFrame, rules: TemplateConfig) -> DataFrame:
    """Return each non-blank line with its ``masked`` text, ``leaf`` key and distinct-text threshold (``needed``)."""

    def mask_values(line: Column) -> Column:
        # A line made up mostly of values has too little fixed text for a template, so it must repeat exactly.
        mostly_values = 2 * F.regexp_count(line, F.lit(_VALUE)) > _token_count(line)
        return F.when(mostly_values, line).otherwise(
            F.regexp_replace(line, _VALUE, WILDCARD)
        )

    def normalize_line(line: Column) -> Column:
        rewritten = let(
            F.trim(F.regexp_replace(line, r"\s{2,}|[\t-\r]", " ")), mask_values
        )
        return F.when(
            line.rlike(_NEEDS_REWRITING) | line.contains("  "), rewritten
        ).otherwise(F.trim(line))

    texts = docs.select("doc_id", *row_key(), "text")
    exploded_lines = F.posexplode(
        F.transform(F.split("text", "\n"), normalize_line)
    ).alias("line_no", "masked")
    lines = texts.select("doc_id", *ROW_KEY, exploded_lines).filter(
        F.col("masked") != ""
    )
    token_count = _token_count(F.col("masked"))
    leaf = F.xxhash64(
        token_count, F.substring_index("masked", " ", rules.leading_tokens)
    )
    length_columns = {
        "needed": rules.needed_texts(token_count),
        "is_passage": token_count > rules.passage_tokens,
    }
    return lines.withColumns({"leaf": leaf, **length_columns})


def _token_count(normalized_line: Column) -> Column:
    return (
        F.octet_length(normalized_line)
        - F.octet_length(F.replace(normalized_line, F.lit(" ")))
        + 1
    )


def _shared_runs(
    forms: DataFrame, rules: TemplateConfig, checkpoint: _Store
) -> DataFrame:
    """Return a row per ``form`` and shared blocking key (``run``), with the block's ``size`` and ``first`` form.

    ``allowed`` is the form's maximum number of differences, and ``sketch`` packs 4-bit hashes of 16 of its tokens.
    """
    num_blocks = F.col("allowed") + 1

    # Interleaved tokens are less likely to match by chance than adjacent tokens in a phrase.
    def build_block_key(block_index: Column) -> Column:
        start = rules.leading_tokens + block_index
        positions = F.sequence(
            start, F.greatest(F.size("tokens") - 1, start), num_blocks
        )
        return F.xxhash64(
            "leaf",
            block_index,
            F.transform(positions, lambda pos: F.get("tokens", pos)),
        )

    nibbles = (
        F.xxhash64(F.get("tokens", rules.leading_tokens + pos)).bitwiseAND(15)
        for pos in range(16)
    )
    sketch = reduce(lambda acc, nibble: F.shiftleft(acc, 4).bitwiseOR(nibble), nibbles)
    sketched = forms.withColumns(
        {"allowed": rules.allowed_differences(F.col("tokens")), "sketch": sketch}
    )
    block_keys = F.transform(F.sequence(F.lit(0), num_blocks - 1), build_block_key)
    keyed_forms = checkpoint(
        sketched.select("form", "allowed", "sketch", block_keys.alias("run"))
    )
    blocks = _filter_shared_runs(
        keyed_forms.withColumn("run", F.explode("run")), checkpoint
    )
    oversized = checkpoint(
        blocks.filter(F.col("size") > _CROWDED_RUN)
        .select("form", "allowed", "sketch")
        .distinct()
    )
    if oversized.isEmpty():
        return blocks
    prefix_blocks = _rarest_tokens(
        lookup_small(
            forms, oversized, ["form"], size=estimate_broadcast_bytes(oversized)
        ),
        checkpoint,
    )
    return blocks.filter(F.col("size") <= _CROWDED_RUN).unionByName(
        _filter_shared_runs(prefix_blocks, checkpoint)
    )


def _rarest_tokens(forms: DataFrame, checkpoint: _Store) -> DataFrame:
    """Return each form's ``allowed + 1`` rarest (position, token) pairs as blocking keys (prefix filtering).

    The rarest token shared by two similar forms is always in both prefixes, while common tokens are left out.
    """
    token_keys = F.transform(
        "tokens", lambda token, pos: F.xxhash64("leaf", -pos - 1, token)
    )
    tokens = checkpoint(
        forms.select("form", "allowed", "sketch", token_keys.alias("run"))
    ).withColumn("run", F.explode("run"))
    token_counts = lookup(tokens, tokens.groupBy("run").count(), ["run"])
    ranked = token_counts.withColumn(
        "rank", F.row_number().over(Window.partitionBy("form").orderBy("count", "run"))
    )
    return checkpoint(
        ranked.filter("rank <= allowed + 1 AND count > 1").select(*tokens.columns)
    )


def _filter_shared_runs(blocks: DataFrame, checkpoint: _Store) -> DataFrame:
    shared = blocks.groupBy("run").agg(
        F.count("*").alias("size"), F.min("form").alias("first")
    )
    shared = checkpoint(shared.filter(F.col("size") > 1))
    return checkpoint(
        lookup(
            prune_by_keys(blocks, shared, measure_keys(shared, ["run"])),
            shared,
            ["run"],
        )
    )


def _join_similar(blocks: DataFrame, match: _Match, checkpoint: _Store) -> DataFrame:
    """For each ``form`` with an earlier match, return the earliest as ``template_id``, with their ``differences``."""

    def estimate_rank(form: Column) -> Column:
        # Hashes are uniformly distributed, so this approximates the form's rank in its block without a sort.
        return (
            (form.cast("double") - F.col("first").cast("double"))
            / 2.0**64
            * F.col("size")
        )

    probes = blocks.filter(F.col("form") > F.col("first")).withColumn(
        "best", F.col("form")
    )
    assignments, start, end = None, 0, _FIRST_WAVE
    while assignments is None or not probes.isEmpty():
        batch = blocks.filter(
            (estimate_rank(F.col("form")) >= start)
            & (estimate_rank(F.col("form")) < end)
        )
        matches = match(probes, batch, F.col("template_id") < F.col("best"))
        assignments = checkpoint(
            _select_first_match(
                matches if assignments is None else assignments.unionByName(matches)
            )
        )
        probes = probes.filter(estimate_rank(F.col("best")) >= end).join(
            assignments.drop("differences"), "form", "left"
        )
        probes = probes.withColumn("best", F.coalesce("template_id", "form")).drop(
            "template_id"
        )
        probes = checkpoint(probes.filter(estimate_rank(F.col("best")) >= end))
        start, end = end, end * _WAVE_GROWTH
    return assignments


def _reassign_unmatched_forms(
    assignments: DataFrame,
    recurring: DataFrame,
    blocks: DataFrame,
    match: _Match,
    checkpoint: _Store,
) -> DataFrame:
    """Reassign each form in a non-recurring cluster to the first similar ``recurring`` template, if any."""
    clustered = blocks.join(assignments.drop("differences"), "form", "left")
    clustered = checkpoint(
        clustered.withColumn("template_id", F.coalesce("template_id", "form"))
    )
    unmatched = checkpoint(
        lookup(clustered, recurring, ["template_id"], "left_anti").drop("template_id")
    )
    representatives = checkpoint(
        blocks.join(recurring.toDF("form"), "form", "left_semi")
    )
    reassigned = checkpoint(_select_first_match(match(unmatched, representatives)))
    return checkpoint(
        assignments.join(reassigned, "form", "left_anti").unionByName(reassigned)
    )


def _candidate_pairs(
    probes: DataFrame, candidates: DataFrame, load: KeyDistribution
) -> DataFrame:
    """Join probes to candidates (``template_id``) on the blocking key, pruning pairs whose sketches differ too much."""
    candidates = candidates.select(
        "run", F.col("form").alias("template_id"), F.col("sketch").alias("model_sketch")
    )
    diff_bits = F.col("sketch").bitwiseXOR(F.col("model_sketch"))
    diff_flags = reduce(
        lambda acc, shift: acc.bitwiseOR(F.shiftrightunsigned(diff_bits, shift)),
        (1, 2, 3),
        diff_bits,
    )
    sketch_distance = F.bit_count(diff_flags.bitwiseAND(0x1111_1111_1111_1111))
    return lookup(probes, candidates, ["run"], load=load).filter(
        sketch_distance <= F.col("allowed")
    )


def _compare(pairs: DataFrame, wordings: DataFrame, rules: TemplateConfig) -> DataFrame:
    """Return the similar (``form``, ``template_id``) pairs, with mismatched token positions in ``differences``."""
    templates = wordings.select(
        F.col("form").alias("template_id"), F.col("masked").alias("model")
    )
    text_pairs = lookup(pairs, templates, ["template_id"]).join(wordings, "form")
    mismatches = F.zip_with(
        F.split("masked", " "), F.split("model", " "), lambda left, right: left != right
    )
    differences = F.array_compact(
        F.transform("unequal", lambda differs, pos: F.when(differs, pos))
    )
    return (
        text_pairs.withColumn("unequal", evaluate_once(mismatches))
        .withColumn("differences", differences)
        .filter(F.size("differences") <= rules.allowed_differences(F.col("unequal")))
        .select("form", "template_id", "differences")
    )


def _select_first_match(matches: DataFrame) -> DataFrame:
    differences = F.min_by("differences", "template_id")
    return matches.groupBy("form").agg(
        F.min("template_id").alias("template_id"), differences.alias("differences")
    )


def _filter_recurring(lines: DataFrame) -> DataFrame:
    first_doc = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash"))
    per_text = lines.groupBy("template_id", "needed", "text_hash").agg(
        F.count("*").alias("n"), first_doc.alias("first")
    )
    template_counts = per_text.groupBy("template_id", "needed").agg(
        F.count("*").alias("n_texts"),
        F.sum("n").alias("n_lines"),
        F.min("first")["text_hash"].alias("first_text"),
    )
    return template_counts.filter(F.col("n_texts") >= F.col("needed")).drop("needed")
