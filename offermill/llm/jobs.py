"""Jobs that run each operator with production parameters on the full corpus in a folder of tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offermill.llm.collocations import mine_collocations
from offermill.llm.corpus import (
    read_benchmark,
    read_documents,
    read_embeddings,
    read_pages,
)
from offermill.llm.decontamination import find_contamination
from offermill.llm.fingerprints import fingerprint_documents
from offermill.llm.hard_negatives import mine_hard_negatives
from offermill.llm.jaccard import jaccard_join
from offermill.llm.language import declared_language, identify_languages, page_text
from offermill.llm.language_model import fit_text_model
from offermill.llm.license_model import fit_license_model
from offermill.llm.licenses import scan_licenses
from offermill.llm.line_templates import drop_template_lines, find_recurring_templates
from offermill.llm.packing import pack_documents
from offermill.llm.secret_scan import SECRET_PATTERNS, RANDOM_KIND, scan_secrets
from offermill.llm.segmentation import fit_lexicon
from offermill.llm.sharding import shard_documents
from offermill.llm.token_trees import index_tokens
from offermill.llm.tokens import load_vocabulary
from offermill.llm.url_examples import KNOWN_WORDS, labelled_urls
from offermill.llm.url_filter import (
    ALLOW,
    BLOCK,
    RULES_SCHEMA,
    fit_url_model,
    classify_urls,
)
from offermill.session import create_local_table

# Default (verdict, host, path) rules, used when no rules table is provided.
URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Identify the language of every document and web page, using a model trained on the document labels.

    Each row has a ``doc_id`` or a ``page_id``. Pages use their URL and markup as extra evidence; documents use
    their source.
    """
    docs = read_documents(spark, folder)
    pages = read_pages(spark, folder).select(
        "page_id",
        page_text(F.col("html")).alias("text"),
        F.col("url").alias("address"),
        declared_language(F.col("html")).alias("declared"),
    )
    texts = docs.select("doc_id", "text", F.col("source").alias("address")).unionByName(
        pages, allowMissingColumns=True
    )
    evidence = {"address": F.col("address"), "declared": F.col("declared")}
    return identify_languages(
        texts, fit_text_model(docs), carry=["doc_id", "page_id"], **evidence
    )


def balanced_shards(spark: SparkSession, folder: str, *, shards: int = 8) -> DataFrame:
    """Return each document's shard, slot and text checksum, with shards balanced by size in bytes."""
    return shard_documents(read_documents(spark, folder), shards).select(
        "doc_id",
        "size",
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "group_cut",
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Compute an edit-distance-sensitive fingerprint for each document."""
    return fingerprint_documents(read_documents(spark, folder)).select(
        "doc_id", "signature", "fingerprint"
    )


def token_counts(
    spark: SparkSession, folder: str, *, vocabulary: str | None = None
) -> DataFrame:
    """Return each document's token count and the token tree used to update it after edits."""
    indexed = index_tokens(read_documents(spark, folder), load_vocabulary(vocabulary))
    return indexed.select("doc_id", "n_tokens", "token_tree")


def sequence_packing(
    spark: SparkSession, folder: str, *, vocabulary: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences of 512 to 8,192 tokens."""
    return pack_documents(read_documents(spark, folder), load_vocabulary(vocabulary))


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return every document, removing lines whose template occurs in five or more texts.

    Lines over 50 words are removed if they occur in two or more texts, but are kept in the first.
    """
    cleaned = drop_template_lines(
        read_documents(spark, folder).select("doc_id", "text")
    )
    return cleaned.withColumn("n_dropped", F.size("dropped_lines").cast("bigint"))


def line_templates(spark: SparkSession, folder: str) -> DataFrame:
    """List the line templates that recur in five or more texts, or in two or more if over 50 words long."""
    return find_recurring_templates(read_documents(spark, folder))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the licenses declared in each document and the locations of their notices."""
    docs = read_documents(spark, folder)
    return scan_licenses(docs, fit_license_model(docs)).select(
        "doc_id", "licenses", "notices"
    )


def secret_scan(
    spark: SparkSession, folder: str, *, vocabulary: str | None = None
) -> DataFrame:
    """Count and locate the secrets in each document without exposing their values.

    ``spans`` lists all findings as kind:start:end. ``base_sha256`` hashes the spans of the pattern-based
    findings, which do not depend on the vocabulary.
    """

    def format_spans(findings: Column) -> Column:
        return F.array_join(
            F.transform(
                findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
            ),
            ",",
        )

    def count_findings(kind: str) -> Column:
        return F.size(
            F.filter("secrets", lambda finding: finding["kind"] == kind)
        ).cast("bigint")

    return scan_secrets(
        read_documents(spark, folder), load_vocabulary(vocabulary)
    ).select(
        "doc_id",
        *(count_findings(kind).alias(f"n_{kind}") for kind in SECRET_PATTERNS),
        F.sha2(
            format_spans(
                F.filter("secrets", lambda finding: finding["kind"] != RANDOM_KIND)
            ),
            256,
        ).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group the documents whose five-word shingles have a Jaccard similarity of 0.75 or more."""
    return jaccard_join(read_documents(spark, folder))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each document's word 13-gram overlap with the benchmark, and hash the matched item IDs."""
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return find_contamination(
        read_documents(spark, folder), read_benchmark(spark, folder)
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
        F.size("near_item_ids").cast("bigint").alias("n_near_items"),
    )


def hard_negatives(
    spark: SparkSession, folder: str, *, anchor_step: int = 50
) -> DataFrame:
    """Mine training triplets from all embeddings, for the anchors whose ID is a multiple of ``anchor_step``."""
    return mine_hard_negatives(
        read_embeddings(spark, folder), F.col("vec_id") % anchor_step == 0
    )


def url_verdicts(
    spark: SparkSession,
    folder: str,
    *,
    rules: str | None = None,
    labels: str | None = None,
) -> DataFrame:
    """Allow or block each page by URL, using the longest matching rule or else a word-based classifier.

    URLs are segmented into words with a lexicon built from the page texts. ``rules`` (verdict, host, path) and
    ``labels`` (url, blocked) are paths to Parquet tables that replace the built-in rules and training examples.
    """
    pages = read_pages(spark, folder)
    url_rules = (
        spark.read.parquet(rules)
        if rules
        else create_local_table(spark, URL_RULES, RULES_SCHEMA)
    )
    examples = spark.read.parquet(labels) if labels else labelled_urls(spark)
    model = fit_url_model(
        examples, fit_lexicon(pages, page_text(F.col("html")), KNOWN_WORDS)
    )
    return classify_urls(pages, url_rules, model)


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 2,000 collocations of two to four words per language, using exact counts over all texts."""
    return mine_collocations(read_documents(spark, folder))
