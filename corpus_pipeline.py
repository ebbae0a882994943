"""Convert raw documents to packed training sequences: ``python corpus_pipeline.py <data folder> <out folder>``.

Each stage takes the Spark session, the previous stage's output, and the input data directory. Every stage
except the last returns only the columns of ``documents``. See the operator docstrings for how nulls, ties
and duplicate rows are handled. Empty input produces empty output.
"""

import argparse
import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offermill.llm.corpus import DOCUMENT_COLUMNS, read_benchmark, read_documents
from offermill.llm.cut_copies import drop_trimmed_duplicates
from offermill.llm.decontamination import ContaminationConfig, drop_contaminated
from offermill.llm.jaccard import drop_near_duplicates
from offermill.llm.language import keep_identified
from offermill.llm.language_model import TextModel, fit_text_model
from offermill.llm.line_templates import drop_template_lines
from offermill.llm.packing import pack_documents
from offermill.llm.tokens import load_vocabulary
from offermill.session import build_session, new_scratch_path


def identify_language(
    spark: SparkSession, docs: DataFrame, sf_dir: str, model: TextModel | None = None
) -> DataFrame:
    """Keep documents whose language the model identifies confidently, and set ``lang`` to the prediction.

    Null labels are filled in. Documents whose text is null, has no letters or is in an unknown language are dropped.
    By default, the model is trained on the existing labels. If there are none, all rows are kept with a warning.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    model = model or fit_text_model(docs)
    if not model.languages:
        warnings.warn(
            "no document has a language label, so none is filtered by language"
        )
        return docs
    return keep_identified(docs, model, address=F.col("source"))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring template lines, drop documents left blank as a result, and recompute ``n_chars``.

    A template is preserved in the first document that contains it and in exact duplicates of that document.
    Texts that were already null or blank pass through unchanged.
    """
    cleaned = drop_template_lines(docs.select(*DOCUMENT_COLUMNS), keep_first=True)
    filtered = cleaned.filter(
        (F.size("dropped_lines") == 0) | F.col("text").rlike(r"\S")
    )
    return filtered.withColumn("n_chars", F.length("text").cast("bigint")).select(
        *DOCUMENT_COLUMNS
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest id in each group. Texts without words are kept.

    Documents are duplicates if they match on either their original text, before line removal, or their current text.
    """
    return drop_near_duplicates(
        drop_trimmed_duplicates(
            docs.select(*DOCUMENT_COLUMNS), read_documents(spark, sf_dir)
        )
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% exact overlap with the benchmark. Texts without words are kept."""
    return drop_contaminated(
        docs.select(*DOCUMENT_COLUMNS),
        read_benchmark(spark, sf_dir),
        ContaminationConfig(slop=0),
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into training sequences, one row per document chunk. Null and empty texts produce no rows."""
    return pack_documents(docs, load_vocabulary())


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", remove_boilerplate),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage's output is written as Parquet to ``<out>/<stage>`` and read back for the next stage.
    ``out`` defaults to a new directory under ``spark.checkpoint.dir``.
    """
    # Fail fast on a missing vocabulary instead of waiting for the last stage.
    load_vocabulary()
    docs = read_documents(spark, sf_dir)
    out = out or new_scratch_path(spark)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "data", help="folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("out", help="new folder for the table of each stage")
    arguments = parser.parse_args()
    with build_session() as session:
        run(session, arguments.data, arguments.out).show()
