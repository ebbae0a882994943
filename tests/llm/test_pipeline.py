import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from offermill.llm import __main__ as command_line
from offermill.llm.corpus import DOCUMENT_COLUMNS, read_documents
from offermill.llm.cut_copies import drop_trimmed_duplicates
from offermill.llm.jaccard import jaccard_join
from offermill.llm.language_model import fit_text_model
from offermill.session import materialize
from tests.llm.support import (
    EDGE_CASE_ROWS,
    mutate_text,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    table,
    with_conflicting_columns,
)


def write_corpus(spark, data_dir, rows):
    """Write the documents and a one-item benchmark. ``lang``, ``source`` and ``n_chars`` are null for every third ID."""
    has_metadata = F.col("doc_id") % 3 != 0
    metadata_columns = {
        "lang": F.lit("en"),
        "source": F.lit("web"),
        "n_chars": F.length("text").cast("bigint"),
    }
    docs_df = table(spark, rows).withColumns(
        {name: F.when(has_metadata, value) for name, value in metadata_columns.items()}
    )
    with_conflicting_columns(docs_df).write.parquet(f"{data_dir}/documents.parquet")
    table(spark, [generate_text("test item", 30)]).toDF(
        "item_id", "text"
    ).write.parquet(f"{data_dir}/benchmark.parquet")


def test_each_stage_drops_expected_documents(spark, tmp_path, out):
    clean_texts = {doc_id: generate_text(doc_id, 100) for doc_id in range(10)}
    rows = [
        (doc_id, f"{text}\nThed on {doc_id} thing")
        for doc_id, text in clean_texts.items()
    ]
    rows += [
        (21, "Совершенно другой язык " * 9),
        (22, clean_texts[3]),
        (23, mutate_text(clean_texts[4], 0, 1)),
    ]
    rows += [
        (25, f"{generate_text(25, 100)} {generate_text('test item', 30)}"),
        (26, "Thed on 26 thing"),
    ]
    rows += [
        (27, rows[0][1]),
        (28, f"{mutate_text(clean_texts[5], 0, 1)}\n{generate_text(28, 4)}"),
    ]
    rows += EDGE_CASE_ROWS[:8] + EDGE_CASE_ROWS[-1:]
    write_corpus(spark, tmp_path, rows)
    chunks = corpus_pipeline.run(spark, str(tmp_path), out).collect()

    expected_ids = [doc_id for doc_id, _ in rows]
    dropped_ids_by_stage = [
        [21, 1000, 1001, 1002, None],
        [22, 23, 26],
        [27, 28, 1003],
        [25],
    ]
    for (stage_name, _), dropped_ids in zip(
        corpus_pipeline.STAGES, dropped_ids_by_stage
    ):
        stage_output = pq.read_table(f"{out}/{stage_name}")
        for doc_id in dropped_ids:
            expected_ids.remove(doc_id)
        assert tuple(stage_output.column_names) == DOCUMENT_COLUMNS
        assert sort_rows(stage_output["doc_id"].to_pylist()) == sort_rows(
            expected_ids
        ), stage_name
    final_docs = {row["doc_id"]: row for row in stage_output.to_pylist()}
    assert [final_docs[doc_id]["text"] for doc_id in clean_texts] == [
        rows[0][1],
        *list(clean_texts.values())[1:],
    ]
    assert all(
        row["lang"] == "en" and row["n_chars"] == len(row["text"])
        for row in final_docs.values()
    )
    assert sort_rows(chunk.doc_id for chunk in chunks if chunk.start == 0) == sort_rows(
        expected_ids
    )


def test_removes_shared_passages_without_leaving_near_duplicate_fragments(
    spark, tmp_path
):
    shared_passage = generate_text(0, 120)
    unique_text = generate_text(1, 200)
    data_dir = str(tmp_path)
    first_text = f"{shared_passage}\n{generate_text(2, 5)}"
    write_corpus(
        spark,
        data_dir,
        [
            (1, first_text),
            (2, f"{shared_passage}\n{generate_text(3, 5)}"),
            (4, f"{unique_text}\n{shared_passage}"),
        ],
    )
    cleaned_df = corpus_pipeline.remove_boilerplate(
        spark, read_documents(spark, data_dir), data_dir
    )
    deduped_df = corpus_pipeline.remove_near_duplicates(spark, cleaned_df, data_dir)
    assert collect_sorted_rows(deduped_df, "doc_id", "text", "n_chars") == [
        (1, first_text, len(first_text)),
        (4, unique_text, len(unique_text)),
    ]


def test_keeps_one_intact_document_per_near_duplicate_cluster_of_any_size(
    spark, tmp_path, any_size
):
    bodies = {
        size: "\n".join(
            generate_text(10 * size + line_index, 80) for line_index in range(5)
        )
        for size in (2, 6, 200)
    }
    rows = [
        (1000 * size + i, f"{body}\n{generate_text(-i, 12)}\nmenu")
        for size, body in bodies.items()
        for i in range(size)
    ]
    # These two are near-duplicates only because of a shared passage, which an earlier, unrelated document retains.
    rows += [
        (doc_id, f"{generate_text('shared', 200)}\n{generate_text(doc_id, 9)}")
        for doc_id in (11, 12)
    ]
    rows += [
        (0, f"{generate_text('shared', 200)}\n{generate_text('own', 200)}"),
        *((doc_id, f"{generate_text(doc_id, 30)}\nmenu") for doc_id in (1, 2)),
    ]
    write_corpus(spark, data_dir := str(tmp_path), rows)
    cleaned_df = materialize(
        corpus_pipeline.remove_boilerplate(
            spark, read_documents(spark, data_dir), data_dir
        )
    )
    assert cleaned_df.count() == len(rows)
    deduped_texts = dict(
        collect_sorted_rows(
            corpus_pipeline.remove_near_duplicates(spark, cleaned_df, data_dir),
            "doc_id",
            "text",
        )
    )
    assert sorted(deduped_texts) == [0, 1, 2, 11, 2000, 6000, 200_000]
    assert all(
        deduped_texts[1000 * size] == f"{body}\n{generate_text(0, 12)}"
        for size, body in bodies.items()
    )


def test_keeps_at_most_one_sample_document_per_cluster(spark, sample):
    docs_df = read_documents(spark, sample)
    cleaned_df = materialize(corpus_pipeline.remove_boilerplate(spark, docs_df, sample))
    deduped_texts = dict(
        collect_sorted_rows(
            corpus_pipeline.remove_near_duplicates(spark, cleaned_df, sample),
            "doc_id",
            "text",
        )
    )
    component_ids = dict(
        collect_sorted_rows(jaccard_join(docs_df), "doc_id", "component_id")
    )
    assert (
        len({component_ids[doc_id] for doc_id in deduped_texts})
        == len(deduped_texts)
        >= 0.98 * len(set(component_ids.values()))
    )
    assert all(text.strip() for text in deduped_texts.values())


def test_drops_only_rows_derived_from_duplicate_cluster(spark):
    text = f"{generate_text(0, 50)}\nend"
    originals_df = table(
        spark, [*((doc_id, text) for doc_id in (None, *range(6))), (5, "other")]
    )
    rows = [
        (1, text),
        (2, "end"),
        (3, "unrelated"),
        (4, None),
        (5, "end"),
        (None, "end"),
        (9, "end"),
    ]
    deduped_df = drop_trimmed_duplicates(
        with_conflicting_columns(table(spark, rows)), originals_df
    )
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == sort_rows(
        row for row in rows if row[0] != 2
    )


def test_unlabelled_corpus_is_filtered_only_when_model_is_provided(spark, tmp_path):
    write_corpus(
        spark,
        data_dir := str(tmp_path),
        [(1, generate_text(1, 200)), (3, "Совершенно другой язык")],
    )
    labelled_df = read_documents(spark, data_dir)
    unlabelled_df = labelled_df.withColumn("lang", F.lit(None).cast("string"))
    with pytest.warns(UserWarning, match="label"):
        assert (
            corpus_pipeline.identify_language(spark, unlabelled_df, data_dir).count()
            == 2
        )
    classified_df = corpus_pipeline.identify_language(
        spark, unlabelled_df, data_dir, fit_text_model(labelled_df)
    )
    assert collect_sorted_rows(classified_df, "doc_id", "lang") == [(1, "en")]


@pytest.mark.filterwarnings("ignore:no document has a language label")
def test_handles_empty_corpus(spark, tmp_path):
    write_corpus(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_runs_job_from_command_line(spark, sample, out):
    command_line.run(
        spark,
        command_line.parse(
            ["balanced_shards", "--data", sample, "--out", out, "--shards", "3"]
        ),
    )
    assert set(pq.read_table(out)["shard"].to_pylist()) == {0, 1, 2}
