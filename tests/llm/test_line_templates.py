import random
import re
from collections import Counter, defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F

from offermill.llm import jobs, line_templates
from offermill.llm.line_templates import (
    TemplateConfig,
    drop_template_lines,
    find_recurring_templates,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    uses_python_udf,
    table,
    with_conflicting_columns,
    words,
)


def masked(line):
    tokens = re.findall(r"[^ \t-\r]+", line)
    variable_flags = [bool(re.search(r"[0-9@]|://", token)) for token in tokens]
    return tuple(
        "<*>" if is_variable and 2 * sum(variable_flags) <= len(tokens) else token
        for token, is_variable in zip(tokens, variable_flags)
    )


def test_job_is_bounded_by_exact_and_fuzzy_line_deduplication(
    spark, sample, sample_texts
):
    leaves = defaultdict(list)
    for text in {text for _, text in sample_texts}:
        for pattern in filter(None, map(masked, text.split("\n"))):
            leaves[len(pattern), pattern[:2]].append((pattern, text))

    def count_matching_texts(pattern, max_distance):
        leaf = leaves[len(pattern), pattern[:2]]
        return len(
            {
                text
                for other, text in leaf
                if sum(a != b for a, b in zip(pattern, other)) <= max_distance
            }
        )

    result_df = jobs.line_dedup(spark, sample)
    original_texts = dict(sample_texts)
    rows = result_df.collect()
    assert (
        len(rows) == len(original_texts)
        and any(row.n_dropped for row in rows)
        and not uses_python_udf(result_df)
    )
    for row in rows:
        lines = original_texts[row.doc_id].split("\n")
        assert row.text == "\n".join(
            line
            for line_index, line in enumerate(lines)
            if line_index not in row.dropped_lines
        )
        for line_index, pattern in enumerate(map(masked, lines)):
            min_texts = 2 if len(pattern) > 50 else 5
            if line_index in row.dropped_lines:
                assert (
                    count_matching_texts(pattern, 2 * (len(pattern) // 4)) >= min_texts
                )
            elif count_matching_texts(pattern, 0) >= min_texts:
                matching_texts = {
                    text
                    for other, text in leaves[len(pattern), pattern[:2]]
                    if other == pattern
                }
                assert (
                    len(pattern) > 50
                    and original_texts[row.doc_id]
                    == min(doc for doc in sample_texts if doc[1] in matching_texts)[1]
                )


def test_replaces_variable_fields_with_wildcards(spark, any_size):
    names = [
        f"{word}{letter}" for word, letter in zip(words(0, 20), "abcdefghijklmnopqrst")
    ]
    bodies = [
        f"{generate_text(i, 30)}\n\n{i} {i + 1}.5 total\nPosted by {generate_text(-i - 1, 8)}"
        for i in range(10)
    ]
    texts = [
        f"Page {i} of  10\r\n{body}\nPosted by {names[i]} in the {names[i + 10]} forum on 2024-01-{i:02} today"
        for i, body in enumerate(bodies)
    ]
    docs_df = table(spark, texts)
    assert collect_sorted_rows(
        drop_template_lines(docs_df), "text", "dropped_lines"
    ) == sort_rows((body, [0, 5]) for body in bodies)
    assert collect_sorted_rows(
        find_recurring_templates(docs_df), "template", "n_texts"
    ) == [
        ("Page <*> of <*>", 10),
        ("Posted by <*> in the <*> forum on <*> today", 10),
    ]


def test_finds_all_templates_with_same_leaf_and_suffix(spark):
    templates = [
        "Posted by {} in the {} forum on 1.2.2024 today",
        "Posted by {} under a {} licence on 1.2.2024 today",
        "Posted by {} from their {} phone on 1.2.2024 today",
    ]
    texts = [
        template.format(f"Ann{letter}", f"big{letter}")
        for template in templates
        for letter in "abcdef"
    ]
    docs_df = table(
        spark, [*texts, "Posted by mistake and taken down again on 1.2.2024 today"]
    )
    expected = [
        (template.format("<*>", "<*>").replace("1.2.2024", "<*>"), 6)
        for template in templates
    ]
    assert collect_sorted_rows(
        find_recurring_templates(docs_df), "template", "n_texts"
    ) == sort_rows(expected)


def test_distinguishes_templates_differing_by_one_token(spark):
    names = ["".join(letters) for letters in product("abcdefghij", repeat=3)]
    templates = [
        "Posted by {} in {} forum last week",
        "Posted by {} in {} group last week",
    ]
    texts = [
        template.format(name + marker, marker + name)
        for template, marker in zip(templates, "xy")
        for name in names
    ]
    expected = [(template.format("<*>", "<*>"), 1000) for template in templates]
    assert (
        collect_sorted_rows(
            find_recurring_templates(table(spark, texts)), "template", "n_texts"
        )
        == expected
    )


def test_matches_brute_force_with_large_candidate_groups(spark, any_size):
    rng = random.Random(0)
    lines = {
        "Posted by {} in {} {} last {}".format(
            *rng.choices("abcdefghijklmnopqrst", k=4)
        )
        for _ in range(200)
    }
    lines |= {
        "Posted by {} in {} {} last week".format(*words(seed, 3)) for seed in range(200)
    }
    docs_df = table(spark, sorted(lines))
    patterns = {
        row.doc_id: (row[2], row.text.split())
        for row in docs_df.select("*", F.xxhash64("text")).collect()
    }
    neighbors_by_doc = {
        doc_id: {
            pattern_hash
            for pattern_hash, other in patterns.values()
            if sum(a != b for a, b in zip(tokens, other)) <= 2
        }
        for doc_id, (_, tokens) in patterns.items()
    }
    recurring = {
        pattern_hash
        for pattern_hash, count in Counter(map(min, neighbors_by_doc.values())).items()
        if count >= 5
    }
    expected = [
        (doc_id, [0] if neighbors & recurring else [])
        for doc_id, neighbors in neighbors_by_doc.items()
    ]
    assert recurring and collect_sorted_rows(
        drop_template_lines(docs_df), "doc_id", "dropped_lines"
    ) == sort_rows(expected)


def test_keeps_line_over_fifty_words_only_in_first_distinct_text(spark):
    long_line = generate_text(0, 51)
    short_line = generate_text(1, 50)
    duplicate_text = generate_text(2, 80)
    docs_df = table(
        spark,
        [
            f"one\n{long_line}\n{short_line}",
            f"{long_line}\n{short_line}\ntwo",
            duplicate_text,
            duplicate_text,
        ],
    )
    assert collect_sorted_rows(
        drop_template_lines(docs_df), "doc_id", "dropped_lines"
    ) == [(0, []), (1, [0]), (2, []), (3, [])]


@pytest.mark.parametrize("count", [1000, 4000])
def test_avoids_all_pairs_comparison_for_long_lines_with_same_structure(
    spark, monkeypatch, count
):
    def format_line(fields):
        return " | ".join(["Tags", *fields]) + " |"

    tags = ["".join(letters) for letters in product("abcdefghijkl", repeat=5)]
    fields = [random.Random(seed).sample(tags, 34) for seed in range(count)]
    near_duplicates = [fields[i][:17] + fields[-i - 1][:17] for i in range(30)]
    compared_counts = []
    original_compare = line_templates._compare
    monkeypatch.setattr(
        line_templates,
        "_compare",
        lambda df, *args: compared_counts.append(df.count())
        or original_compare(df, *args),
    )
    result_df = drop_template_lines(
        table(spark, map(format_line, fields + near_duplicates))
    ).filter("size(dropped_lines) > 0")
    assert (
        collect_sorted_rows(result_df, "doc_id") == [(count + i,) for i in range(30)]
        and sum(compared_counts) < count / 10
    )


def test_duplicate_texts_count_once_and_keep_first_preserves_first_text(spark):
    rows = [
        (None, "menu\nx"),
        (5, "menu\nfirst"),
        (9, "menu\nfirst"),
        (6, "menu"),
        (7, "again\n" * 9 + "menu"),
    ]
    rows += [(doc_id, "copied") for doc_id in range(10, 20)]
    result_df = drop_template_lines(
        table(spark, rows), TemplateConfig(min_documents=4), keep_first=True
    )
    changed_texts = {None: "x", 6: "", 7: "\n".join(["again"] * 9)}
    assert collect_sorted_rows(result_df, "doc_id", "text") == sort_rows(
        (doc_id, changed_texts.get(doc_id, text)) for doc_id, text in rows
    )


def test_handles_edge_case_rows(spark):
    rows_with_footer = [
        (doc_id, text and f"{text}\nSee you in {abs(doc_id or 0)} days")
        for doc_id, text in EDGE_CASE_ROWS
    ]
    docs_df = with_conflicting_columns(table(spark, rows_with_footer))
    result_df = drop_template_lines(docs_df)
    assert result_df.columns == [*docs_df.columns, "dropped_lines"]
    assert collect_sorted_rows(
        result_df, "doc_id", "text", "row", "id_hash"
    ) == sort_rows((*row, "mine", "mine") for row in EDGE_CASE_ROWS)


def test_handles_empty_input(spark):
    assert drop_template_lines(table(spark, [])).collect() == []
