"""Tests for the URL filter. All URLs are synthetic."""

import math
import random
import re
from collections import Counter
from itertools import combinations, pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from offermill.llm import jobs
from offermill.llm.segmentation import (
    LETTER_COST,
    UNKNOWN_COST,
    fit_lexicon,
    segment_names,
)
from offermill.llm.url_examples import (
    KNOWN_WORDS,
    BLOCKED_WORDS,
    ALLOWED_WORDS,
    labelled_urls,
)
from offermill.llm.url_filter import RULES_SCHEMA, fit_url_model, classify_urls
from offermill.session import create_local_table
from tests.llm.support import (
    sort_rows,
    collect_sorted_rows,
    table,
    with_conflicting_columns,
)

BENIGN_WORDS = "alphabet between caterpillar essex golden lucky mega northern river roads royal sussex valley".split()


def parts(url):
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    return host.encode().lower().decode(), path


def find_best_matching_rule(url, rules):
    host, path = parts(url)
    matches = [
        (len(domain + path_prefix), len(domain), verdict, domain + path_prefix)
        for verdict, domain, path_prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    return max(matches)[:1:-1] if matches else (None, None)


def pages(spark, urls):
    return table(spark, urls).toDF("page_id", "url")


@pytest.fixture(scope="module")
def lexicon(spark):
    return fit_lexicon(
        table(spark, [" ".join(BENIGN_WORDS).title(), "es a an the " * 9, None]),
        F.col("text"),
        KNOWN_WORDS,
    )


@pytest.fixture(scope="module")
def model(spark, lexicon):
    return fit_url_model(labelled_urls(spark), lexicon)


def test_job_applies_rules_and_blocks_unwanted_hosts_in_sample(spark, sample):
    urls = {
        row["page_id"]: row["url"]
        for row in pq.read_table(f"{sample}/pages.parquet").to_pylist()
    }
    expected = []
    for page_id, url in urls.items():
        rule, verdict = find_best_matching_rule(url, jobs.URL_RULES)
        # In the sample data, only unwanted sites have a hyphen in their hostname.
        expected.append(
            (
                page_id,
                *parts(url),
                rule,
                verdict or ("block" if "-" in parts(url)[0] else "allow"),
            )
        )
    assert collect_sorted_rows(
        jobs.url_verdicts(spark, sample), "page_id", "host", "path", "rule", "verdict"
    ) == sort_rows(expected)
    assert {row[3:] for row in expected} >= {
        (None, "block"),
        (None, "allow"),
        ("example.org/es/", "block"),
    }


def test_segmentation_matches_brute_force_minimum_cost(spark, any_size):
    rng = random.Random(0)
    corpus = ["".join(rng.choices("abé", k=rng.randint(1, 4))) for _ in range(60)]
    names = {"".join(rng.choices("aabbééx", k=rng.randint(1, 10))) for _ in range(150)}
    lexicon = fit_lexicon(table(spark, [" ".join(corpus)]), F.col("text"))
    costs = {
        word: -math.log(0.95 * count / len(corpus))
        for word, count in Counter(corpus).items()
    }

    def compute_cost(words):
        return sum(
            costs.get(word, UNKNOWN_COST + LETTER_COST * len(word)) for word in words
        )

    actual = dict(
        segment_names(
            create_local_table(spark, [(name,) for name in names], "name string"),
            lexicon,
        ).collect()
    )
    for name in names:
        splits = (
            offsets
            for count in range(len(name))
            for offsets in combinations(range(1, len(name)), count)
        )
        min_cost = min(
            compute_cost(
                name[start:end] for start, end in pairwise([0, *offsets, None])
            )
            for offsets in splits
        )
        assert "".join(actual[name]) == name and compute_cost(
            actual[name]
        ) == pytest.approx(min_cost)


def test_probabilities_match_reference_naive_bayes(spark, lexicon):
    rng = random.Random(1)
    url_words = [
        (rng.choices(BENIGN_WORDS, k=2), rng.choices(BENIGN_WORDS, k=rng.randrange(3)))
        for _ in range(60)
    ]
    urls = [f"http://{''.join(host)}/{'-'.join(path)}" for host, path in url_words]
    features = [
        [*(("host", word) for word in host), *(("path", word) for word in path)]
        for host, path in url_words
    ]
    labels = [rng.random() < 0.3 for _ in range(20)]
    counts = {True: Counter(), False: Counter()}
    for url_features, label in zip(features, labels):
        counts[label].update(url_features)
    vocab = counts[True].keys() | counts[False].keys()

    def score_class(url_features, label):
        likelihoods = (
            (counts[label][feature] + 0.1) / (counts[label].total() + 0.1 * len(vocab))
            for feature in url_features
            if feature in vocab
        )
        return (labels.count(label) + 1) * math.prod(likelihoods)

    fitted_model = fit_url_model(
        create_local_table(
            spark, list(zip(urls, [*labels, None])), "url string, blocked boolean"
        ),
        lexicon,
    )
    for row in classify_urls(
        pages(spark, urls), create_local_table(spark, [], RULES_SCHEMA), fitted_model
    ).collect():
        block_score, allow_score = (
            score_class(features[row.page_id], label) for label in (True, False)
        )
        assert row.block_probability == pytest.approx(
            block_score / (block_score + allow_score), abs=1e-6
        )
        assert row.host_words == url_words[row.page_id][0]


def test_classifies_held_out_hosts_by_words_not_substrings(spark, model):
    rng = random.Random(2)
    expected = {
        f"https://www.{rng.choice(BENIGN_WORDS)}{word}{rng.choice(BENIGN_WORDS)}24.test/en/7.html": verdict
        for words, verdict in (
            (BLOCKED_WORDS, "block"),
            (ALLOWED_WORDS, "allow"),
            (BENIGN_WORDS, "allow"),
        )
        for word in words
    }
    benign_urls = [
        "http://essex.test",
        "http://sexeducation.test/",
        "http://northernherald.test/casino-closes",
    ]
    result_df = classify_urls(
        pages(spark, [*expected, *benign_urls]),
        create_local_table(spark, [], RULES_SCHEMA),
        model,
        carry=["url"],
    )
    verdicts = dict(collect_sorted_rows(result_df, "url", "verdict"))
    assert sum(
        verdicts[url] == verdict for url, verdict in expected.items()
    ) >= 0.98 * len(expected)
    assert {verdicts[url] for url in benign_urls} == {"allow"}


def test_handles_edge_case_rows_and_conflicting_rules(spark, model, any_size):
    rules = [*jobs.URL_RULES, ("allow", "a.net", "/"), ("block", "net", "/ab")]
    rules += [("allow", "io", ""), ("block", "io", "")]
    urls = [
        None,
        "",
        "example.org/es/",
        "://",
        "http://a.org",
        "HTTP://A.Example.ORG/en/12?x#y",
        "x://org/É",
    ]
    urls += [
        "http://notexample.org/es/",
        "http://a.com:80/de/",
        "http://a.com/DE/",
        "http://É.com?u=http://b.org/",
    ]
    urls += [
        "http://a.net/abc",
        "http://b.net/abc",
        "http://x.io",
        "http://casino.org/\n%zz",
        "http://1.2.3.4/5",
    ]
    urls += [
        f"http://{'a.' * 3000}com/de/{'xy' * 5000}",
        *["http://hot.example.com/fr/"] * 12,
    ]
    rows = [*enumerate(urls), (None, urls[5]), (5, urls[5])]
    rules_df = create_local_table(
        spark,
        [*rules, rules[0], ("block", None, "/"), (None, "com", "/")],
        RULES_SCHEMA,
    )
    result_df = classify_urls(
        with_conflicting_columns(pages(spark, rows)),
        rules_df,
        model,
        carry=["page_id", "host", "row"],
    )
    rule_matches = [
        (page_id, *parts(url), *find_best_matching_rule(url, rules))
        for page_id, url in rows
    ]
    expected = [(*row, verdict or "allow") for *row, verdict in rule_matches]
    assert collect_sorted_rows(
        result_df, "page_id", "host", "path", "rule", "verdict"
    ) == sort_rows(expected)


def test_handles_empty_input_and_empty_training_data(spark):
    lexicon = fit_lexicon(table(spark, []), F.col("text"))
    rules_df = create_local_table(spark, [], RULES_SCHEMA)
    empty_model = fit_url_model(
        create_local_table(spark, [], "url string, blocked boolean"), lexicon
    )
    assert classify_urls(pages(spark, []), rules_df, empty_model).collect() == []
    result_df = classify_urls(
        pages(spark, ["http://casino.test"]), rules_df, empty_model
    )
    assert collect_sorted_rows(
        result_df, "verdict", "block_probability", "host_words"
    ) == [("allow", 0.5, ["casino", "test"])]
