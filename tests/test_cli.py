"""Tests for the command-line interface."""

import os
import subprocess
import sys
from pathlib import Path

import pytest

import offermill
from offermill.cli import build_parser, run
from offermill.sources.workspace import Workspace
from tests.support.expected import JOBS
from tests.support.page_rules import LIST_URL
from tests.support.tables import collect_sorted_tuples

CONFIG = """
[site]
host = "https://other.example"

[site.selectors.cards]
tag = "li"
many = true
fields.href = { tag = "a", attribute = "href" }
fields.published_date = { tag = "time" }

[profile]
bold = { tag = "b", many = true }
"""


def run_cli(spark, *args):
    return run(spark, build_parser().parse_args(list(map(str, args))))


def test_every_job_has_help(capsys):
    parser = build_parser()
    for args in (["--help"], *([name, "--help"] for name in JOBS)):
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args(args)
        assert exc_info.value.code == 0 and "usage" in capsys.readouterr().out


def test_parses_list_and_optional_numeric_options():
    parse = build_parser().parse_args
    assert parse(
        ["stream_delayed_retry", "--out", "o", "--delay-hours", "0", "1.5"]
    ).delay_hours == [0, 1.5]
    assert (
        parse(
            ["recrawl_schedule", "--out", "o", "--weekly-fetches", "90"]
        ).weekly_fetches
        == 90
    )


def test_every_job_is_documented():
    root = Path(offermill.__file__).parents[1]
    for doc_path in ("README.md", "docs/jobs.md"):
        text = (root / doc_path).read_text(encoding="utf-8")
        assert [name for name in JOBS if f"`{name}`" not in text] == []


def test_config_file_overrides_site_and_selectors(spark, tables, tmp_path, out):
    config_path = tmp_path / "site.toml"
    config_path.write_text(CONFIG)
    tables.add(
        "result_captures",
        {"url": "p", "body": '<li><a href="/1"></a><time>today</time></li>'},
    )
    tables.add("pages", {"page_id": 7, "html": "<b>one</b><b>two</b>"})
    common_args = ("--data", tables.folder, "--out", out, "--config", config_path)
    run_cli(spark, "card_explode", *common_args)
    snapshot_df = Workspace(spark, out).snapshot("card_explode").read()
    assert collect_sorted_tuples(snapshot_df, "url", "published_date") == [
        ("https://other.example/1", "today")
    ]
    assert collect_sorted_tuples(run_cli(spark, "selector_extract", *common_args)) == [
        (7, 0, "one"),
        (7, 1, "two"),
    ]


def test_keyword_parameters_become_cli_options(spark, tables, out):
    tables.add("log_lines", {"line": "now - x - Fail"})
    common_args = ("--data", tables.folder, "--out", out)
    assert run_cli(spark, "log_failure_streaks", *common_args).count() == 0
    assert (
        run_cli(spark, "log_failure_streaks", *common_args, "--min-failures", 1).count()
        == 1
    )
    assert collect_sorted_tuples(
        run_cli(spark, "incremental_ingest", *common_args, "--day", "2023-07-01"),
        "messages",
    ) == [(0,)]


def test_module_entry_point_runs_job_on_text_file(tmp_path):
    (tmp_path / "seeds.txt").write_text(" first-seed\n\nfirst-seed\n")
    args = ["seed_scan", "--input", "start_url_lines=text:seeds.txt", "--out", "out"]
    args += ["--set", "spark.sql.parquet.compression.codec=gzip"]
    env = os.environ | {"PYTHONPATH": str(Path(offermill.__file__).parents[1])}
    command = [sys.executable, "-m", "offermill"]
    stdout = subprocess.check_output(
        [*command, *args], cwd=tmp_path, env=env, text=True
    )
    assert "|first-seed|    2|" in stdout
    assert list((tmp_path / "out" / "seed_scan").glob("snapshot=*/*.gz.parquet"))
