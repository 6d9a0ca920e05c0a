from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from shopweave import storage
from shopweave.llm import queries
from shopweave.llm.url_filter import compile_rules, apply_url_rules, search
from shopweave.specs import load_definition
from shopweave.workspace import distribute_package
from tests.comparison import assert_matches_sql, data_dir, collect_sorted_rows
from tests.llm.corpora import table


def build_rule_index(spark, rules, **options):
    rules_df = spark.createDataFrame(rules, "host string, path string, verdict string")
    return compile_rules(rules_df, **options)


def collect_url_verdicts(spark, urls, index):
    verdicts_df = apply_url_rules(
        table(spark, "page_id long, url string", enumerate(urls)), index
    )
    return [
        row[1:]
        for row in collect_sorted_rows(
            verdicts_df, "page_id", "host", "path", "rule", "verdict"
        )
    ]


def test_sample_page_verdicts_match_sql(spark):
    input_dir = data_dir("sf0.01")
    assert_matches_sql(
        queries.url_verdicts(spark, input_dir),
        load_definition("url_verdicts"),
        input_dir,
    )


def test_handles_url_edge_cases(spark):
    long_host = "a." * 100_000 + "net"
    expected = {
        "HTTP://M.Example.NET/en/x?q=/de/": (
            "m.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://example.net?/": ("example.net", "", None, "allow"),
        "http://É.org/fr/é\n#://net/": ("É.org", "/fr/é\n", "org/fr/", "allow"),
        "http://example.com/x.net/": ("example.com", "/x.net/", None, "allow"),
        f"://{long_host}/": (long_host, "/", "net/", "block"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    index = build_rule_index(spark, queries.URL_RULES)
    assert (
        collect_url_verdicts(spark, [*expected] * 2, index) == [*expected.values()] * 2
    )
    assert collect_url_verdicts(spark, [], index) == []


def test_multi_file_rule_index_matches_brute_force(spark, chance):
    hosts = [
        ".".join(parts)
        for n in (1, 2, 3)
        for parts in product(["a", "bb", "ü"], repeat=n)
    ]
    paths = [
        "",
        *("/" + "".join(parts) for n in range(4) for parts in product("x/é", repeat=n)),
    ]
    rules = [
        (chance.choice(hosts), chance.choice(paths), chance.choice(["allow", "block"]))
        for _ in range(300)
    ]
    expected = []
    for host, path in product(hosts, paths):
        matching_rules = [
            (len(rule_host + rule_path), len(rule_host), rule_host + rule_path, verdict)
            for rule_host, rule_path, verdict in rules
            if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
        ]
        expected.append(
            (host, path, *max(matching_rules, default=(0, 0, None, "allow"))[2:])
        )
    index = build_rule_index(
        spark, [*rules, (None, "/", "block"), ("b", "b", "block")], file_bytes=4000
    )
    assert len(index.files) > 4
    assert (
        collect_url_verdicts(
            spark, [f"s://{host}{path}" for host, path, *_ in expected], index
        )
        == expected
    )


@pytest.mark.parametrize("mounted", [True, False])
def test_index_files_are_written_by_executors(spark, monkeypatch, tmp_path, mounted):
    distribute_package(spark)
    mount_config_key = "fs.viewfs.mounttable.rules.link./shared"
    spark._jsc.hadoopConfiguration().set(mount_config_key, tmp_path.as_uri())
    shared_dir = str(tmp_path) if mounted else "viewfs://rules/shared"
    with monkeypatch.context() as patch:
        patch.setattr("shopweave.workspace.shared_folder", lambda _: shared_dir)
        patch.setattr(
            storage, "write_file", lambda *_: pytest.fail("written outside a task")
        )
        rules = [(f"site{n}.example", "/", "block") for n in range(0, 100, 2)]
        index = build_rule_index(spark, rules, file_bytes=1000)
    assert len(set(index.files)) > 4
    actual = collect_url_verdicts(
        spark, [f"http://site{n}.example/" for n in range(100)], index
    )
    assert [verdict for *_, verdict in actual] == ["block", "allow"] * 50


def test_search_resolves_hash_collisions_by_key():
    entries = pa.record_batch({"digest": [1, 5, 5, 5], "key": ["a", "b", "c", "d"]})
    matches = search(
        entries, np.array([5, 5, 1, 9, 5]), pa.array(["d", "x", "b", "a", "b"])
    )
    assert sorted(pair for pairs in matches for pair in zip(*pairs)) == [(0, 3), (4, 1)]


def test_allows_urls_by_default_and_rejects_invalid_or_oversized_rules(spark):
    assert collect_url_verdicts(spark, ["http://a/"], build_rule_index(spark, [])) == [
        ("a", "/", None, "allow")
    ]
    with pytest.raises(ValueError, match="neither allow nor block"):
        build_rule_index(spark, [("a", "/", None)])
    with pytest.raises(ValueError, match="max_bytes"):
        build_rule_index(spark, [("a", "/", "block")], max_bytes=10)
