from __future__ import annotations

import re

import pytest

from shopweave.llm import queries
from shopweave.llm.license_scan import scan_licenses
from shopweave.llm.license_templates import LICENSE_NOTICES, LicenseTemplate
from shopweave.specs import load_definition
from tests.comparison import assert_matches_sql, data_dir, collect_sorted_rows
from tests.llm.corpora import create_documents_df, prose

MIT_NOTICE = next(notice.text for notice in LICENSE_NOTICES if notice.label == "mit")


def test_sample_corpus_base_phrases_match_sql(spark):
    input_dir = data_dir("sf0.01")
    base_findings_df = queries.license_findings(spark, input_dir).drop(
        "labels", "score"
    )
    assert_matches_sql(
        base_findings_df, load_definition("license_phrase_places"), input_dir
    )


def test_query_plan_has_no_python_operators(spark, capsys):
    queries.license_findings(spark, data_dir("sf0.001")).explain()
    assert not re.search(
        "Python|Pandas|Arrow|ExistingRDD|Cartesian", capsys.readouterr().out
    )


def test_reports_phrase_positions_for_edge_cases(spark, chance):
    expected = {
        "MIT\n--LICENSE, mit_license; Apache license": (
            6,
            3,
            0,
            4,
            "apache,mit",
            "apache,mit",
            1,
        ),
        "GNU Lesser General Public License": (5, 1, 2, 2, "gpl", "gpl,lgpl", 1),
        "general public x license, submit license, mit licenseé": (
            8,
            0,
            None,
            None,
            "",
            "",
            0,
        ),
        "Licensed under CC BY-NC 4.0.": (7, 0, None, None, "", "cc-by-nc", 1),
        f"{prose(chance, 90_000)} mit license": (
            90_002,
            1,
            90_000,
            90_000,
            "mit",
            "mit",
            1,
        ),
        "mit license " * 5000: (10_000, 5000, 0, 9998, "mit", "mit", 1),
        "mit": (1, 0, None, None, "", "", 0),
        "": (0, 0, None, None, "", "", 0),
        None: (0, 0, None, None, "", "", 0),
    }
    rows = list(enumerate(expected))
    rows = [(None, rows[1][1]), rows[0], *rows]
    assert collect_sorted_rows(scan_licenses(create_documents_df(spark, rows))) == [
        (doc_id, *expected[text]) for doc_id, text in rows
    ]


def test_matches_edited_notice_but_not_scattered_fragments(spark, chance):
    words = MIT_NOTICE.split()
    edited_words = [*words[:9], "or", "company", *words[9:18], *words[19:]]
    fragments = [
        f"{' '.join(words[offset : offset + 6])} {prose(chance, 30)}"
        for offset in range(0, 30, 6)
    ]
    texts = [MIT_NOTICE, *map(" ".join, (edited_words, fragments, words[:10]))]
    actual = collect_sorted_rows(
        scan_licenses(create_documents_df(spark, enumerate(texts))),
        "doc_id",
        "labels",
        "score",
    )
    assert actual == [
        (0, "mit", 1),
        (1, "mit", 1 - 1 / len(words)),
        (2, "", 0),
        (3, "", 0),
    ]


def test_handles_empty_input_and_rejects_empty_template(spark):
    assert scan_licenses(create_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="need a word"):
        scan_licenses(create_documents_df(spark, []), [LicenseTemplate("none", "...")])
