"""Tests for license scanning on handwritten notices and against reference SQL."""

import pytest

from beltline.llm import queries
from beltline.llm.license_templates import TEMPLATES, Template
from beltline.llm.licenses import scan_licenses
from beltline.llm.queries_sql import BASE_LICENSE_PHRASES_SQL
from tests.llm.corpus import create_documents_df, edge_case_rows, generate_text
from tests.support import assert_same_rows, collect_dicts


def find_license_matches(spark, texts: list[str], *scan_args) -> list[list[tuple]]:
    rows = collect_dicts(
        scan_licenses(create_documents_df(spark, enumerate(texts)), *scan_args)
    )
    return [
        [(m["first_word"], m["label"], m["score"]) for m in row["matches"]]
        for row in rows
    ]


def test_each_template_notice_matches_only_its_own_license(spark):
    texts = [
        f"{generate_text(7, 1)} {template.notice.upper()} {generate_text(3, 2)}"
        for template in TEMPLATES
    ]
    for template, matches in zip(TEMPLATES, find_license_matches(spark, texts)):
        assert {label for _, label, _ in matches} == {template.label}
        assert max(score for _, _, score in matches) == 1


def test_matches_use_word_offsets_and_require_contiguous_phrases(spark):
    cases = {
        "CC-BY-NC, cc cc_by\nnc": [(0, "cc-by-nc", 1), (4, "cc-by-nc", 1)],
        generate_text(60_000, 0) + " under the MIT License": [(60_000, "mit", 1)],
        "the mit license": [],
        "under a mit license, under the new mit license": [],
        "under the MİT license, cc by ncé, apache license version 20, nc by cc": [],
    }
    assert find_license_matches(spark, list(cases)) == list(cases.values())


def test_wording_may_vary_but_key_phrases_are_mandatory(spark):
    templates = [
        Template(
            "made-up", "you may [copy this freely] so long as you [name the author]"
        )
    ]
    texts = [
        "You can copy this freely, so long as you always name the author.",
        "You may copy this freely, so long as you pay the author.",
        f"copy this freely {generate_text(30, 0)} name the author",
    ]
    (match,), *others = find_license_matches(spark, texts, templates)
    assert match == (2, "made-up", pytest.approx(11 / 12)) and others == [[], []]
    assert find_license_matches(spark, texts[:1], templates, 0.95) == [[]]


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = collect_dicts(scan_licenses(create_documents_df(spark, edge_case_rows())))
    assert [row["n_words"] for row in rows] == [0, 0, 0, 1, 0, 2, 1, 60_000, 70, 70, 70]
    assert all(row["matches"] == [] for row in rows)
    assert scan_licenses(create_documents_df(spark, [])).collect() == []


def test_query_matches_reference_sql_in_one_pass_without_udf_or_shuffle(
    spark, folder, duck, capsys
):
    actual_df = queries.license_labels(spark, folder)
    actual_df.explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("regexp_extract_all") == 1
        and "Python" not in plan
        and "Exchange" not in plan
    )
    expected = duck.sql(BASE_LICENSE_PHRASES_SQL).to_arrow_table()
    assert_same_rows(actual_df.select(expected.column_names), expected)
    assert {"gpl-3", "mit"} <= {
        row.labels for row in actual_df.select("labels").distinct().collect()
    }
