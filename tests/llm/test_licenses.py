"""Test the license scan's filtered join against brute-force matching of blocks and templates."""

import random

import duckdb
import pytest

from stockgap.llm.license_texts import NAMED_LICENSES_SQL, TEMPLATES
from stockgap.llm.licenses import scan_licenses, words_of
from stockgap.llm.queries import license_report
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import make_documents, get_physical_plan, random_text


@pytest.mark.parametrize("percent", [60, 100])
def test_scan_matches_brute_force(spark, percent):
    rng, stride = random.Random(percent), 7
    vocab = [f"w{n}" for n in range(24)]
    templates = {
        " ".join(rng.sample(vocab, size)): f"label{size}" for size in range(1, 8)
    }
    texts = [
        rng.choices([*vocab, "other"], range(1, 26), k=rng.randrange(60))
        for _ in range(100)
    ]
    docs_df = make_documents(spark, enumerate(map(" ".join, texts)))
    result_df = scan_licenses(
        docs_df, templates=templates, percent=percent, stride=stride
    )
    for text, row in zip(texts, sorted(result_df.collect()), strict=True):
        expected = [
            (start, label, overlap / len(template_words))
            for start in range(0, max(len(text) - stride, 1), stride)
            for template_words, label in (
                (set(words_of(t)), label) for t, label in templates.items()
            )
            if 100
            * (overlap := len(template_words & set(text[start : start + 2 * stride])))
            >= percent * len(template_words)
        ]
        assert row.matches == expected


def test_reports_license_names_and_notices_for_each_row(spark, tmp_path):
    mit_grant = next(
        text for text in TEMPLATES if text.startswith("Permission is hereby")
    )
    edited_grant = mit_grant.replace("associated", "related").replace(
        " of ", "\n * of "
    )
    rows = [
        (1, "An MIT-License; the GNU General\nPublic LICENSE. mit license"),
        (2, f"{random_text(random.Random(1), 5000)} {edited_grant}"),
        (3, "mit licenses, émit license, mit\xa0license"),
        (4, None),
        (4, None),
        (None, "All rights reserved."),
    ]
    make_documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_rows(license_report(spark, str(tmp_path))) == [
        (1, 10, 3, 1, 8, "gpl,mit", "gpl,mit", 0),
        (2, 45_020, 0, None, None, "", "mit", 18 / 19),
        (3, 5, 0, None, None, "", "", 0),
        (4, 0, 0, None, None, "", "", 0),
        (4, 0, 0, None, None, "", "", 0),
        (None, 3, 0, None, None, "", "proprietary", 1),
    ]


def test_named_licenses_match_reference_sql_without_python_udfs(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").to_view("documents")
        expected = connection.sql(NAMED_LICENSES_SQL).to_arrow_table()
    report_df = license_report(spark, sample_dir)
    assert_same_rows(report_df.select(*expected.column_names), expected)
    assert not any(
        node in get_physical_plan(report_df)
        for node in ("Python", "Arrow", "NestedLoop")
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(make_documents(spark, [])).collect() == []


def test_rejects_template_too_long_for_block(spark):
    with pytest.raises(ValueError, match="stride"):
        scan_licenses(make_documents(spark, []), stride=5)
