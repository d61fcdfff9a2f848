"""Tests for reading Excel price lists, using synthetic workbooks, some deliberately corrupted."""

import io
import random
import re
import zipfile
from collections import defaultdict
from contextlib import suppress
from datetime import date, datetime

import pytest
from pyspark.sql.functions import lit

from stockgap.jobs import queries
from stockgap.jobs.price_archive import (
    check_workbooks,
    import_workbooks,
    rebuild_history,
)
from stockgap.sources import xlsx
from stockgap.sources.tables import Sources
from tests.compare import collect_rows
from tests.excel import HEADERS, RawCell, make_price_list, make_workbook, make_zip
from tests.tables import SHEET

ITEM, GROSS, NET = HEADERS
ERROR_CELL = RawCell('t="e"><v>#N/A</v>')


@pytest.fixture
def workbooks_of(sources_of):
    """Return a workbook table factory taking file contents and optional names. IDs start at 1."""

    def build(*contents, names=None):
        files = zip(names or ["p.xlsx"] * len(contents), contents, strict=True)
        rows = [(workbook_id, *file) for workbook_id, file in enumerate(files, start=1)]
        return sources_of(price_workbooks=rows).price_workbooks

    return build


def test_prices_round_trip_in_every_layout(workbooks_of, output):
    rng = random.Random(1)
    rows = [
        (f" И<{n}>& ", rng.uniform(0, 1e4), rng.uniform(-1, 1e-6)) for n in range(6000)
    ]
    ignored_sheet = {1: HEADERS, 2: ("decoy", 1, 1)}
    sheets = {"first": ignored_sheet, SHEET: dict(enumerate([HEADERS, *rows], start=1))}
    layouts = [
        make_workbook(sheets),
        make_workbook(sheets, shared=False),
        make_workbook(sheets, addressed=False),
    ]
    assert collect_rows(import_workbooks(workbooks_of(*layouts), output)) == [
        (workbook_id, row_no, *row)
        for workbook_id in (1, 2, 3)
        for row_no, row in enumerate(rows, start=2)
    ]


def test_duplicate_headers_resolve_to_leftmost_column(workbooks_of, output):
    headers = (f"{NET} ", NET, "Код товара (учётный)", ITEM, NET, *[None] * 23, GROSS)
    content = make_workbook(
        {SHEET: {1: headers, 7: (1, 2, "left", "right", 3, *[0] * 23, 4)}}
    )
    assert collect_rows(import_workbooks(workbooks_of(content), output)) == [
        (1, 7, "left", 4, 2)
    ]


def test_prices_must_be_numeric_and_codes_must_be_text_or_integers(
    workbooks_of, output
):
    rich_text_runs = "<r><t>ri</t></r><r><t>ch_x000D_</t></r><rPh><t>hint</t></rPh>"
    valid_cases = {
        ("formula", RawCell("><f>1+2</f><v>3</v>"), RawCell("><f>1+1</f><v>2</v>")): (
            "formula",
            3,
            2,
        ),
        (RawCell('t="str"><f>A1</f><v>computed</v>'), "12.5", 1): ("computed", 0, 1),
        (RawCell(f't="inlineStr"><is>{rich_text_runs}</is>'), ERROR_CELL, 1): (
            "rich\r",
            0,
            1,
        ),
        (15406.0, None, 0): ("15406", 0, 0),
        (RawCell("><v>1.2E+12</v>"), 1, -1): ("1200000000000", 1, -1),
        (12345678901234567891, 1, 1): ("12345678901234567891", 1, 1),
    }
    invalid_rows = [
        (1.5, 1, 1),
        (ERROR_CELL, 1, 1),
        ("", 1, 1),
        ("A", 1, "2"),
        (None, None, ERROR_CELL),
    ]
    invalid_rows += [
        ("A", 1, RawCell('t="b"><v>1</v>')),
        ("A", 1, RawCell("><v>NaN</v>")),
    ]
    blank_rows = [
        (None, None, None, "a note"),
        ("", RawCell("><f>1+1</f>"), RawCell('t="b"><v>1</v>')),
    ]
    workbooks = workbooks_of(make_price_list(*valid_cases, *invalid_rows, *blank_rows))
    assert [
        row[2:] for row in collect_rows(import_workbooks(workbooks, output))
    ] == list(valid_cases.values())
    assert collect_rows(check_workbooks(workbooks)) == [
        (1, "ok", len([*valid_cases, *invalid_rows]), len(valid_cases), 3)
    ]


def test_invalid_workbooks_are_reported_without_failing_import(
    spark, workbooks_of, output
):
    valid_workbook = make_price_list(("A", 2, 1))
    cases = [
        (None, "unreadable"),
        (b"code;gross;net", "unreadable"),
        (valid_workbook[: len(valid_workbook) // 2], "unreadable"),
        (make_zip({"readme.txt": "no workbook"}), "unreadable"),
        (make_price_list(("A", 2, 1), (RawCell("><unclosed>"), 2, 1)), "unreadable"),
        (make_workbook({SHEET.upper(): {1: HEADERS, 2: ("A", 2, 1)}}), "no_sheet"),
        (make_workbook({SHEET: {1: (ITEM, NET), 2: ("A", 1)}}), "no_column"),
        (make_workbook({SHEET: {2: HEADERS, 3: ("A", 2, 1)}}), "no_column"),
        (make_workbook({SHEET: {}}), "no_column"),
        (make_price_list(), "empty"),
    ]
    workbooks = workbooks_of(
        *[content for content, _ in cases],
        make_price_list(("A", 2, None)),
        valid_workbook,
    )
    statuses = [status for _, status in cases]
    assert [row[1] for row in collect_rows(check_workbooks(workbooks))] == [
        *statuses,
        "ok",
        "ok",
    ]
    assert collect_rows(import_workbooks(workbooks, output)) == [(12, 2, "A", 2, 1)]
    rejected_df = spark.read.parquet((output / "workbooks_left_out").path)
    reasons = [*statuses, "no_usable_rows"]
    assert collect_rows(rejected_df, "workbook_id", "reason") == list(
        enumerate(reasons, start=1)
    )


def make_corrupt_lzma_zip():
    """Build a synthetic zip archive with a deliberately corrupted LZMA member."""
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w", zipfile.ZIP_LZMA) as archive:
        archive.writestr("_rels/.rels", "<Relationships/>" * 20)
    return content.getvalue()[:50] + b"\xff" * 10 + content.getvalue()[60:]


def test_workbook_jobs_tolerate_corrupt_lzma_and_row_number_overflow(
    spark, workbooks_of, output
):
    overflow_workbook = make_workbook({SHEET: {1: HEADERS, 10**20: ("A", 2, 1)}})
    workbooks = workbooks_of(
        make_corrupt_lzma_zip(), overflow_workbook, make_price_list(("A", 2, 1))
    )
    workbooks = workbooks.withColumn("file_name", lit("p_2023-08-01_06-12-00.xlsx"))
    assert [row[1] for row in collect_rows(check_workbooks(workbooks))] == [
        "unreadable"
    ] * 2 + ["ok"]
    for job in (import_workbooks, lambda *args: rebuild_history(*args).read()):
        assert collect_rows(job(workbooks, output), "i_code") == [("A",)]
        rejected_df = spark.read.parquet((output / "workbooks_left_out").path)
        assert collect_rows(rejected_df, "reason") == [("unreadable",)] * 2


def test_read_columns_does_not_raise_on_random_corruption():
    rng = random.Random(2)
    valid_workbook = make_price_list(("A", 2, 1), ("B", 4, 3))
    headers = [re.compile(header) for header in HEADERS]
    expected = xlsx.read_columns(valid_workbook, SHEET, headers)
    for _ in range(5000):
        corrupted = bytearray(valid_workbook)
        for _ in range(rng.randint(1, 3)):
            corrupted[rng.randrange(len(corrupted))] = rng.choice(
                [0, 12, 14, 255, rng.randrange(256)]
            )
        assert xlsx.read_columns(bytes(corrupted), SHEET, headers) in (
            expected,
            ("unreadable", []),
        )


def test_rebuild_history_uses_latest_non_empty_load_per_day(
    spark, workbooks_of, output
):
    archive = {
        "replaced_2023-07-01_06-12-00.xlsx": make_price_list(("replaced", 1, 1)),
        "part one_2023-07-01_09-00-00.xlsx": make_price_list(
            ("A", 2, 1.005), ("A", 2, 1.005)
        ),
        "part two_2023-07-01_09-00-00.xlsx": make_price_list(("B", None, 3)),
        "empty_2023-07-01_23-59-59.xlsx": make_price_list(),
        "p_2023-01-01_00-00-00_2023-07-02_00-00-00.xlsx": make_price_list(("C", 5, 4)),
    }
    invalid_names = [
        "p.xlsx",
        "p_2023-07-03_06-12-00.XLSX",
        "p_2023-07-03_06-12-00.xlsx\n",
    ]
    invalid_timestamps = [
        "2023-02-30_06-12-00",
        "2023-07-03_24-00-00",
        "2023-07-03_06-12-60",
    ]
    invalid_names += [f"p_{timestamp}.xlsx" for timestamp in invalid_timestamps]
    archive |= dict.fromkeys(invalid_names, make_price_list(("unstamped", 1, 1)))
    for _ in range(2):
        history = rebuild_history(
            workbooks_of(*archive.values(), names=list(archive)), output
        )
    first_day_load = (datetime(2023, 7, 1, 9), date(2023, 7, 1))
    assert collect_rows(history.read()) == [
        (*first_day_load, "A", 2, 1.005),
        (*first_day_load, "A", 2, 1.005),
        (*first_day_load, "B", 0, 3),
        (datetime(2023, 7, 2), date(2023, 7, 2), "C", 5, 4),
    ]
    rejected_df = spark.read.parquet((output / "workbooks_left_out").path)
    assert dict(collect_rows(rejected_df, "file_name", "reason")) == {
        **dict.fromkeys(invalid_names, "no_load_time"),
        "empty_2023-07-01_23-59-59.xlsx": "empty",
    }


def parse_prices_with_regex(content):
    """Yield cleaned price rows using regexes, which suffice for the simple sample workbooks."""
    if not content or not zipfile.is_zipfile(io.BytesIO(content)):
        return
    archive = zipfile.ZipFile(io.BytesIO(content))
    parts = {name: archive.read(name).decode() for name in archive.namelist()}
    if not (
        sheet_match := re.search(
            f'name="{SHEET}" sheetId="(.)"', parts["xl/workbook.xml"]
        )
    ):
        return
    shared_strings = re.findall(
        "<t.*?>(.*?)</t>", parts.get("xl/sharedStrings.xml", "")
    )
    grid = defaultdict(dict)
    cell_pattern = r'<c r="([A-Z])(\d+)"(?: t="(\w+)")?>.*?<[vt][^>]*>(.*?)</[vt]>'
    for column, row_no, cell_type, text in re.findall(
        cell_pattern, parts[f"xl/worksheets/sheet{sheet_match[1]}.xml"]
    ):
        value = (
            shared_strings[int(text)]
            if cell_type == "s"
            else text if cell_type else float(text)
        )
        grid[int(row_no)][column] = None if cell_type == "e" else value
    columns = {
        re.sub("Код товара.*", ITEM, title): letter
        for letter, title in grid.pop(1, {}).items()
    }
    for row_no, row in grid.items() if columns.keys() >= set(HEADERS) else ():
        item, gross, net = (row.get(columns[header]) for header in HEADERS)
        if item is not None and isinstance(net, float):
            code = item if isinstance(item, str) else f"{item:.0f}"
            yield row_no, code, gross if isinstance(gross, float) else 0, net


def test_sample_workbooks_match_reference_parser(spark, sample_dir):
    workbooks = Sources.from_folder(spark, sample_dir).price_workbooks.collect()
    rows_by_workbook = {
        workbook.workbook_id: list(parse_prices_with_regex(workbook.file_bytes))
        for workbook in workbooks
    }
    expected = sorted(
        (workbook_id, *row)
        for workbook_id, rows in rows_by_workbook.items()
        for row in rows
    )
    assert len(expected) > 1000
    assert collect_rows(queries.price_workbook_read(spark, sample_dir)) == expected
    valid_row_counts = collect_rows(
        queries.price_workbook_check(spark, sample_dir), "workbook_id", "kept_rows"
    )
    assert dict(valid_row_counts) == {
        workbook_id: len(rows) for workbook_id, rows in rows_by_workbook.items()
    }

    history = []
    for workbook in workbooks:
        with suppress(ValueError):
            loaded_at = datetime.strptime(
                workbook.file_name[-25:], "_%Y-%m-%d_%H-%M-%S.xlsx"
            )
            history += [
                (loaded_at, loaded_at.date(), *row[1:])
                for row in rows_by_workbook[workbook.workbook_id]
            ]
    latest_load_by_day = {day: loaded_at for loaded_at, day, *_ in sorted(history)}
    expected_history = sorted(
        row for row in history if row[0] == latest_load_by_day[row[1]]
    )
    assert (
        collect_rows(queries.price_archive_rebuild(spark, sample_dir))
        == expected_history
    )
