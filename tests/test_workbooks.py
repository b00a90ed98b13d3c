"""Tests for workbook decoding. The corrupt files are synthetic and intentionally malformed."""

import io
import tracemalloc
import zipfile
from collections import Counter
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from xml.etree import ElementTree

import pyarrow.parquet as pq
import pytest

from tests import samples
from tests.comparing import QUERIES
from tests.samples import (
    HEADER_ROW,
    RawCell,
    number,
    to_sorted_tuples,
    build_workbook,
    workbook_parts,
    yearly_sheets,
    zip_parts,
)
from tillroll.plans import ingestion
from tillroll.plans.warehouse import QUARANTINE, RAW_LINES, Warehouse
from tillroll.sources import workbooks, xlsx
from tillroll.sources.workbooks import HEADERS, YEARLY_SHEETS

FIRST, SECOND = YEARLY_SHEETS
SAMPLE_ROW = [1001, "85A", "MUG", 2, 40544.5, 2.55, 17, "Home"]
EXPECTED_LINE = (
    "1001",
    "85A",
    "MUG",
    2,
    datetime(2011, 1, 1, 12),
    Decimal("2.55"),
    17,
    "Home",
)


def decode(spark, *contents, **options):
    return workbooks.decode_workbooks(
        samples.create_df(spark, samples.uploads(*contents), "workbooks"), **options
    )


def patch_workbook(parts, part_name, old, new):
    assert old in parts[part_name]
    return zip_parts(parts | {part_name: parts[part_name].replace(old, new, 1)})


def test_cells_are_cast_or_counted_as_bad(spark):
    rich_text = "<is><r><t>BIG </t></r><r><rPr><b/></rPr><t>MUG</t></r><rPh><t>hint</t></rPh></is>"
    cases = [
        ("invoice", number("489434.0"), "489434"),
        ("invoice", number("1E+21"), "1" + "0" * 21),
        ("invoice", number("-0"), "0"),
        ("invoice", number("1E+40"), "1" + "0" * 40),
        ("invoice", number("-0.0120E3"), "-12"),
        ("invoice", number("4503599627370497.5"), "4503599627370497.5"),
        (
            "description",
            "a_x000D_\nb _x005F_x000D_ _xD83C__xDF81_ _x12_",
            "a\r\nb _x000D_ \U0001f381 _x12_",
        ),
        ("description", RawCell("str", "<v>tab_x0009_</v>"), "tab\t"),
        ("customer_id", number("4503599627370497.5"), None),
        ("quantity", number(f"7.{'0' * 50}1"), None),
        ("quantity", number("1200E-2"), 12),
        (
            "invoice_ts",
            RawCell("d", "<v>2011-03-04T05:06:07.800</v>"),
            datetime(2011, 3, 4, 5, 6, 8),
        ),
        (
            "invoice_ts",
            RawCell("d", "<v>2011-10-16T00:30:00.499</v>"),
            datetime(2011, 10, 16, 0, 30),
        ),
        ("stock_code", number("12.5"), "12.5"),
        ("stock_code", " 007 ", " 007 "),
        ("description", RawCell("inlineStr", rich_text), "BIG MUG"),
        (
            "description",
            RawCell("str", "<f>A1</f><v>from a formula</v>"),
            "from a formula",
        ),
        ("description", RawCell("e", "<v>#N/A</v>"), None),
        ("description", RawCell("b", "<v>1</v>"), "TRUE"),
        ("description", RawCell("s", "<v>99999</v>"), None),
        ("description", "a < b & \U0001f381\n", "a < b & \U0001f381\n"),
        ("description", "", None),
        (
            "description",
            RawCell("inlineStr", f"<is><t>deep</t>{'<r>' * 3000}{'</r>' * 3000}</is>"),
            "deep",
        ),
        ("quantity", number("1.2E1"), 12),
        ("quantity", number("9223372036854775807"), 2**63 - 1),
        ("quantity", number("9223372036854775808"), None),
        ("quantity", number("1.5"), None),
        ("quantity", number("1E-30"), None),
        ("quantity", number("1E+300"), None),
        ("quantity", number("NaN"), None),
        ("quantity", "12", None),
        ("quantity", RawCell("e", "<v>#DIV/0!</v>"), None),
        ("quantity", "", None),
        ("customer_id", number("200123.0"), 200123),
        ("customer_id", number("9007199254740993"), 2**53 + 1),
        ("price", number("2.5499999999999998"), Decimal("2.55")),
        ("price", number("1.00005"), Decimal("1.0001")),
        ("price", number("-1.00005"), Decimal("-1.0001")),
        ("price", number("1E-300"), Decimal(0)),
        ("price", number("1E-999999999"), Decimal(0)),
        ("price", number("1E14"), None),
        ("price", number("1E2147483647"), None),
        ("price", number("INF"), None),
        ("invoice_ts", number("40544.999999"), datetime(2011, 1, 2)),
        ("invoice_ts", number("40832.020833333336"), datetime(2011, 10, 16, 0, 30)),
        ("invoice_ts", number("-1.25"), datetime(1899, 12, 28, 18)),
        ("invoice_ts", number("2958465"), datetime(9999, 12, 31)),
        ("invoice_ts", number("2958466"), None),
        ("invoice_ts", number("1E+30"), None),
        (
            "invoice_ts",
            RawCell("d", "<v>2011-03-04T05:06:07</v>"),
            datetime(2011, 3, 4, 5, 6, 7),
        ),
        ("invoice_ts", "2011-03-04", None),
    ]
    rows = [
        [
            case_id if name == "country" else cell if name == column else None
            for name in HEADERS
        ]
        for case_id, (column, cell, _) in enumerate(cases)
    ]
    lines = {
        int(row.country): row
        for row in decode(spark, build_workbook(rows))
        .filter("sheet IS NOT NULL")
        .collect()
    }
    for case_id, (column, cell, expected) in enumerate(cases):
        is_bad_cell = expected is None and cell != "" and column != "description"
        assert (lines[case_id][column], lines[case_id].bad_cells) == (
            expected,
            int(is_bad_cell),
        ), cell


def test_decoding_is_independent_of_workbook_layout(spark):
    base_parts = workbook_parts(yearly_sheets([SAMPLE_ROW]))
    sheet_path = "xl/worksheets/s0.xml"
    reordered_sheets = {
        "Notes": [HEADER_ROW, SAMPLE_ROW],
        SECOND: [HEADER_ROW],
        FIRST: [
            ["Clerk", *HEADER_ROW[::-1], "Invoice"],
            [],
            ["", None],
            ["Sam", *SAMPLE_ROW[::-1], "second column"],
        ],
    }
    sheet_without_refs = ElementTree.fromstring(base_parts[sheet_path])
    for element in sheet_without_refs.iter():
        element.attrib.pop("r", None)
    date1904_parts = workbook_parts(
        yearly_sheets([[*SAMPLE_ROW[:4], 40544.5 - 1462, *SAMPLE_ROW[5:]]])
    )
    files = [
        zip_parts(base_parts),
        zip_parts(workbook_parts(yearly_sheets([SAMPLE_ROW]), shared_strings=False)),
        zip_parts(workbook_parts(reordered_sheets)),
        zip_parts(
            base_parts
            | {sheet_path: ElementTree.tostring(sheet_without_refs, encoding="utf-16")}
        ),
        patch_workbook(
            date1904_parts,
            "xl/workbook.xml",
            "<sheets>",
            '<workbookPr date1904="1"/><sheets>',
        ),
    ]
    lines = to_sorted_tuples(workbooks.get_invoice_lines(decode(spark, *files)))
    assert lines == [
        (workbook_id, FIRST, *EXPECTED_LINE) for workbook_id in range(1, len(files) + 1)
    ]


def test_headers_must_match_exactly_in_first_row(spark):
    invalid_sheets = {
        FIRST: [["invoice", *HEADER_ROW[1:-1]], SAMPLE_ROW],
        SECOND: [[], HEADER_ROW],
    }
    lines = to_sorted_tuples(
        workbooks.get_invoice_lines(
            decode(spark, zip_parts(workbook_parts(invalid_sheets)))
        )
    )
    assert lines == [
        (1, FIRST, None, *EXPECTED_LINE[1:-1], None),
        (1, SECOND, *[None] * 8),
    ]


def test_invalid_workbook_is_rejected_with_status_and_no_lines(spark):
    parts = workbook_parts(
        yearly_sheets(
            [SAMPLE_ROW, SAMPLE_ROW], [[*SAMPLE_ROW[:3], "many", *SAMPLE_ROW[4:]]]
        )
    )
    files = [
        zip_parts(parts),
        b"",
        zip_parts(parts)[:-40],
        zip_parts({"letter.txt": "Dear all"}),
        patch_workbook(parts, "xl/worksheets/s1.xml", "</sheetData></worksheet>", ""),
        patch_workbook(
            parts,
            "xl/worksheets/s1.xml",
            "<worksheet",
            '<!DOCTYPE a SYSTEM "a"><worksheet',
        ),
        zip_parts(
            {name: xml for name, xml in parts.items() if name != "xl/strings.xml"}
        ),
        zip_parts(
            workbook_parts(
                {
                    FIRST: [HEADER_ROW, SAMPLE_ROW],
                    SECOND.lower(): [HEADER_ROW, SAMPLE_ROW],
                }
            )
        ),
        build_workbook([]),
    ]
    decoded_df = decode(spark, *files)
    report = [
        row[2:] for row in to_sorted_tuples(workbooks.build_load_report(decoded_df))
    ]
    assert report == [
        ("loaded", 3, 1),
        *[("unreadable", 0, 0)] * 6,
        ("missing_sheet", 0, 0),
        ("loaded", 0, 0),
    ]
    rejected = to_sorted_tuples(
        workbooks.rejected_workbooks(decoded_df), "workbook_id", "content", "reason"
    )
    assert [content for _, content, _ in rejected] == files[1:-1]
    assert all(reason for _, _, reason in rejected) and SECOND in rejected[-1][2]


def test_large_workbook_is_split_across_partitions(spark):
    rows = [[invoice, *SAMPLE_ROW[1:]] for invoice in range(6000)]
    parts = workbook_parts(yearly_sheets(rows[:5000], rows[5000:]))
    row_with_comment = "<!-- " + "</row>" * 60_000 + ' --><row r="2500">'
    files = [
        zip_parts(parts),
        patch_workbook(
            parts, "xl/worksheets/s0.xml", '<row r="2500">', row_with_comment
        ),
    ]
    lines_df = decode(spark, *files, bytes_per_share=1 << 16).selectExpr(
        "workbook_id", "invoice", "spark_partition_id()"
    )
    actual = lines_df.collect()
    for expected_id in (1, 2):
        invoice_counts = Counter(
            invoice for workbook_id, invoice, _ in actual if workbook_id == expected_id
        )
        assert invoice_counts == Counter([None, *map(str, range(6000))])
    assert (
        len(
            {
                partition_id
                for workbook_id, _, partition_id in actual
                if workbook_id == 1
            }
        )
        > 1
    )


def test_reingestion_overwrites_tables(spark, tmp_path):
    cancelled_row = ["c7", *SAMPLE_ROW[1:]]
    guest_row = [*SAMPLE_ROW[:6], None, "Home"]
    first_dir = tmp_path / "first"
    second_dir = tmp_path / "second"
    output_dir = str(tmp_path / "warehouse")
    (first_dir / "north").mkdir(parents=True)
    (first_dir / "north" / "a.XLSX").write_bytes(
        build_workbook([SAMPLE_ROW, SAMPLE_ROW], [cancelled_row, guest_row])
    )
    (first_dir / "cut off.xlsx").write_bytes(build_workbook([SAMPLE_ROW])[:200])
    (first_dir / "readme.txt").write_text("not an upload")
    second_dir.mkdir()
    (second_dir / "b.xlsx").write_bytes(
        build_workbook([[*SAMPLE_ROW[:4], 40700, *SAMPLE_ROW[5:]]])
    )

    assert to_sorted_tuples(
        ingestion.ingest_folder(spark, str(first_dir), output_dir)
    ) == [(4, 1, 1, 2, 3, 1, 1, 1)]
    assert (
        Warehouse(spark, output_dir)
        .read(QUARANTINE)
        .first()
        .file_name.endswith("cut off.xlsx")
    )
    assert to_sorted_tuples(
        ingestion.ingest_folder(spark, str(second_dir), output_dir)
    ) == [(1, 0, 0, 1, 1, 1, 1, 0)]
    assert Warehouse(spark, output_dir).read(RAW_LINES).columns == list(HEADERS)


def test_every_workbook_in_folder_gets_load_status(spark, tmp_path, warehouse):
    uploads = {
        "a b%.xlsx": build_workbook([SAMPLE_ROW]),
        "empty.xlsx": b"",
        "_branch7.xlsx": build_workbook([SAMPLE_ROW, SAMPLE_ROW]),
        "_old/.c d.xlsx": build_workbook([SAMPLE_ROW] * 4),
        ".empty.xlsx": b"",
    }
    (tmp_path / "uploads" / "_old").mkdir(parents=True)
    for name, content in uploads.items():
        (tmp_path / "uploads" / name).write_bytes(content)
    audit = ingestion.ingest_folder(
        spark, str(tmp_path / "uploads"), warehouse.root
    ).first()
    assert (audit.total_raw_rows, audit.rejected_workbooks) == (7, 2)
    report = to_sorted_tuples(
        warehouse.read("reports/workbook_load"), "status", "line_count"
    )
    assert report == [
        ("loaded", 1),
        ("loaded", 2),
        ("loaded", 4),
        ("unreadable", 0),
        ("unreadable", 0),
    ]
    assert all(
        row.file_name.endswith("empty.xlsx") and row.reason
        for row in warehouse.read(QUARANTINE).collect()
    )


def test_hidden_files_are_read_lazily_from_source_path(spark, tmp_path):
    paths = [tmp_path / name for name in ("_a.xlsx", ".b c%[1],é.xlsx")]
    for path in paths:
        path.write_bytes(b"old")
    uploads_df = workbooks.read_workbook_folder(spark, str(tmp_path))
    for path, content in zip(paths, (b"one", b"two")):
        path.write_bytes(content)
    actual = sorted(
        (row.content, row.file_name.endswith("/_a.xlsx"))
        for row in uploads_df.collect()
    )
    assert actual == [(b"one", True), (b"two", False)]


@pytest.mark.parametrize("form", ["plain", "prefixed", "utf-16", "commented"])
def test_sheet_splits_read_each_row_once_in_bounded_memory(monkeypatch, form):
    monkeypatch.setattr(xlsx, "BLOCK_BYTES", 4099)
    parts = workbook_parts(yearly_sheets([[i, *SAMPLE_ROW[1:]] for i in range(3000)]))
    sheet_path = "xl/worksheets/s0.xml"
    anchor = '<from xmlns:d="drawing"><d:row>1</d:row></from>'
    parts[sheet_path] = parts[sheet_path].replace(
        "</sheetData>", f"</sheetData>{anchor}"
    )
    if form == "commented":
        parts[sheet_path] = parts[sheet_path].replace(
            "<sheetData>", "<!-- </row> --><sheetData>"
        )
    elif form != "plain":
        parts[sheet_path] = ElementTree.tostring(
            ElementTree.fromstring(parts[sheet_path]), form.replace("prefixed", "utf-8")
        )
    workbook = xlsx.Workbook(zip_parts(parts), YEARLY_SHEETS)
    tracemalloc.start()
    splits = [
        [int(cells[0][1]) for cells in workbook.rows(FIRST, HEADER_ROW, split, 3)]
        for split in range(3)
    ]
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sorted(sum(splits, [])) == list(range(3000)) and peak_bytes < 800_000
    assert all(splits) == (form in ("plain", "prefixed"))


def reference_parse_workbook(content):
    """Return a workbook's status, lines and bad cell count, using in-memory XML trees and Python decimals."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        return "unreadable", [], 0
    trees = {
        name: ElementTree.fromstring(archive.read(name)) for name in archive.namelist()
    }
    shared_strings = [
        "".join(item.itertext()) for item in trees.get("xl/sharedStrings.xml", [])
    ]
    targets = {
        rel.get("Id"): rel.get("Target") for rel in trees["xl/_rels/workbook.xml.rels"]
    }
    sheets = {
        sheet.get("name"): targets[sheet.items()[-1][1]]
        for sheet in trees["xl/workbook.xml"].find("{*}sheets")
    }
    if not set(YEARLY_SHEETS) <= set(sheets):
        return "missing_sheet", [], 0

    def read_cell(cell):
        text = "".join(cell.itertext())
        return (
            shared_strings[int(text)]
            if cell.get("t") == "s"
            else text if cell.get("t") else Decimal(text)
        )

    def cast_value(header, value):
        if header in ("Invoice", "StockCode", "Description", "Country"):
            return value if isinstance(value, str) else str(int(value))
        if isinstance(value, str):
            return None
        if header == "InvoiceDate":
            return datetime(1899, 12, 30) + timedelta(seconds=round(value * 86400))
        if header == "Price":
            return value.quantize(Decimal("0.0001"), ROUND_HALF_UP)
        return int(value) if value % 1 == 0 else None

    lines, bad_cells = [], 0
    for name in YEARLY_SHEETS:
        headers, *rows = [
            {cell.get("r")[0]: read_cell(cell) for cell in row if read_cell(cell) != ""}
            for row in trees[f"xl/{sheets[name]}"].find("{*}sheetData")
        ]
        for row in filter(None, rows):
            values = {
                headers[col]: cast_value(headers[col], value)
                for col, value in row.items()
                if headers[col] in HEADER_ROW
            }
            bad_cells += list(values.values()).count(None)
            lines.append((name, *[values.get(header) for header in HEADER_ROW]))
    return "loaded", lines, bad_cells


@pytest.fixture(scope="module")
def by_hand(small_dir):
    uploads = pq.read_table(f"{small_dir}/workbooks.parquet").to_pylist()
    return {
        (upload["workbook_id"], upload["file_name"]): reference_parse_workbook(
            upload["content"]
        )
        for upload in uploads
    }


@pytest.fixture(scope="module")
def lines_by_hand(by_hand):
    columns = ("workbook_id", "sheet", *HEADERS)
    return [
        dict(zip(columns, (key[0], *line), strict=True))
        for key, (_, lines, _) in by_hand.items()
        for line in lines
    ]


def is_cancelled(line):
    return (line["invoice"] or "").startswith(("C", "c"))


def is_fact(line):
    return line["customer_id"] is not None and (line["price"] or 0) > 0


def is_sale(line):
    return is_fact(line) and (line["quantity"] or 0) > 0 and not is_cancelled(line)


def test_read_workbooks(spark, small_dir, lines_by_hand):
    actual = QUERIES["read_workbooks"](spark, small_dir).collect()
    assert Counter(map(tuple, actual)) == Counter(
        tuple(line.values()) for line in lines_by_hand
    )


def test_workbook_load_report(spark, small_dir, by_hand):
    expected = sorted(
        (*key, status, len(lines), bad_cells)
        for key, (status, lines, bad_cells) in by_hand.items()
    )
    assert (
        to_sorted_tuples(QUERIES["workbook_load_report"](spark, small_dir)) == expected
    )


def test_ingest_warehouse_job(spark, small_dir, by_hand, lines_by_hand):
    lines_with_customer = [
        line for line in lines_by_hand if line["customer_id"] is not None
    ]
    assert QUERIES["ingest_warehouse_job"](spark, small_dir).first().asDict() == {
        "total_raw_rows": len(lines_by_hand),
        "missing_customer_rows": len(lines_by_hand) - len(lines_with_customer),
        "cancelled_rows": sum(map(is_cancelled, lines_by_hand)),
        "valid_sales_rows": sum(map(is_sale, lines_by_hand)),
        "fact_rows": sum(map(is_fact, lines_by_hand)),
        "dim_customer_rows": len(
            {(line["customer_id"], line["country"]) for line in lines_with_customer}
        ),
        "dim_product_rows": len(
            {line["stock_code"] for line in lines_by_hand} - {None}
        ),
        "rejected_workbooks": sum(
            status != "loaded" for status, _, _ in by_hand.values()
        ),
    }


def test_stream_workbook_ingest(spark, small_dir, lines_by_hand):
    lines_by_sheet = {}
    for line in lines_by_hand:
        lines_by_sheet.setdefault((line["workbook_id"], line["sheet"]), []).append(line)
    expected = [
        (
            *key,
            len(lines),
            sum(map(is_sale, lines)),
            max(filter(None, (x["invoice_ts"] for x in lines)), default=None),
        )
        for key, lines in sorted(lines_by_sheet.items())
    ]
    assert (
        to_sorted_tuples(QUERIES["stream_workbook_ingest"](spark, small_dir))
        == expected
    )


def test_empty_input_produces_zero_audit_counts(spark, empty_dir):
    assert to_sorted_tuples(QUERIES["ingest_warehouse_job"](spark, empty_dir)) == [
        (0,) * 8
    ]
    assert QUERIES["stream_workbook_ingest"](spark, empty_dir).isEmpty()
