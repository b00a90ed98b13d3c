"""Test data builders. All invoices, customers, scores and files are synthetic."""

from __future__ import annotations

import io
import random
import zipfile
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from typing import NamedTuple
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillroll.schemas import INPUT_SCHEMAS
from tillroll.sources.workbooks import HEADERS, YEARLY_SHEETS

_LINE_FIELDS = {
    "invoice": pa.string(),
    "stock_code": pa.string(),
    "description": pa.string(),
    "quantity": pa.int64(),
    "invoice_ts": pa.timestamp("us"),
    "price": pa.decimal128(18, 4),
    "customer_id": pa.int64(),
    "country": pa.string(),
}
_BATCH_FIELDS = {
    "line_id": pa.int64(),
    "batch_no": pa.int32(),
    "sent_ts": pa.timestamp("us"),
}
SCHEMAS = {
    "raw_transactions": pa.schema(_LINE_FIELDS),
    "transaction_feed": pa.schema(_BATCH_FIELDS | _LINE_FIELDS),
    "workbooks": pa.schema(
        {"workbook_id": pa.int64(), "file_name": pa.string(), "content": pa.binary()}
    ),
    "model_scores": pa.schema(
        {
            "score_id": pa.int64(),
            "customer_id": pa.int64(),
            "model": pa.string(),
            "scored_ts": pa.timestamp("us"),
            "churn_score": pa.float64(),
            "spend_score": pa.float64(),
        }
    ),
    "campaign_notes": pa.schema({"campaign": pa.string(), "note": pa.string()}),
}


def line(
    customer_id=1,
    when="2011-01-10 10:00",
    invoice="1",
    quantity=1,
    price="1",
    **overrides,
) -> dict:
    """Build an invoice line. The defaults represent a valid sale."""
    return {
        "invoice": invoice,
        "stock_code": "A",
        "description": "MUG",
        "quantity": quantity,
        "invoice_ts": datetime.fromisoformat(when) if isinstance(when, str) else when,
        "price": None if price is None else Decimal(price),
        "customer_id": customer_id,
        "country": "Home",
        **overrides,
    }


def feed_line(line_id, batch_no=1, sent="2012-01-02 08:00", **fields) -> dict:
    return {
        "line_id": line_id,
        "batch_no": batch_no,
        "sent_ts": datetime.fromisoformat(sent),
        **line(**fields),
    }


def score(
    score_id,
    customer_id,
    churn_score,
    spend_score=100.0,
    model="live",
    when="2011-08-01",
) -> dict:
    return {
        "score_id": score_id,
        "customer_id": customer_id,
        "model": model,
        "scored_ts": datetime.fromisoformat(when),
        "churn_score": churn_score,
        "spend_score": spend_score,
    }


def create_df(
    spark: SparkSession, rows: list[dict], table: str = "raw_transactions"
) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, SCHEMAS[table]), INPUT_SCHEMAS[table]
    )


def columns(spark: SparkSession, **values) -> DataFrame:
    return spark.createDataFrame(pa.table(values))


def to_sorted_tuples(df: DataFrame, *column_names: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    rows = [
        tuple(row)
        for row in (df.select(*column_names) if column_names else df).collect()
    ]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def write_inputs(directory: Path, tables: dict[str, list[dict]]) -> str:
    """Write all input tables to ``directory`` as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            directory / f"{name}.parquet",
        )
    return str(directory)


class RawCell(NamedTuple):
    """A worksheet cell specified by its type attribute and inner XML."""

    kind: str
    xml: str


def number(text: str) -> RawCell:
    return RawCell("n", f"<v>{text}</v>")


HEADER_ROW = list(HEADERS.values())
_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def workbook_parts(
    sheets: dict[str, list[list]], shared_strings: bool = True
) -> dict[str, str]:
    """Build a workbook's XML parts, keyed by path. Cells are text, numbers, ``RawCell`` or None (omitted)."""
    string_indices: dict[str, int] = {}

    def render_text(text: str) -> str:
        return f'<t xml:space="preserve">{escape(text)}</t>'

    def render_cell(address: str, value) -> str:
        if isinstance(value, str) and shared_strings:
            value = RawCell(
                "s", f"<v>{string_indices.setdefault(value, len(string_indices))}</v>"
            )
        elif isinstance(value, str):
            value = RawCell("inlineStr", f"<is>{render_text(value)}</is>")
        elif not isinstance(value, RawCell):
            value = number(str(value))
        return f'<c r="{address}" t="{value.kind}">{value.xml}</c>'

    def render_row(row_number: int, values: list) -> str:
        cells = [
            (chr(ord("A") + column), value)
            for column, value in enumerate(values)
            if value is not None
        ]
        return f'<row r="{row_number}">{"".join(render_cell(f"{letter}{row_number}", value) for letter, value in cells)}</row>'

    def render_relationships(targets: list[tuple[str, str]]) -> str:
        relationships = [
            f'<Relationship Id="r{index}" Type="{_RELATIONSHIPS_NS}/{kind}" Target="{target}"/>'
            for index, (kind, target) in enumerate(targets)
        ]
        namespace = "http://schemas.openxmlformats.org/package/2006/relationships"
        return f'<Relationships xmlns="{namespace}">{"".join(relationships)}</Relationships>'

    parts = {}
    for index, rows in enumerate(sheets.values()):
        rows_xml = "".join(
            render_row(row_number, values) for row_number, values in enumerate(rows, 1)
        )
        parts[f"xl/worksheets/s{index}.xml"] = (
            f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'
        )
    sheets_xml = "".join(
        f'<sheet name="{name}" r:id="r{index}"/>' for index, name in enumerate(sheets)
    )
    targets = [
        ("worksheet", f"worksheets/s{index}.xml") for index in range(len(sheets))
    ]
    return parts | {
        "_rels/.rels": render_relationships([("officeDocument", "xl/workbook.xml")]),
        "xl/workbook.xml": f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": render_relationships(
            [*targets, ("sharedStrings", "/xl/strings.xml")]
        ),
        "xl/strings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{"".join(f"<si>{render_text(text)}</si>" for text in string_indices)}</sst>',
    }


def zip_parts(parts: dict[str, str]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def yearly_sheets(
    first_year_rows: list[list], second_year_rows: list[list] = ()
) -> dict[str, list[list]]:
    return {
        YEARLY_SHEETS[0]: [HEADER_ROW, *first_year_rows],
        YEARLY_SHEETS[1]: [HEADER_ROW, *second_year_rows],
    }


def build_workbook(
    first_year_rows: list[list], second_year_rows: list[list] = ()
) -> bytes:
    return zip_parts(workbook_parts(yearly_sheets(first_year_rows, second_year_rows)))


def uploads(*contents: bytes, first_id: int = 1) -> list[dict]:
    return [
        {
            "workbook_id": workbook_id,
            "file_name": f"branch {workbook_id}.xlsx",
            "content": content,
        }
        for workbook_id, content in enumerate(contents, first_id)
    ]


EDGE_CASE_TEXTS = [
    "MUG",
    "mug",
    " MUG ",
    "",
    " ",
    "NULL",
    "a,b",
    '9" plate',
    '"',
    "back\\slash\\",
    "two\nlines",
    "old\r\nbreak",
    "bare\rreturn",
    "\ttab",
    "#1",
    "caf\N{LATIN SMALL LETTER E WITH ACUTE}",
    "cafe\N{COMBINING ACUTE ACCENT}",
    "\uff21 wide",
    "\U0001f381 gift",
    "long " * 5000,
]


def generate_edge_case_tables(
    seed: int = 7, lines: int = 3000
) -> dict[str, list[dict]]:
    """Generate small tables with nulls, ties, duplicates, boundary timestamps and skew (one customer has a third of the lines)."""
    rng = random.Random(seed)
    # 90 days before this date, a DST transition skipped midnight in the test time zone.
    last_day = datetime(2012, 1, 14)
    customer_ids = [
        -(2**63),
        -5,
        0,
        2**53 + 1,
        2**53 + 2,
        2**63 - 1,
        *range(100, 100 + lines // 10),
    ]

    def maybe_null(value):
        return None if rng.random() < 0.05 else value

    def generate_line(days_back: int, num_new_customers: int = 0) -> dict:
        customer_id = (
            77
            if rng.random() < 1 / 3
            else rng.choice([*customer_ids, *range(90_000, 90_000 + num_new_customers)])
        )
        time_offset = rng.choice(
            [
                timedelta(0),
                timedelta(microseconds=-1),
                timedelta(minutes=30),
                timedelta(hours=10),
            ]
        )
        invoice = rng.choice(["", "", "", "", "", "", "C", "c", " C", "A"]) + str(
            rng.randrange(lines // 20)
        )
        return line(
            customer_id=maybe_null(customer_id),
            when=maybe_null(last_day - timedelta(days_back) + time_offset),
            invoice=maybe_null(maybe_null(invoice)),
            quantity=maybe_null(
                rng.choice(
                    [1, 1, 2, 3, 12, 48, 0, -2, 10**9 if customer_id == 77 else 5]
                )
            ),
            price=maybe_null(
                rng.choice(
                    ["1.005", "2.5", "0.0001", "0.004", "19.99", "450", "0", "-1.005"]
                )
            ),
            stock_code=maybe_null(
                rng.choice(["a", "A", "A ", "007", "7", "", *map(str, range(20, 40))])
            ),
            description=maybe_null(rng.choice(EDGE_CASE_TEXTS)),
            country=maybe_null(
                rng.choice(["Home", "Home", "Home", "home", "", "\uff21", "\U0001f381"])
            ),
        )

    def sample_days_back() -> int:
        return (
            rng.choice([0, 30, 60, 89, 90, 91, 179, 180, 270, 360])
            if rng.random() < 0.2
            else rng.randrange(700)
        )

    raw = [generate_line(sample_days_back()) for _ in range(lines)]
    raw += [
        *rng.sample(raw, lines // 20),
        line(77, last_day + timedelta(hours=12), "C1", quantity=-1),
    ]
    raw += [
        line(customer_id, "2011-03-01", "set", stock_code=code)
        for customer_id in range(100, 106)
        for code in ("A", "A ", "")
    ]

    feed = [
        generate_line(
            rng.choice([-rng.randrange(28), rng.randrange(800)]), num_new_customers=30
        )
        | {
            "line_id": 7 * line_id,
            "batch_no": rng.choice([1, 2, 5]),
            "sent_ts": last_day + timedelta(line_id % 3),
        }
        for line_id in range(lines // 6)
    ]
    feed += [*rng.choices(feed, k=lines // 30), *[feed[0]] * (lines // 10)]
    rng.shuffle(feed)

    invalid_scores = [None, float("nan"), float("inf"), float("-inf")]
    scores = [
        score(
            score_id,
            rng.choice([77, 12345, *customer_ids]),
            rng.choice(
                [
                    *[rng.random()] * 16,
                    0.0,
                    -0.0,
                    0.3,
                    0.5,
                    0.5,
                    1.0,
                    1.5,
                    -0.25,
                    *invalid_scores,
                ]
            ),
            rng.choice(
                [*[rng.uniform(0, 3000)] * 16, 600.0, 1000.0, -10.0, *invalid_scores]
            ),
            rng.choice(["live", "live", "candidate", "candidate", "Live", "legacy"]),
            rng.choice(["2011-10-01", "2011-10-02"]),
        )
        for score_id in rng.sample(range(10 * lines), lines // 2)
    ]
    notes = [
        {
            "campaign": "High-Value Win-Back",
            "note": 'Phone, say "hello".\nThen write. ',
        },
        {"campaign": "Standard Retention Push", "note": "mail\\post"},
        {
            "campaign": "vip loyalty program",
            "note": "No campaign is spelled like this.",
        },
    ]
    sheet_rows = [
        [500 + i, "A", "MUG", 2, 40_600.5 + 20 * i, 2.55, 100 + i % 3, "Home"]
        for i in range(9)
    ]
    workbooks = uploads(
        build_workbook(sheet_rows[:5], sheet_rows[4:]),
        b"not a workbook",
        build_workbook([]),
    )
    return {
        "raw_transactions": raw,
        "transaction_feed": feed,
        "model_scores": scores,
        "campaign_notes": notes,
        "workbooks": workbooks,
    }
