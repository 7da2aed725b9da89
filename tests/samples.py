"""Builders for small test inputs. All products, pages and responses are synthetic."""

import io
import json
import zipfile
from collections.abc import Sequence
from datetime import date
from html import escape

from pricegap.sources.workbooks import HEADER_TO_COLUMN
from tests.support import at, export_name

_ITEM_COLUMNS = (
    "spu_id",
    "style_id",
    "item_name",
    "brand",
    "primary_cat",
    "sku_id",
    "size_spec",
)
_METRIC_COLUMNS = ("avg_30_day", "cn_lowest", "est_payout", "total_sales")

# Rows 6 to 9 each fail one cleaning rule, in rule order.
_SAMPLE_EXPORT_ROWS = [
    (
        (1, "AB1234-100", "Runner", "Acme", "Shoes", 11, "EU 42 KR 265"),
        ("KRW110,000", "KRW100,000", "KRW90,000", "1,500+"),
    ),
    (
        (1, "AB1234-100", "Runner v2", "Acme", "Shoes", 12, "kr 270"),
        ("KRW210,000", "KRW200,000", "KRW0", "100+"),
    ),
    (
        (1, "AB1234-100", "Runner", "Acme", "Shoes", 13, "EU 44"),
        ("-", "KRW150,000", None, "40+"),
    ),
    (
        (2, "CD-2", "Tee", "Bolt", "Apparel", 21, "SIZE XL"),
        ("KRW30,000", "KRW40,000", "KRW35,000", "30+"),
    ),
    (
        (2, "CD-2", "Tee", "Bolt", "Apparel", 22, "SIZE A/M"),
        ("KRW30,000", "KRW40,000", "KRW35,000", "30+"),
    ),
    (
        (3, "EF-3", "Old Court", "Bolt", "Shoes", 31, "KR 250"),
        (None, "KRW100,000", "KRW90,000", "50+"),
    ),
    (
        (3, "EF-3", "Court", "Bolt", "Shoes", 32, "KR 255"),
        ("KRW100,000", "KRW100,000", "KRW90,000", "87"),
    ),
    (
        (4, "GH-4", "Brief", "Bolt", "Underwear", 41, "SIZE M"),
        ("KRW9,000", "KRW9,000", "KRW8,000", "50+"),
    ),
    (
        (2, "CD-2", "Tee", "Bolt", "Apparel", 23, "A/S"),
        ("KRW30,000", "KRW40,000", "KRW35,000", "50+"),
    ),
    (
        (5, "IJ-5", "Cap", "Acme", None, 51, None),
        ("KRW20,000", "KRW20,000", "KRW18,000", "50+"),
    ),
    (
        (3, "EF-3", "Court", "Bolt", "Shoes", 33, "KR 260"),
        ("KRW100,000", "KRW100,000", "KRW90,000", "30+"),
    ),
]
VALID_SKU_IDS = [11, 12, 13, 21, 22, 33, 51]


def make_export(date_stamp: str = "20260524") -> list[dict]:
    """Build an export of eleven rows, seven of which pass the cleaning rules."""
    return [
        {
            "file_name": export_name(date_stamp),
            "row_no": row_no,
            "listing_status": 1,
            **dict(zip(_ITEM_COLUMNS + _METRIC_COLUMNS, item + metrics)),
        }
        for row_no, (item, metrics) in enumerate(_SAMPLE_EXPORT_ROWS, 1)
    ]


def make_export_row(date_stamp: str, row_no: int, **changes) -> dict:
    """Build a valid export row and apply ``changes`` as column overrides."""
    return {**make_export(date_stamp)[0], "row_no": row_no, **changes}


def make_snapshot(sku_id: int, day: int, price: int | None, spu_id: int = 1) -> dict:
    return {
        "sku_id": sku_id,
        "spu_id": spu_id,
        "load_date": date(2026, 5, day),
        "cn_lowest": price,
    }


def make_offer(
    seq: int, style_id: str, time: str, price: int | None = 80_000, **changes
) -> dict:
    defaults = {"found": True, "in_stock": True, "price": price, "goods_no": "9001"}
    return {
        "seq": seq,
        "style_id": style_id,
        "updated_at": at(time),
        **defaults,
        **changes,
    }


def make_not_found_marker(seq: int, style_id: str, time: str) -> dict:
    return {
        "seq": seq,
        "style_id": style_id,
        "updated_at": at(time),
        "found": False,
        "in_stock": False,
    }


def make_observation(
    seq: int, time: str, cn_lowest=100_000, offer_price=84_999, in_stock=True, **changes
) -> dict:
    item = {
        "spu_id": 1,
        "sku_id": 11,
        "size_kr": "265",
        "style_id": "AB1234-100",
        "brand": "Acme",
        "goods_no": "9001",
    }
    state = {"cn_lowest": cn_lowest, "offer_price": offer_price, "in_stock": in_stock}
    return {"seq": seq, "observed_at": at(time), **item, **state, **changes}


def card(title: str, href: str = "/products/9001", price: str | None = "84999") -> str:
    price_attr = "" if price is None else f' data-price="{price}"'
    return f'<a class="tile gtm-select-item" href="{href}"{price_attr}><img alt="{escape(title)}"></a>'


def make_search_page(lookup_id: int, style_id: str, time: str, *fragments: str) -> dict:
    return {
        "lookup_id": lookup_id,
        "style_id": style_id,
        "fetched_at": at(time),
        "html": f"<html>{''.join(fragments)}</html>",
    }


def make_response(data, result: str = "SUCCESS") -> str:
    return json.dumps({"meta": {"result": result}, "data": data})


def options(*sizes: str) -> str:
    return make_response(
        {
            "optionItems": [
                {"no": option_id, "optionValues": [{"name": size}]}
                for option_id, size in enumerate(sizes, 1)
            ]
        }
    )


def make_visit(
    visit_id: int, goods_no: str, time: str, stock_by_size: dict[str, bool]
) -> dict:
    inventory = [
        {"productVariantId": option_id, "outOfStock": not in_stock}
        for option_id, in_stock in enumerate(stock_by_size.values(), 1)
    ]
    payloads = {
        "options_json": [options(*stock_by_size)],
        "inventory_json": [make_response(inventory)],
    }
    return {
        "visit_id": visit_id,
        "goods_no": goods_no,
        "fetched_at": at(time),
        **payloads,
    }


_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def make_workbook(rows_xml: str, shared_strings_xml: str = "") -> bytes:
    """Build an XLSX workbook from row XML. Its first sheet is stored as ``sheet2.xml``."""
    parts = {
        "xl/workbook.xml": f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>'
        '<sheet name="검색결과" r:id="b"/><sheet name="About" r:id="a"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": "<Relationships>"
        f'<Relationship Id="a" Type="{_RELATIONSHIPS_NS}/worksheet" Target="worksheets/sheet1.xml"/>'
        f'<Relationship Id="b" Type="{_RELATIONSHIPS_NS}/worksheet" Target="/xl/worksheets/sheet2.xml"/>'
        f'<Relationship Id="c" Type="{_RELATIONSHIPS_NS}/sharedStrings" Target="sharedStrings.xml"/></Relationships>',
        "xl/sharedStrings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{shared_strings_xml}</sst>',
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData/></worksheet>',
        "xl/worksheets/sheet2.xml": f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def make_sheet_xml(rows: Sequence[Sequence]) -> str:
    """Serialize rows to worksheet XML, using inline strings and omitting cells for None."""

    def make_cell_xml(address: str, value) -> str:
        if isinstance(value, str):
            text = escape(value).replace("\r", "&#13;")
            return f'<c r="{address}" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    return "".join(
        f'<row r="{row_no}">'
        + "".join(
            make_cell_xml(f"{chr(65 + index)}{row_no}", value)
            for index, value in enumerate(row)
        )
        + "</row>"
        for row_no, row in enumerate(rows, 1)
    )


def make_export_workbook(rows: Sequence[dict]) -> bytes:
    """Build a workbook from export rows, with its columns in alphabetical order."""
    headers = sorted(HEADER_TO_COLUMN)
    return make_workbook(
        make_sheet_xml(
            [
                headers,
                *(
                    [row.get(HEADER_TO_COLUMN[header]) for header in headers]
                    for row in rows
                ),
            ]
        )
    )
