"""Builders for the contents of landed files. All data is synthetic."""

import io
import zipfile
from xml.sax.saxutils import escape

_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)

CENSUS_HEADER = "Kism (District),Sub-District (Neighborhood),Estimated Population,Relative Urban Activity"


def make_workbook(rows: dict[int, list], use_shared_strings: bool = True) -> bytes:
    """Build an XLSX workbook from rows keyed by row number, omitting cells that are None."""
    shared_strings: list[str] = []
    sheet_data = ""
    for row_number, values in rows.items():
        sheet_data += f'<row r="{row_number}">'
        for column_letter, value in zip("ABCDEFGH", values, strict=False):
            if isinstance(value, str):
                text = f'<t xml:space="preserve">{escape(value)}</t>'
                shared_strings.append(f"<si>{text}</si>")
                cell_type = "s"
                cell_content = f"<v>{len(shared_strings) - 1}</v>"
                if not use_shared_strings:
                    cell_type = "inlineStr"
                    cell_content = f"<is>{text}</is>"
                sheet_data += f'<c r="{column_letter}{row_number}" t="{cell_type}">{cell_content}</c>'
            elif value is not None:
                sheet_data += f'<c r="{column_letter}{row_number}"><v>{value}</v></c>'
        sheet_data += "</row>"
    return make_workbook_from_xml(sheet_data, "".join(shared_strings))


def make_workbook_from_xml(
    sheet_data: str, shared_strings: str = "", without: str = ""
) -> bytes:
    """Build an XLSX workbook whose first sheet is stored as sheet2.xml, after a notes sheet."""

    def relationships_xml(*targets: tuple[str, str]) -> str:
        entries = (
            f'<Relationship Id="rId{index}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for index, (rel_type, target) in enumerate(targets)
        )
        return f"<Relationships>{''.join(entries)}</Relationships>"

    note_cell = '<c t="inlineStr"><is><t>note</t></is></c>'
    parts = {
        "_rels/.rels": relationships_xml(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}"><sheets>'
        '<sheet name="data" sheetId="2" r:id="rId1"/><sheet name="notes" sheetId="1" r:id="rId0"/>'
        "</sheets></workbook>",
        "xl/_rels/workbook.xml.rels": relationships_xml(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/worksheets/sheet1.xml": _sheet_xml(
            f"<row>{note_cell}</row><row>{note_cell}</row>"
        ),
        "xl/worksheets/sheet2.xml": _sheet_xml(sheet_data),
        "xl/sharedStrings.xml": f"<sst {_MAIN_XMLNS}>{shared_strings}</sst>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            if name != without:
                archive.writestr(zipfile.ZipInfo(name), text, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


def _sheet_xml(sheet_data: str) -> str:
    return f"<worksheet {_MAIN_XMLNS}><sheetData>{sheet_data}</sheetData></worksheet>"
