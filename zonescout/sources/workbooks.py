"""Parse the first sheet of landed .xlsx workbooks, reading every cell as a string.

Numbers keep their stored text because parsing them as floats would add '.0' or an exponent to
phone numbers.
"""

import io
import posixpath
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonescout.sources.landed import decode_bodies, chunk_records, iter_xml_elements

WORKBOOK_KINDS = ("rent_workbook", "scrape_workbook")

_SHEET_SCHEMA = """struct<
    headers: array<string>,
    rows: array<struct<row_no: int, cells: map<string, string>>>>"""

# Exceptions raised when reading a truncated, corrupt or incomplete archive.
_CORRUPT_WORKBOOK_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)


def open_workbooks(files: DataFrame) -> DataFrame:
    """Parse each file's first sheet into chunks in ``content``, or set ``problem`` on failure."""
    return decode_bodies(files, _parse_first_sheet, _SHEET_SCHEMA)


def validate_headers(workbooks: DataFrame, *required_headers: str) -> DataFrame:
    """Set ``problem`` on readable workbooks that are missing any required header."""
    missing_headers = F.array_except(F.lit(list(required_headers)), "content.headers")
    error_message = F.concat(
        F.lit("missing header: "), F.array_join(missing_headers, ", ")
    )
    return workbooks.withColumn(
        "problem",
        F.coalesce("problem", F.when(F.size(missing_headers) > 0, error_message)),
    )


def explode_sheet_rows(workbooks: DataFrame) -> DataFrame:
    """Return ``(file_path, city_id, row_no, cells)`` per non-empty row, cells keyed by header."""
    valid_df = workbooks.filter("problem IS NULL")
    return valid_df.select("file_path", "city_id", F.inline("content.rows"))


def sheet_cells(workbooks: DataFrame) -> DataFrame:
    """Return ``(file_path, row_no, header, cell_text)`` per non-empty cell below the header row."""
    cells = F.explode("cells").alias("header", "cell_text")
    return explode_sheet_rows(workbooks).select("file_path", "row_no", cells)


def cell(header: str) -> Column:
    """Return the text under ``header`` in an ``explode_sheet_rows`` row; null if empty or absent."""
    return F.try_element_at("cells", F.lit(header))


def _parse_first_sheet(body: bytes) -> Iterator[dict]:
    column_by_header: dict[str, int] = {}

    def iter_data_rows(archive: zipfile.ZipFile) -> Iterator[tuple[int, list]]:
        for row_no, values in _read_rows(archive):
            if row_no == 1:
                for column, header in sorted(values.items()):
                    column_by_header.setdefault(header, column)
            elif cells := [
                (header, values[col])
                for header, col in column_by_header.items()
                if col in values
            ]:
                yield row_no, cells

    try:
        with zipfile.ZipFile(io.BytesIO(body)) as archive:
            if corrupt_member := archive.testzip():
                raise ValueError(f"{corrupt_member} is damaged")
            for rows in chunk_records(iter_data_rows(archive)):
                yield {"headers": list(column_by_header), "rows": rows}
    except _CORRUPT_WORKBOOK_ERRORS as error:
        raise ValueError(f"not a complete workbook: {error}") from error


def _read_rows(archive: zipfile.ZipFile) -> Iterator[tuple[int, dict[int, str]]]:
    """Yield ``(row number, {column number: text})`` for each row of the first listed sheet."""
    workbook_path = _read_relationships(archive, "")["officeDocument"]
    relationships = _read_relationships(archive, workbook_path)
    workbook = ElementTree.fromstring(archive.read(workbook_path))
    first_sheet = workbook.findall("{*}sheets/{*}sheet")[0]
    sheet_rel_id = {
        name.rpartition("}")[2]: value for name, value in first_sheet.items()
    }["id"]
    ns = workbook.tag[: workbook.tag.find("}") + 1]

    def iter_part_elements(
        rel_key: str, tag: str, depth: int
    ) -> Iterator[ElementTree.Element]:
        with archive.open(relationships[rel_key]) as part:
            yield from (
                elem for elem in iter_xml_elements(part, depth) if elem.tag == ns + tag
            )

    def join_text_runs(item: ElementTree.Element) -> str:
        return "".join(
            run.findtext(ns + "t", "") for run in (item, *item.findall(ns + "r"))
        )

    shared_strings = []
    if "sharedStrings" in relationships:
        shared_strings = [
            join_text_runs(item)
            for item in iter_part_elements("sharedStrings", "si", depth=1)
        ]

    row_no = 0
    for row in iter_part_elements(sheet_rel_id, "row", depth=2):
        row_no = int(row.get("r", row_no + 1))
        column = 0
        values = {}
        for cell_elem in row.findall(ns + "c"):
            column = _parse_column_number(cell_elem.get("r", "")) or column + 1
            text = cell_elem.findtext(ns + "v")
            if cell_elem.get("t") == "inlineStr":
                text = "".join(map(join_text_runs, cell_elem.findall(ns + "is")))
            elif cell_elem.get("t") == "s" and text:
                text = shared_strings[int(text)]
            if text:
                values[column] = text
        yield row_no, values


def _read_relationships(archive: zipfile.ZipFile, part_path: str) -> dict[str, str]:
    """Return the target paths of a part's relationships, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part_path)
    targets = {}
    rels_xml = archive.read(posixpath.join(folder, "_rels", name + ".rels"))
    for rel in ElementTree.fromstring(rels_xml):
        target = posixpath.normpath(
            posixpath.join(folder, rel.attrib["Target"])
        ).lstrip("/")
        targets[rel.attrib["Id"]] = targets[posixpath.basename(rel.attrib["Type"])] = (
            target
        )
    return targets


def _parse_column_number(cell_ref: str) -> int:
    """Return the 1-based column of a cell reference (28 for 'AB7'), or 0 if it is empty."""
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number
