"""Test the file readers against naive reference parsers on all sample files."""

import re
import zipfile
from io import BytesIO
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import pytest

from tests.made_up_files import CENSUS_HEADER
from tests.support import assert_rows, connect_duckdb, sample_data_dir, to_sorted_tuples
from zonescout.jobs import ingest


@pytest.fixture(scope="module")
def folder() -> str:
    return sample_data_dir("sf0.1")


def read_landed_files(input_dir: str, *kinds: str) -> list[tuple[str, bytes]]:
    """Return (path, body) for each file of the given kinds, ordered by landing time."""
    query = "SELECT file_kind, file_path, body FROM landed_files ORDER BY landed_at, file_path"
    files = connect_duckdb(input_dir).sql(query)
    return [(path, body) for kind, path, body in files.fetchall() if kind in kinds]


def parse_csv_records(body: bytes) -> list[list[str]]:
    text = body.decode("utf-8-sig")
    lines = re.findall(r'(?:"[^"]*"|[^"\r\n])+', text)
    raw_records = (re.findall(r'((?:"[^"]*"|[^",])*),', line + ",") for line in lines)
    return [
        [f[1:-1].replace('""', '"') if f[:1] == '"' else f for f in fields]
        for fields in raw_records
    ]


def test_workbook_cells_match_reference(spark, folder):
    def get_text(element) -> str:
        return "".join(
            getattr(child, "data", None) or get_text(child)
            for child in element.childNodes
        )

    def find_elements(archive: zipfile.ZipFile, part: str, tag: str) -> list:
        if part not in archive.namelist():
            return []
        return minidom.parseString(archive.read(part)).getElementsByTagName(tag)

    expected = []
    for path, body in read_landed_files(folder, "rent_workbook", "scrape_workbook"):
        if not zipfile.is_zipfile(BytesIO(body)):
            continue
        archive = zipfile.ZipFile(BytesIO(body))
        rel_id = find_elements(archive, "xl/workbook.xml", "sheet")[0].getAttribute(
            "r:id"
        )
        relationships = find_elements(
            archive, "xl/_rels/workbook.xml.rels", "Relationship"
        )
        sheet_path = {
            rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
        }[rel_id]
        shared_strings = list(
            map(get_text, find_elements(archive, "xl/sharedStrings.xml", "si"))
        )
        headers = {}
        for cell in find_elements(archive, f"xl/{sheet_path}", "c"):
            column, row = re.fullmatch(r"(\D+)(\d+)", cell.getAttribute("r")).groups()
            value = (
                shared_strings[int(get_text(cell))]
                if cell.getAttribute("t") == "s"
                else get_text(cell)
            )
            if value and row == "1" and value not in headers.values():
                headers[column] = value
            elif value and row != "1" and column in headers:
                expected.append((path, int(row), headers[column], value))
    assert_rows(ingest.read_workbook_cells(spark, folder), expected)


def test_census_records_match_reference(spark, folder):
    levels = {"low": 1, "medium": 2, "high": 3, "very high": 4}
    expected = []
    for path, body in read_landed_files(folder, "census_csv"):
        if body.decode("utf-8-sig").splitlines()[:1] != [CENSUS_HEADER]:
            continue
        for record_no, fields in enumerate(parse_csv_records(body)[1:], start=1):
            if len(fields) != 4:
                expected.append((path, record_no, None, None, None, None, "malformed"))
                continue
            district, place, population_text, label = (
                field.strip() for field in fields
            )
            digits = re.fullmatch("[0-9]{1,12}", population_text.replace(",", ""))
            status = (
                ("ok" if digits else "bad_population")
                if district and place
                else "unnamed"
            )
            values = district or None, place or None, digits and int(digits[0])
            expected.append(
                (path, record_no, *values, levels.get(label.lower()), status)
            )
    assert_rows(ingest.load_census_files(spark, folder), expected)


def test_wide_csv_tags_match_reference(spark, folder):
    expected = set()
    for path, body in read_landed_files(folder, "wide_csv"):
        header, *rows = parse_csv_records(body) or [[]]
        for fields in rows:
            element_id = dict(zip(header, fields, strict=False)).get("@id", "")
            match = re.fullmatch("(node|way|relation)/([0-9]{1,18})", element_id)
            if match and len(fields) == len(header):
                cells = zip(header, fields, strict=True)
                tags = (cell for cell in cells if cell[0] not in ("@id", "FID"))
                expected |= {
                    (path, match[1], int(match[2]), *tag) for tag in tags if tag[1]
                }
    assert_rows(ingest.tags_from_wide(spark, folder), list(expected))


def test_directory_listings_match_reference(spark, folder):
    def extract_text(pattern: str, markup: str) -> str | None:
        match = re.search(pattern, markup, re.DOTALL)
        text = re.sub("<[^>]*>", "", match["text"]) if match else ""
        for entity, character in [("&quot;", '"'), ("&nbsp;", " "), ("&amp;", "&")]:
            text = text.replace(entity, character)
        return " ".join(text.split()) or None

    field_patterns = [
        rf'<(\w+) class="{name}">(?P<text>.*?)</\1>'
        for name in ("name", "address", "phone")
    ]
    field_patterns.append('<a (?=[^>]*class="website")[^>]*href="(?P<text>[^"]*)"')
    expected = []
    for path, body in read_landed_files(folder, "directory_page"):
        page = re.sub("(?s)<!--.*?-->", "", body.decode())
        url = extract_text('rel="canonical" href="(?P<text>[^"]*)"', page)
        listings = re.findall('(?s)<li class="listing[ "].*?</li>', page)
        for listing_no, listing in enumerate(listings, start=1):
            expected.append(
                (
                    path,
                    listing_no,
                    url,
                    *(extract_text(pattern, listing) for pattern in field_patterns),
                )
            )
    assert_rows(ingest.extract_directory_listings(spark, folder), expected)


def test_osm_extracts_and_audit_match_reference(spark, folder):
    latest_by_key, unreadable_paths = {}, []
    for path, body in read_landed_files(folder, "osm_xml"):
        try:
            document = minidom.parseString(body)
        except ExpatError:
            unreadable_paths.append((path,))
            continue
        for osm_type in ("node", "way", "relation"):
            for element in document.getElementsByTagName(osm_type):
                attrs = dict(element.attributes.items())
                children = [
                    dict(c.attributes.items())
                    for c in element.getElementsByTagName("*")
                ]
                tags = [child for child in children if "k" in child]
                key, version = (osm_type, int(attrs["id"])), int(attrs["version"])
                if version >= latest_by_key.get(key, [0])[0]:
                    latest_by_key[key] = (
                        version,
                        *(
                            float(attrs[axis]) if axis in attrs else None
                            for axis in ("lat", "lon")
                        ),
                        next((tag["v"] for tag in tags if tag["k"] == "name"), None),
                        len(tags),
                        ",".join(child["ref"] for child in children if "ref" in child)
                        or None,
                        path,
                    )
    assert_rows(
        ingest.read_osm_extracts(spark, folder),
        [key + row for key, row in latest_by_key.items()],
    )
    failed_files_df = ingest.audit_landed_files(spark, folder).filter(
        "file_kind = 'osm_xml' AND status != 'ok'"
    )
    assert to_sorted_tuples(failed_files_df.select("file_path")) == sorted(
        unreadable_paths
    )
