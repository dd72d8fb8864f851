"""Test the landed file readers. All file contents, including the corrupt ones, are synthetic."""

import zlib

import pyarrow as pa
import pytest

from tests import odd_town
from tests.made_up_files import CENSUS_HEADER, make_workbook, make_workbook_from_xml
from tests.support import assert_rows, box, records, to_sorted_tuples, parse_utc
from zonescout.jobs import ingest
from zonescout.sources import delimited, extracts, workbooks
from zonescout.sources.landed import RECORDS_PER_CHUNK, decode_bodies
from zonescout.sources.tables import InputTables
from zonescout.storage.datasets import OutputFolder

BOM = "\N{BYTE ORDER MARK}"


@pytest.fixture
def landed(tmp_path):
    """Return a function that writes an input directory from (kind, body) pairs.

    The files get the paths '0', '1', ... in argument order.
    """

    def write_landed_files(
        *files: tuple[str, str | bytes], days: tuple[int, ...] = ()
    ) -> str:
        rows = [
            (
                str(n),
                kind,
                1,
                parse_utc(f"2025-01-0{days[n] if days else 1}"),
                body.encode() if isinstance(body, str) else body,
            )
            for n, (kind, body) in enumerate(files)
        ]
        tables = {
            "landed_files": rows,
            "phrase_book": [(1, "شارع", "Street"), (2, "السوق", "El-Souk")],
            "cities": [(1, "Town", [[box(0, 0, 5, 5)]])],
        }
        return odd_town.write(tmp_path / "input", tables)

    return write_landed_files


@pytest.fixture
def output(spark, tmp_path) -> OutputFolder:
    return OutputFolder(spark, tmp_path / "output")


def rejected(output: OutputFolder, dataset_name: str) -> dict[str, str]:
    return dict(to_sorted_tuples(output[dataset_name].read()))


@pytest.mark.parametrize("shared", [True, False])
def test_reads_workbook_cells(spark, landed, shared):
    rows = {
        1: ["a", None, " b ", "a", "c"],
        2: ["x & <y>", "no header", " ", "second a", 30012345],
        4: [None, None, "", "second a", "1.5E3"],
        5: [None, "no header"],
    }
    cells_df = ingest.read_workbook_cells(
        spark, landed(("rent_workbook", make_workbook(rows, shared)))
    )
    assert_rows(
        cells_df.drop("file_path"),
        [(2, "a", "x & <y>"), (2, " b ", " "), (2, "c", "30012345"), (4, "c", "1.5E3")],
    )


def test_reads_rich_text_multi_letter_columns_and_cells_without_references(
    spark, landed
):
    shared_strings_xml = "<si><r><t>he</t></r><r><t>ad</t></r><rPh><t>hint</t></rPh></si><si><t>far</t></si>"
    sheet_xml = (
        '<row><c t="s"><v>0</v></c><c r="AB1" t="s"><v>1</v></c></row>'
        '<row><c t="str"><f>A1</f><v>text</v></c><c r="AA2"/><c><v>7</v></c></row>'
    )
    input_dir = landed(
        ("scrape_workbook", make_workbook_from_xml(sheet_xml, shared_strings_xml))
    )
    cells_df = ingest.read_workbook_cells(spark, input_dir)
    assert_rows(cells_df, [("0", 2, "head", "text"), ("0", 2, "far", "7")])


def test_corrupt_workbooks_are_rejected_and_yield_no_cells(spark, landed, output):
    valid_body = make_workbook({1: ["a"], 2: ["x"]})
    corrupt_bodies = [
        b"",
        valid_body[:-30],
        valid_body[:60] + bytes(20) + valid_body[80:],
        make_workbook_from_xml("<row>"),
        make_workbook_from_xml("", without="xl/worksheets/sheet2.xml"),
        make_workbook_from_xml('<row><c t="s"><v>3</v></c></row>'),
    ]
    input_dir = landed(
        *(("rent_workbook", body) for body in [*corrupt_bodies, valid_body])
    )
    assert_rows(
        ingest.read_workbook_cells(spark, input_dir, output.folder),
        [("6", 2, "a", "x")],
    )
    assert sorted(rejected(output, "rejected_workbooks")) == list("012345")


def test_clean_rental_workbooks(spark, landed, output):
    rows = {
        1: ["location", "floor", "rent(EGP)", "title"],
        2: [" شارع  السوق/قرية", "2nd", "5,000 ج.م", "Shop"],
        3: ["x", None, "اتصل 123", "On request"],
        4: [None, None, 0],
        6: ["x", None, None, "No rent"],
    }
    no_rent_workbook = make_workbook({1: ["location"]})
    input_dir = landed(
        ("rent_workbook", make_workbook(rows)), ("rent_workbook", no_rent_workbook)
    )
    assert_rows(
        ingest.clean_rental_workbooks(spark, input_dir, output.folder),
        [
            ("0", 2, 5000, "Street El - Souk / قريه", "Shop", None),
            ("0", 4, 0, None, None, None),
        ],
    )
    stored_df = output["rental_listings"].read().filter("row_no = 2")
    assert stored_df.first().other_cells == {"floor": "2nd"}
    assert rejected(output, "rejected_rent_workbooks") == {
        "1": "missing header: rent(EGP)"
    }
    null_counts = dict(
        to_sorted_tuples(
            output["rental_listing_nulls"].read().select("column_name", "null_count")
        )
    )
    assert (
        null_counts["rent_egp"],
        null_counts["location"],
        null_counts["area_text"],
    ) == (0, 1, 2)


def test_unions_scrapes_with_different_schemas_from_raw_directory(spark, tmp_path):
    partition_dir = tmp_path / "raw" / "file_kind=scrape_workbook" / "city_id=4"
    partition_dir.mkdir(parents=True)
    (partition_dir / "a (1) .xlsx").write_bytes(
        make_workbook({1: ["phone", "Website"], 2: [3001, "w"]})
    )
    (partition_dir / "b.xlsx").write_bytes(
        make_workbook({1: ["PharmacyName", "x"], 2: ["N"], 3: [None, "x"]})
    )
    union_df = ingest.union_scrape_batches(spark, str(tmp_path))
    assert_rows(
        union_df.select("source_file", "row_no", "pharmacy_name", "phone", "website"),
        [
            ("a (1) .xlsx", 2, None, "3001", "w"),
            ("b.xlsx", 2, "N", None, None),
            ("b.xlsx", 3, None, None, None),
        ],
    )


def test_load_census_files(spark, landed, output):
    valid_line = ' A ,"B, ""Outer""","14,300",very HIGH'
    lines = [valid_line, "", "A,B,1", " ,B,5,Low", "A,B,9.5k,busy", " "]
    input_dir = landed(
        ("census_csv", "\r\n".join([BOM + CENSUS_HEADER, *lines])),
        ("census_csv", "District,Place,People,Activity\nA,B,1,Low\n"),
        ("census_csv", ""),
        ("census_csv", b"\xff\xfe"),
    )
    assert_rows(
        ingest.load_census_files(spark, input_dir, output.folder).drop("file_path"),
        [
            (1, "A", 'B, "Outer"', 14_300, 4, "ok"),
            (2, None, None, None, None, "malformed"),
            (3, None, "B", 5, 1, "unnamed"),
            (4, "A", "B", None, None, "bad_population"),
            (5, None, None, None, None, "malformed"),
        ],
    )
    assert output["population"].current().rows == 1
    quarantined = to_sorted_tuples(output["quarantined_census_records"].read())
    assert quarantined[0] == ("0", 2, "malformed", ["A", "B", "1"])
    assert sorted(rejected(output, "rejected_census_files")) == ["1", "2", "3"]


def test_unpivots_wide_csv_into_tags(spark, landed):
    quoted_line = '"a,\r\n""b""",node/007,x,-4410'
    lines = [quoted_line, " ,way/2,x,", " ,way/2,x,", "c,node/,x,1", "d,node/3,x"]
    input_dir = landed(
        (
            "wide_csv",
            "\n".join([f"{BOM}name,@id,FID,phone", *lines, f"e,way/{'1' * 19},x,"]),
        ),
        ("wide_csv", "id,name\nnode/1,node/1\n"),
    )
    assert_rows(
        ingest.tags_from_wide(spark, input_dir).drop("file_path"),
        [
            ("node", 7, "name", 'a,\r\n"b"'),
            ("node", 7, "phone", "-4410"),
            ("way", 2, "name", " "),
        ],
    )


def test_flag_out_of_area(spark, landed):
    cases = {
        " eg ,+1 555,": ("inside", "country"),
        "US,+20 3,": ("outside", "country"),
        " ,(+20) 3,": ("inside", "phone"),
        ",,0020 3": ("inside", "phone"),
        ",00 61,+20": ("outside", "phone"),
        ",+2-0,": ("outside", "phone"),
        ",-4410,+20": ("unknown", None),
        ",030 1,": ("unknown", None),
    }
    lines = [f"node/{n},{fields}" for n, fields in enumerate(cases)]
    input_dir = landed(
        ("wide_csv", "\n".join(["@id,addr:country,phone,contact:phone", *lines]))
    )
    flagged_df = ingest.flag_out_of_area(spark, input_dir).select(
        "osm_id", "verdict", "evidence"
    )
    assert_rows(
        flagged_df, [(n, *expected) for n, expected in enumerate(cases.values())]
    )


def test_extract_directory_listings(spark, landed):
    page = """<link rel="stylesheet" href="s"><LINK href='/p?a=1&amp;b=2' rel=canonical>
        <ul><li class="phone">menu</li>
        <!-- <li class="listing"><b class="name">Commented out</b></li> -->
        <li class="listing-promo"><b class="name">Promotion</b></li>
        <li id="1" class="featured listing">
          <ul><li>open late</li></ul><img class="photo">
          <div class="big name"> A &amp;&nbsp;<div>B</div><!-- no --> &lt;C&gt;<br></div>
          <span class="phone"> </span><span class="phone">second</span>
          <a href="/w?x=&quot;" class="website">Site</a><a class="website" href="second"></a></li>
        <li class="listing"></li></ul><p class="address">footer</p>"""
    other_page = '<li class="listing"><p class="address">5 a st.</p></li>'
    input_dir = landed(("directory_page", page), ("directory_page", other_page))
    assert_rows(
        ingest.extract_directory_listings(spark, input_dir),
        [
            ("0", 1, "/p?a=1&b=2", "A & B <C>", None, None, '/w?x="'),
            ("0", 2, "/p?a=1&b=2", None, None, None, None),
            ("1", 1, None, None, "5 a st.", None, None),
        ],
    )


def test_osm_extracts_are_deduplicated_to_latest_version(spark, landed, output):
    older_xml = """<osm><node id="1" version="2" lat="1.5" lon="NaN"/><node id="x" version="1"/>
        <node id="2"/><way id="1" version="1"><nd ref="9"/></way></osm>"""
    newer_xml = """<osm><node id="1" version="1" lat="9" lon="9"/><way id="1" version="1"/>
        <way id="1" version="1"><nd ref="3"/><tag k="name" v=" A &amp; B "/><nd ref="2"/>
        <tag k="name" v="second"/></way></osm>"""
    truncated_xml = '<osm><node id="5" version="1"/><node id='
    input_dir = landed(
        *(("osm_xml", body) for body in (newer_xml, older_xml, truncated_xml)),
        days=(2, 1, 3),
    )
    assert_rows(
        ingest.read_osm_extracts(spark, input_dir, output.folder),
        [
            ("node", 1, 2, 1.5, None, None, 0, None, "1"),
            ("way", 1, 1, None, None, " A & B ", 2, "3,2", "0"),
        ],
    )
    assert list(rejected(output, "rejected_extracts")) == ["2"]


def test_large_files_are_decoded_in_chunks_and_rejected_if_tail_is_corrupt(
    spark, landed
):
    record_numbers = range(1, 3 * RECORDS_PER_CHUNK + 2)
    nodes_xml = "".join(
        f'<node id="{n % 2}" version="1" lat="{n}"/>' for n in record_numbers
    )
    csv_body = "\n".join(
        [CENSUS_HEADER, *(f"A,B,{n},Low" for n in record_numbers)]
    ).encode()
    sheet_xml = "".join(f"<row><c><v>{n}</v></c></row>" for n in [0, *record_numbers])
    bodies_by_kind = {
        "osm_xml": [f"<osm>{nodes_xml}</osm>", f"<osm>{nodes_xml}"],
        "census_csv": [csv_body, csv_body + b"\xff"],
        "rent_workbook": [
            make_workbook_from_xml(sheet_xml),
            make_workbook_from_xml(sheet_xml + "<row>"),
        ],
    }
    input_dir = landed(
        *((kind, body) for kind, bodies in bodies_by_kind.items() for body in bodies)
    )
    readers = extracts.open_extracts, delimited.open_csv_files, workbooks.open_workbooks
    for kind, reader, field_path in zip(
        bodies_by_kind, readers, ("", ".records", ".rows"), strict=True
    ):
        files_df = InputTables(spark, input_dir)["landed_files"].filter(
            f"file_kind = '{kind}'"
        )
        chunks_df = reader(files_df).selectExpr(
            f"array_size(content{field_path})", "problem IS NULL"
        )
        assert_rows(
            chunks_df, [*[(RECORDS_PER_CHUNK, True)] * 3, (1, True), (None, False)]
        )

    latest_df = ingest.read_osm_extracts(spark, input_dir).selectExpr(
        "file_path", "int(latitude)"
    )
    assert_rows(latest_df, [("0", n) for n in record_numbers[-2:]])
    census_df = ingest.load_census_files(spark, input_dir).select(
        "record_no", "population"
    )
    sheet_rows_df = ingest.read_workbook_cells(spark, input_dir).selectExpr(
        "row_no - 1", "int(cell_text)"
    )
    for numbered_df in (census_df, sheet_rows_df):
        assert_rows(numbered_df, [(n, n) for n in record_numbers])


def test_pois_are_assembled_across_extracts(spark, landed):
    corners = enumerate(box(1, 1, 2, 3)[:-1])
    nodes = "".join(
        f'<node id="{n}" version="1" lon="{x}" lat="{y}"/>' for n, (x, y) in corners
    )
    tags = '<tag k="name" v="Both"/><tag k="amenity" v="cafe"/><tag k="sport" v="fitness"/>'
    node_refs = "".join(f'<nd ref="{n % 4}"/>' for n in range(5))
    out_of_area_node = f'<node id="9" version="1" lon="9" lat="9">{tags}</node>'
    input_dir = landed(
        ("osm_xml", f"<osm>{nodes}{out_of_area_node}</osm>"),
        ("osm_xml", f'<osm><way id="1" version="1">{node_refs}{tags}</way></osm>'),
    )
    expected = [
        (category, 1, "way", 1, "Both", 2.0, 1.5) for category in ("cafe", "gym")
    ]
    assert_rows(ingest.pois_from_extracts(spark, input_dir), expected)


def test_malformed_and_denied_place_responses_are_rejected(spark, landed, output):
    valid = '{"results": [{"place_id": "a", "name": "Caf\\u00e9", "x": [1]}],\n"status": "OK"}'
    malformed = [
        valid + "x",
        f"{valid},{valid}",
        valid + "]",
        valid[:-1],
        valid.replace('"', "'"),
        "",
    ]
    input_dir = landed(
        *(("places_json", body) for body in [*malformed, '{"status": "DENIED"}', valid])
    )
    (place,) = records(ingest.read_place_responses(spark, input_dir, output.folder))
    assert (place["place_name"], place["category"]) == ("Café", None)
    expected_reasons = dict.fromkeys("012345", "not valid JSON") | {
        "6": "refused: DENIED"
    }
    assert rejected(output, "rejected_responses") == expected_reasons


def test_audit_reports_file_status_and_duplicates(spark, landed):
    workbook = make_workbook({})
    cases = [
        ("rent_workbook", workbook, "ok", "1"),
        ("rent_workbook", workbook, "ok", None),
        ("rent_workbook", workbook, "ok", "1"),
        ("scrape_workbook", workbook, "ok", None),
        ("scrape_workbook", workbook[:-9], "unreadable", None),
        ("places_json", b"[1, {}]", "ok", None),
        ("places_json", b"{", "unreadable", None),
        ("places_json", b"{", "unreadable", "6"),
        ("osm_xml", b"<osm/><osm/>", "unreadable", None),
        ("wide_csv", b'{"<', "ok", None),
        ("osm_xml", b"", "empty", None),
        ("osm_xml", b"", "empty", None),
    ]
    input_dir = landed(*(case[:2] for case in cases), days=(2, *[1] * 11))
    expected = [
        (str(n), kind, len(body), *rest) for n, (kind, body, *rest) in enumerate(cases)
    ]
    assert_rows(ingest.audit_landed_files(spark, input_dir), expected)


def test_decode_bodies_limits_arrow_batch_size(spark, monkeypatch):
    files_df = spark.range(200, numPartitions=1).selectExpr(
        "binary(rpad(id, 200000, 'x')) AS body"
    )
    map_in_arrow = type(files_df).mapInArrow
    max_batch_sizes = []

    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    def measure_and_map(df, *args):
        max_batch_sizes.append(
            max(to_sorted_tuples(map_in_arrow(df, get_batch_sizes, "size bigint")))[0]
        )
        return map_in_arrow(df, *args)

    monkeypatch.setattr("zonescout.sources.landed.spread_if_few_files", lambda df: df)
    monkeypatch.setattr(type(files_df), "mapInArrow", measure_and_map)
    decode_bodies(
        files_df.selectExpr("'a' AS file_path", "body"), lambda body: iter([0]), "int"
    )
    assert max_batch_sizes[0] < 8_000_000


def test_decoder_receives_intact_bodies_of_any_length(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    lengths = [
        2**power + offset for power in (0, 9, 15, 20, 21) for offset in (-1, 0, 1)
    ]
    bodies = [(bytes(range(251)) * 9000)[:length] for length in lengths]
    rows = [*enumerate(bodies), (8, bodies[8]), (-1, None)]

    def checksum(body):
        yield -1 if body is None else zlib.crc32(body)

    decoded_df = decode_bodies(
        spark.createDataFrame(rows, "n int, body binary"), checksum, "bigint"
    )
    assert_rows(decoded_df, [(n, 0, *checksum(body), None) for n, body in rows])
