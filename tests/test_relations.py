"""Test OSM relation assembly. The fixture extracts, including the corrupt one, are synthetic."""

import pytest

from tests import odd_town
from tests.support import assert_rows, box, sample_data_dir, to_sorted_tuples, parse_utc
from zonescout.jobs import ingest
from zonescout.storage.datasets import OutputFolder


class OsmExtractBuilder:
    """Build OSM elements as XML. Vertices with the same coordinates share one node."""

    def __init__(self):
        self.nodes, self.ways, self.relations = {}, [], []

    def way(self, vertices: list[list[float]]) -> int:
        refs = [
            self.nodes.setdefault(tuple(vertex), len(self.nodes)) for vertex in vertices
        ]
        self.ways.append("".join(f'<nd ref="{ref}"/>' for ref in refs))
        return len(self.ways) - 1

    def relation(
        self, outer=(), inner=(), more: str = "", kind: str = "multipolygon"
    ) -> None:
        members = [
            *((ref, "outer") for ref in outer),
            *((ref, "inner") for ref in inner),
        ]
        tags = {"type": kind, "amenity": "cafe", "name": f"Cafe {len(self.relations)}"}
        self.relations.append(
            "".join(
                f'<member type="way" ref="{ref}" role="{role}"/>'
                for ref, role in members
            )
            + "".join(f'<tag k="{key}" v="{value}"/>' for key, value in tags.items())
            + more
        )

    def files(self) -> list[bytes]:
        """Return one XML document per element type: nodes, ways and relations."""
        element_groups = [
            (
                f'<node id="{n}" version="1" lon="{x}" lat="{y}"/>'
                for (x, y), n in self.nodes.items()
            ),
            (
                f'<way id="{n}" version="1">{inner_xml}</way>'
                for n, inner_xml in enumerate(self.ways)
            ),
            (
                f'<relation id="{n}" version="1">{inner_xml}</relation>'
                for n, inner_xml in enumerate(self.relations)
            ),
        ]
        return [
            f"<osm>{''.join(elements)}</osm>".encode() for elements in element_groups
        ]


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    builder = OsmExtractBuilder()
    square = box(0, -2, 4, 2)
    square_ways = [
        builder.way(square[2:4]),
        builder.way(square[2::-1]),
        builder.way(square[:2:-1]),
    ]
    hole, island, island_hole = (
        builder.way(box(1 - r, -r, 1 + r, r)) for r in (0.5, 0.25, 0.125)
    )
    ignored_members = '<member type="node" ref="0" role="outer"/><member type="way" ref="77" role=""/>'
    builder.relation(square_ways + square_ways[:1], more=ignored_members)
    builder.relation(square_ways, [hole], kind="boundary")
    builder.relation([island, *square_ways], [island_hole, hole])
    builder.relation(square_ways[:2])
    builder.relation(square_ways[:2], [square_ways[2]])
    builder.relation(square_ways, [77])
    builder.relation([], [hole])
    builder.relation([builder.way([[9, 9]])])
    builder.relation()
    builder.relation(square_ways, kind="site")
    builder.relation([builder.way(box(20, -1, 22, 1))])

    nodes, ways, relations = builder.files()
    landed_at = parse_utc("2025-01-01")
    tables = {
        "landed_files": [
            ("nodes", "osm_xml", 1, landed_at, nodes),
            ("ways", "osm_xml", 1, landed_at, ways),
        ],
        "area_extracts": [
            ("relations", 1, landed_at, relations),
            ("cut off", 1, landed_at, relations[:-3]),
        ],
        "cities": [(1, "Town", [[box(3, 1, 9, 9)]])],
    }
    return odd_town.write(tmp_path_factory.mktemp("relations"), tables)


def test_ways_are_assembled_into_rings_in_any_order_and_direction(
    spark, folder, tmp_path
):
    relations_df = ingest.assemble_relations(spark, folder, tmp_path)
    output = OutputFolder(spark, tmp_path)
    km2_per_square_degree = 111.19508**2
    null_metrics = [None] * 5
    assert_rows(
        relations_df,
        [
            (0, 3, "ok", 1, 0, 0.0, 2.0, 16 * km2_per_square_degree),
            (1, 4, "ok", 1, 1, 0.0, 31 / 15, 15 * km2_per_square_degree),
            (2, 6, "ok", 2, 2, 0.0, 31.1875 / 15.1875, 15.1875 * km2_per_square_degree),
            (3, 2, "unclosed", *null_metrics),
            (4, 3, "unclosed", *null_metrics),
            (5, 4, "incomplete", *null_metrics),
            (6, 1, "incomplete", *null_metrics),
            (7, 1, "incomplete", *null_metrics),
            (8, 0, "incomplete", *null_metrics),
            (10, 1, "ok", 1, 0, 0.0, 21.0, 4 * km2_per_square_degree),
        ],
    )
    nested_boundary = (
        output["relation_boundaries"].read().filter("relation_id = 2").first().boundary
    )
    assert [[min(ring)[0] for ring in polygon] for polygon in nested_boundary] == [
        [0.75, 0.875],
        [0, 0.5],
    ]
    assert [
        path for path, _ in to_sorted_tuples(output["rejected_extracts"].read())
    ] == ["cut off"]


def test_relation_pois_are_extracted_or_reported_as_unassembled(
    spark, folder, tmp_path
):
    pois_df = ingest.pois_from_extracts(spark, folder, tmp_path)
    assert_rows(
        pois_df.select("osm_type", "name"),
        [("relation", f"Cafe {n}") for n in range(3)],
    )
    unassembled_df = OutputFolder(spark, tmp_path)["unassembled_businesses"].read()
    statuses = ["unclosed"] * 2 + ["incomplete"] * 4 + ["no_area"]
    assert_rows(
        unassembled_df.select("relation_id", "status"),
        list(enumerate(statuses, start=3)),
    )


def test_sample_extracts_contain_pois_of_every_osm_type(spark):
    pois_df = ingest.pois_from_extracts(spark, sample_data_dir("sf0.01"))
    assert_rows(
        pois_df.select("osm_type").distinct(), [("node",), ("way",), ("relation",)]
    )
