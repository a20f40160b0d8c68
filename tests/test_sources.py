"""Test readers, writers and load jobs. All malformed input is synthetic."""

import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallygrid.errors import (
    BlockShapeError,
    MalformedInputError,
    OutputExistsError,
    TooManyFilesError,
)
from tallygrid.jobs import conversions, loads
from tallygrid.operators.graph.edges import explode_neighbours
from tallygrid.operators.matrix.blocks import BlockMatrix, BlockShape, to_blocks
from tallygrid.sources import block_tables
from tallygrid.sources.adjacency import parse_adjacency
from tallygrid.sources.block_text import parse_block_text, write_block_text
from tallygrid.sources.delimited import VALUE_FIELDS, Field, parse_delimited
from tallygrid.sources.lines import read_lines, read_numbered_lines
from tallygrid.sources.quarantine import Quarantine, filter_valid_rows, rejected
from tallygrid.sources.text_sinks import write_tsv
from tallygrid.sources.trip_files import TRIP_SCHEMA
from tests.helpers import (
    to_multiset,
    create_df,
    create_lines_df,
    read_output_text,
    list_part_files,
    write_file,
)
from tests.odd_rows import trip, make_trip_line

CELLS_SCHEMA = "i bigint, j bigint, v double"
EDGES_SCHEMA = "src bigint, dst bigint"


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")


@pytest.fixture
def tiny_splits(configure):
    configure(
        {"spark.sql.files.maxPartitionBytes": 200, "spark.sql.files.openCostInBytes": 1}
    )


def test_parse_delimited_casts_and_validates_fields_against_schema(spark):
    fields = [
        Field("row", "int", is_index=True),
        Field("note", "string", optional=True),
    ]
    lines_df = create_lines_df(spark, ["1,a,b", "2", " ", "-1,a", "x,a", ",a"])
    parsed_df = parse_delimited(lines_df, fields, ["line_no"])
    assert to_multiset(filter_valid_rows(parsed_df)) == to_multiset(
        [(1, 1, "a"), (2, 2, None)]
    )
    assert to_multiset(
        rejected(parsed_df).select("line_no", "field_no", "reason")
    ) == to_multiset(
        [(4, 1, "negative_index"), (5, 1, "bad_integer"), (6, 1, "missing")]
    )
    with pytest.raises(ValueError, match="one of the types"):
        Field("flag", "boolean")


@pytest.mark.usefixtures("tiny_splits")
@pytest.mark.parametrize("per_file", [True, False])
def test_lines_are_numbered_across_splits(spark, tmp_path, per_file):
    files = {
        "a": [f"a{n}" * (n % 4) for n in range(150)],
        "b": ["x" * 700, "", "y"],
        "c": ["z"],
    }
    for name, lines in files.items():
        write_file(tmp_path / name, *lines)
    line_groups = files.values() if per_file else [sum(files.values(), [])]
    numbered_df = read_numbered_lines(spark, str(tmp_path), per_file=per_file)
    expected = [pair for lines in line_groups for pair in enumerate(lines, start=1)]
    assert to_multiset(numbered_df.select("line_no", "line")) == to_multiset(expected)


@pytest.mark.usefixtures("as_if_large")
def test_sorted_tsv_spreads_duplicate_rows_across_files(spark, target):
    df = spark.range(0, 3000, 1, 16).selectExpr(
        "if(id % 3 = 0, id, 500) AS k", "0.5D AS v"
    )
    write_tsv(df, "k", ["v"], target)
    keys = sorted(n if n % 3 == 0 else 500 for n in range(3000))
    assert read_output_text(target) == "".join(f"{key}\t0.5\n" for key in keys)
    assert max(path.read_text().count("\n") for path in list_part_files(target)) < 1000
    with pytest.raises(OutputExistsError):
        write_tsv(df, "k", ["v"], target)


def test_write_tsv_rejects_too_many_files_to_sort_by_name(spark, target, configure):
    configure({"spark.sql.shuffle.partitions": 100_001})
    with pytest.raises(TooManyFilesError):
        write_tsv(spark.range(3), "id", ["id"], target)


@pytest.mark.usefixtures("tiny_splits")
def test_rejected_line_records_input_split_offset(spark, tmp_path):
    source_path = write_file(tmp_path / "values.txt", *["1,2"] * 200, "1,oops")
    (row,) = rejected(
        parse_delimited(read_lines(spark, source_path), VALUE_FIELDS)
    ).collect()
    assert 600 <= row.split_start <= 800


@pytest.mark.parametrize(("lines", "loaded"), [(["1,2", "x"], [(1, 2.0)]), (["x"], [])])
def test_load_does_not_cache_or_leave_staging_data(
    spark, tmp_path, target, monkeypatch, lines, loaded
):
    lines_df = create_lines_df(spark, lines)
    monkeypatch.setattr(type(lines_df), "persist", None)
    result_df = loads.load_delimited(
        lines_df, VALUE_FIELDS, target, Quarantine.beside(target)
    )
    assert result_df.select("k", "v").collect() == loaded
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "target",
        "target_rejected",
    ]


@pytest.mark.usefixtures("tiny_splits")
def test_block_text_round_trips_across_input_splits(spark, tmp_path, target):
    cells = [(n * 7 % 31, n, n / 8 - 3.125) for n in range(40) if n != 25]
    shape = BlockShape(3, 2)
    text_path = str(tmp_path / "text")
    write_block_text(
        to_blocks(create_df(spark, CELLS_SCHEMA, cells), shape),
        text_path,
        single_file=True,
    )
    loaded_df = loads.load_block_text(
        spark, text_path, shape, target, Quarantine.beside(target, True)
    )
    assert to_multiset(loaded_df) == to_multiset(cells)


def test_write_block_text_does_not_recompute_block_per_row(spark, target):
    data_expr = "transform(sequence(1, 60000), n -> double(id + n)) AS data"
    matrix = BlockMatrix(
        spark.range(1).selectExpr("id AS bi", "id AS bj", data_expr),
        BlockShape(60_000, 1),
        is_sorted=True,
    )
    start_time = time.monotonic()
    write_block_text(matrix, target)
    # Recomputing the block for each output row would take billions of operations.
    assert time.monotonic() - start_time < 30 and read_output_text(target).endswith(
        "\t60000.000\n\n"
    )


def test_malformed_block_is_rejected_without_affecting_next_block(spark, tmp_path):
    malformed_blocks = {
        "wrong_row_count": "0\t0\t\n\t1.000\t2.000\n",
        "wrong_cell_count": "0\t1\t\n\t1.000\n\t3.000\t4.000\t5.000\n",
        "bad_number": "0\t2\t\n\t1.000\tx\n\t3.000\t4.000\n",
        "bad_header": "0\t-3\t\n\t1.000\t2.000\n\t3.000\t4.000\n",
    }
    source_path = write_file(
        tmp_path / "b.txt",
        *malformed_blocks.values(),
        "5\t6\t\n\t1.000\t0.000\n\t-0.000\t4.5",
    )
    parsed_df = parse_block_text(spark, source_path, BlockShape(2, 2))
    assert filter_valid_rows(parsed_df).collect() == [(5, 6, [1.0, 0.0, 0.0, 4.5])]
    assert {
        row.reason: row.line + "\n" for row in rejected(parsed_df).collect()
    } == malformed_blocks


def test_block_table_stores_shape_and_limits_row_group_size(spark, target, monkeypatch):
    monkeypatch.setattr(block_tables, "CELLS_PER_ROW_GROUP", 20)
    matrix = to_blocks(
        create_df(spark, CELLS_SCHEMA, [(n, 0, 1.0) for n in range(40)]),
        BlockShape(2, 3),
    )
    block_tables.save_blocks(matrix, target)
    assert block_tables.load_blocks(spark, target).shape == BlockShape(2, 3)
    assert (
        max(
            pq.read_metadata(path).row_group(0).num_rows
            for path in list_part_files(target)
        )
        == 3
    )
    with pytest.raises(BlockShapeError):
        block_tables.load_blocks(spark, target, BlockShape(3, 2))


def test_reloading_trips_appends_only_missing_rows(spark, target):
    lines = [
        make_trip_line(),
        make_trip_line(),
        make_trip_line(pickup="2024-01-06 00:00:00"),
        "1,cut short",
    ]
    quarantine = Quarantine.beside(target)
    assert (
        loads.load_trips(create_lines_df(spark, lines[:1]), target, quarantine).count()
        == 1
    )
    loaded_df = loads.load_trips(create_lines_df(spark, lines), target, quarantine)
    assert sorted(row.line_no for row in loaded_df.collect()) == [1, 2, 3]
    date_partitions = sorted(path.name for path in Path(target).glob("pickup_date=*"))
    assert date_partitions == ["pickup_date=2024-01-05", "pickup_date=2024-01-06"]


def test_reloading_trips_does_not_duplicate_quarantined_rows(spark, target):
    lines_df = create_lines_df(spark, [make_trip_line(), "1,cut short", "1,cut short"])
    quarantine = Quarantine.beside(target)
    for _ in range(2):
        loads.load_trips(lines_df, target, quarantine)
    assert to_multiset(
        spark.read.parquet(f"{quarantine.folder}/trips").select("line_no")
    ) == to_multiset([(2,), (3,)])


def test_load_trips_requires_line_numbers(spark, tmp_path, target):
    source_path = write_file(tmp_path / "t.csv", "VendorID", make_trip_line())
    quarantine = Quarantine.beside(target)
    with pytest.raises(Exception, match="read_numbered_lines"):
        loads.load_trips(read_lines(spark, source_path), target, quarantine)
    loaded_df = loads.load_trips(
        read_numbered_lines(spark, source_path), target, quarantine
    )
    assert loaded_df.select("line_no", "total_amount").collect() == [(2, 9.5)]


def test_strict_conversions_fail_on_invalid_rows(spark, target):
    strict_quarantine = Quarantine.beside(target, strict=True)
    entries_df = create_df(
        spark, f"matrix string, {CELLS_SCHEMA}", [("M", 0, 0, 1.0), ("M", 0, None, 1.0)]
    )
    with pytest.raises(MalformedInputError):
        conversions.tile_matrices(
            entries_df, BlockShape(2, 2), target, strict_quarantine
        )
    with pytest.raises(MalformedInputError):
        conversions.label_vertices(
            create_df(spark, EDGES_SCHEMA, [(1, 2), (None, 3)]),
            target,
            strict_quarantine,
        )
    assert not Path(target).exists()
    assert to_multiset(
        spark.read.parquet(f"{strict_quarantine.folder}/edges")
    ) == to_multiset([(None, 3)])


def test_exported_adjacency_round_trips_as_bidirectional_edges(spark, target):
    star_edges = [(0, leaf) for leaf in range(-1000, 1001) if leaf]
    edges_df = create_df(
        spark, EDGES_SCHEMA, [*star_edges, (0, 0), (0, 1), (5000, None), (6000, 6000)]
    )
    lines_df = conversions.export_adjacency(edges_df, target)
    hub_rows = sorted(lines_df.filter("id = 0").collect())
    assert [row.line.split(",")[1::999] for row in hub_rows] == [
        ["-1000", "-1"],
        ["1", "1000"],
    ]
    loaded_df = explode_neighbours(
        filter_valid_rows(parse_adjacency(read_lines(spark, target)))
    )
    assert to_multiset(loaded_df) == to_multiset(
        [
            *star_edges,
            *((dst, src) for src, dst in star_edges),
            (5000, None),
            (6000, None),
        ]
    )


def test_largest_component_is_exported_with_contiguous_vertex_ids(spark, target):
    edges_df = create_df(
        spark, EDGES_SCHEMA, [(50, 70), (70, 60), (-5, 99), (99, 7), (1, None)]
    )
    conversions.export_largest_component(edges_df, target)
    assert sorted(read_output_text(f"{target}/entries").split()) == [
        "0,2,1.0",
        "1,2,1.0",
        "2,0,1.0",
        "2,1,1.0",
    ]
    assert to_multiset(spark.read.parquet(f"{target}/vertices")) == to_multiset(
        [(-5, 0), (7, 1), (99, 2)]
    )


def test_flow_matrix_is_written_with_its_zones(spark, target):
    conversions.export_flow_matrix(
        create_df(spark, TRIP_SCHEMA, [trip(1), trip(2)]), target
    )
    assert read_output_text(f"{target}/entries") == "0,1,2\n"
    zones_df = spark.read.parquet(f"{target}/zones").select("number", "x", "y")
    assert to_multiset(zones_df) == to_multiset([(0, 1000, 2000), (1, 1010, 2010)])
