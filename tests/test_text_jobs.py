"""End-to-end CLI tests for the five text jobs, with byte-exact output checks.

All input lines are synthetic, and the malformed ones are intentional.
"""

import pytest

from tallygrid.cli import main
from tallygrid.jobs import labelling, text_jobs
from tests.helpers import to_multiset, read_output_text, list_part_files, write_file
from tests.odd_rows import make_trip_line

pytestmark = pytest.mark.usefixtures("spark")

PATH_GRAPH_LINES = ["0,1", *(f"{n},{n - 1},{n + 1}" for n in range(1, 7)), "7,6"]


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "out")


def stop(*args, **kwargs):
    raise KeyboardInterrupt


def test_mean_by_key_sorts_keys_numerically_and_quarantines_malformed_lines(
    spark, tmp_path, output
):
    write_file(
        tmp_path / "in/a.txt", "10,1", "2,1e7", "", "1,abc", "1,abc", "-3,0.0004,extra"
    )
    write_file(tmp_path / "in/b.txt", "010, 2\r", "1")
    assert main(["mean-by-key", str(tmp_path / "in"), output]) == 0
    assert read_output_text(output) == "-3\t4.0E-4\n2\t1.0E7\n10\t1.5\n"
    rejected = spark.read.parquet(f"{output}_rejected/values").collect()
    assert to_multiset(
        (r.file_name[-5:], r.field_no, r.reason, r.line, r.n_rows) for r in rejected
    ) == to_multiset(
        [("a.txt", 2, "bad_number", "1,abc", 2), ("b.txt", 2, "missing", "1", 1)]
    )


def test_strict_mode_fails_before_writing_output(tmp_path, output, capsys):
    source = write_file(tmp_path / "in.txt", "1,2", "1,abc")
    assert main(["mean-by-key", source, output, "--strict"]) == 1
    assert "1,abc" in capsys.readouterr().err
    assert not (tmp_path / "out").exists()


def test_rerun_after_strict_failure_does_not_duplicate_rejected_lines(
    spark, tmp_path, output
):
    source = write_file(tmp_path / "in.txt", "1,2", "1,abc", "1,abc")
    assert (
        main(["graph-component-sizes", source, output, "--rounds", "1", "--strict"])
        == 1
    )
    assert main(["graph-component-sizes", source, output, "--rounds", "1"]) == 0
    assert [
        row.line for row in spark.read.parquet(f"{output}_rejected/adjacency").collect()
    ] == ["1,abc"] * 2


@pytest.mark.parametrize(
    "command",
    [
        ["mean-by-key", "in"],
        ["employee-departments", "in", "in"],
        ["trip-amount-by-distance", "in"],
        ["matrix-add", "2", "2", "in", "in"],
        ["graph-component-sizes", "in"],
    ],
    ids=lambda command: command[0],
)
def test_job_fails_without_overwriting_existing_output(
    tmp_path, output, capsys, command
):
    write_file(tmp_path / "out/part-0", "keep me")
    assert main([*command, output]) == 1
    assert "already exists" in capsys.readouterr().err
    assert read_output_text(output) == "keep me\n"


def test_job_fails_on_missing_input_or_invalid_block_size(tmp_path, output):
    source = write_file(tmp_path / "in.txt", "0,0,1")
    assert main(["trip-amount-by-distance", str(tmp_path / "nowhere"), output]) == 1
    assert main(["matrix-add", "0", "2", source, source, output]) == 1


def test_join_fans_out_duplicate_keys_and_sorts_by_key_then_names(tmp_path, output):
    employees_path = write_file(
        tmp_path / "e.txt", "Bo,7,x", "Al,07,y", "Cy,10,z", "Di,8,z", "Ed,7"
    )
    departments_path = write_file(
        tmp_path / "d.txt", "Yard,7", "Dock,7", "Mill,10", "Idle,9"
    )
    assert main(["employee-departments", employees_path, departments_path, output]) == 0
    assert (
        read_output_text(output)
        == "7\tAl Dock\n7\tAl Yard\n7\tBo Dock\n7\tBo Yard\n10\tCy Mill\n"
    )


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ([], "0\t1.0\n1\t7.0\n3\t2.0\n199\t2.0\n"),
        (
            ["--all-means", "--bucket-limit", "6"],
            "0\t1.0\n1\t7.0\n3\t2.0\n4\t0.0\n5\t-1.0\n",
        ),
    ],
)
def test_trip_means_are_filtered_by_bucket_range_and_sign(
    tmp_path, output, options, expected
):
    boundary_cases = [
        ("-0.51", "9"),
        ("-0.5", "1"),
        ("199.49", "2"),
        ("199.5", "9"),
        ("NaN", "9"),
    ]
    refunds = [
        ("2.5", "-2"),
        ("3", "6"),
        ("4", "-3"),
        ("4", "3"),
        ("5", "-1"),
        ("9", "NaN"),
    ]
    write_file(
        tmp_path / "in/a.csv",
        "VendorID,more",
        *(make_trip_line(*pair) for pair in boundary_cases),
    )
    write_file(
        tmp_path / "in/b.csv",
        *(make_trip_line(*pair) for pair in refunds),
        "VendorID,more",
    )
    write_file(tmp_path / "in/c.csv", "", " " + make_trip_line(), "1,a,b,c,.50,9,7.0,,")
    command = [
        "trip-amount-by-distance",
        str(tmp_path / "in"),
        output,
        "--single-file",
        "--strict",
    ]
    assert main([*command, *options]) == 0
    assert read_output_text(output) == expected
    assert len(list_part_files(output)) == 1


def test_matrix_add_pads_blocks_and_keeps_all_zero_result_blocks(tmp_path, output):
    left = write_file(
        tmp_path / "m.txt", "0,0,4", "0,0,1", "20,0,-0.0002", "4,3,1234.5", "-1,0,1"
    )
    right = write_file(tmp_path / "n.txt", "0,0,-1", "0,1,-0.0", "5,2,0.0625")
    assert main(["matrix-add", "2", "2", left, right, output]) == 0
    assert read_output_text(output) == (
        "0\t0\t\n\t0.000\t0.000\n\t0.000\t0.000\n\n"
        "2\t1\t\n\t0.000\t1234.500\n\t0.063\t0.000\n\n"
        "10\t0\t\n\t-0.000\t0.000\n\t0.000\t0.000\n\n"
    )


def test_matrix_add_reuses_completed_tables_only_for_unchanged_input(
    tmp_path, output, monkeypatch
):
    left = write_file(tmp_path / "m.txt", "0,0,1")
    right = write_file(tmp_path / "n.txt", "0,0,2")
    command = [
        "matrix-add",
        "1",
        "1",
        left,
        right,
        output,
        "--work",
        str(tmp_path / "work"),
    ]
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(text_jobs, "write_block_text", stop)
        main(command)

    write_file(tmp_path / "n.txt", "0,0,20")
    paths_read = []
    original_read_lines = text_jobs.read_lines
    monkeypatch.setattr(
        text_jobs,
        "read_lines",
        lambda *args: paths_read.append(args[1]) or original_read_lines(*args),
    )
    assert main(command) == 0
    assert paths_read == [right]
    assert read_output_text(output) == "0\t0\t\n\t21.000\n\n"


def test_only_declared_vertices_propagate_labels(tmp_path, output):
    source = write_file(
        tmp_path / "g.txt", "50,4", "90", "", "1,,2,2,1", "1,3", "1,oops"
    )
    assert main(["graph-component-sizes", source, output, "--rounds", "1"]) == 0
    assert read_output_text(output) == "1\t3\n50\t2\n90\t1\n"


def test_label_propagation_stops_unconverged_after_five_rounds_and_resumes_on_rerun(
    tmp_path, monkeypatch
):
    source = write_file(tmp_path / "g.txt", *PATH_GRAPH_LINES)
    command = ["graph-component-sizes", "--work", str(tmp_path / "work"), source]
    assert main([*command, str(tmp_path / "five")]) == 0
    assert read_output_text(tmp_path / "five") == "0\t6\n1\t1\n2\t1\n"

    # Simulate the partial output of a run interrupted while writing its sixth round.
    (stages_dir,) = (tmp_path / "work").iterdir()
    write_file(stages_dir / "round-00006/attempt-0/part-0.parquet", "not a whole file")
    round_calls = []
    original_next_round = labelling.next_round
    monkeypatch.setattr(
        labelling,
        "next_round",
        lambda *args: round_calls.append(args) or original_next_round(*args),
    )
    monkeypatch.setattr(text_jobs, "read_lines", stop)
    assert main([*command, str(tmp_path / "seven"), "--rounds", "7"]) == 0
    assert read_output_text(tmp_path / "seven") == "0\t8\n"
    assert len(round_calls) == 2
