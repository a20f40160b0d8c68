"""Five jobs that read text files and write sorted text output.

Each takes input paths (files or directories) and an output directory that must not already exist.
All accept these options:

``line_sep``
    Custom input line separator. Defaults to any standard line ending.
``quarantine``
    Where malformed lines are written and whether they fail the job. By default they are written to
    ``<output>_rejected`` and the job continues.
``single_file``
    Write one merged file instead of multiple part files whose names sort in key order.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygrid.jobs.labelling import CheckpointedLabelling
from tallygrid.operators.graph.edges import explode_neighbours
from tallygrid.operators.graph.labels import DEFAULT_ROUNDS, validate_rounds
from tallygrid.operators.matrix.blocks import BlockMatrix, BlockShape, add, tile
from tallygrid.operators.relational import (
    group_count,
    group_mean,
    filter_positive_means,
)
from tallygrid.operators.staff import join_departments
from tallygrid.operators.trips.charges import BUCKET_LIMIT, distance_bucket
from tallygrid.session import run_concurrently
from tallygrid.sources.adjacency import parse_adjacency
from tallygrid.sources.block_tables import open_blocks, save_blocks
from tallygrid.sources.block_text import write_block_text
from tallygrid.sources.delimited import (
    DEPARTMENT_FIELDS,
    EMPLOYEE_FIELDS,
    ENTRY_FIELDS,
    VALUE_FIELDS,
    parse_delimited,
)
from tallygrid.sources.lines import read_lines
from tallygrid.sources.quarantine import REJECTED, Quarantine
from tallygrid.sources.text_sinks import write_tsv
from tallygrid.sources.trip_files import parse_charges
from tallygrid.storage.filesystem import require_path_absent
from tallygrid.storage.scratch import ScratchSpace, materialize
from tallygrid.storage.work_folder import WorkFolder


def mean_by_key(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    line_sep: str | None = None,
    quarantine: Quarantine | None = None,
    single_file: bool = False,
) -> None:
    """Read ``k,v`` lines and write the mean value per key as TSV."""
    quarantine = prepare_output(spark, output, quarantine)
    parsed = parse_delimited(read_lines(spark, source, line_sep), VALUE_FIELDS)
    with quarantine.screen_groups(
        group_mean(parsed, ["k", REJECTED], "v"), "values", "n_rows"
    ) as means:
        write_tsv(means, "k", ["mean"], output, single_file=single_file)


def employee_departments(
    spark: SparkSession,
    employees: str,
    departments: str,
    output: str,
    *,
    line_sep: str | None = None,
    quarantine: Quarantine | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Join ``ename,dno,address`` lines to ``dname,dno`` lines.

    Each output line has the department number, a tab, and the two names separated by a space. Names
    may themselves contain spaces, so the joined rows are also returned as ``dno, ename, dname``.
    """
    quarantine = prepare_output(spark, output, quarantine)
    parsed_employees = parse_delimited(
        read_lines(spark, employees, line_sep), EMPLOYEE_FIELDS
    )
    parsed_departments = parse_delimited(
        read_lines(spark, departments, line_sep), DEPARTMENT_FIELDS
    )
    with ScratchSpace(spark, "screened") as scratch:
        valid_employees, valid_departments = run_concurrently(
            spark,
            partial(
                quarantine.save_screened,
                parsed_employees.drop("address"),
                "employees",
                scratch.new_path(),
            ),
            partial(
                quarantine.save_screened,
                parsed_departments,
                "departments",
                scratch.new_path(),
            ),
        )
        joined = materialize(
            join_departments(valid_employees, valid_departments), "pairs"
        )
    write_tsv(
        joined,
        "dno",
        ["ename", "dname"],
        output,
        sort_values=True,
        single_file=single_file,
    )
    return joined


def trip_amount_by_distance(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    bucket_limit: int = BUCKET_LIMIT,
    positive_only: bool = True,
    line_sep: str | None = None,
    quarantine: Quarantine | None = None,
    single_file: bool = False,
) -> None:
    """Read trip files and write the mean total charge per rounded distance as TSV.

    Only distance buckets in ``[0, bucket_limit)`` are kept. Refunds are included in the mean. With
    ``positive_only``, buckets without a positive mean are dropped.
    """
    quarantine = prepare_output(spark, output, quarantine)
    parsed = parse_charges(read_lines(spark, source, line_sep))
    bucketed = parsed.withColumn(
        "bucket", distance_bucket(F.col("distance"), high=bucket_limit)
    )
    aggregated = group_mean(bucketed, ["bucket", REJECTED], "amount")
    with quarantine.screen_groups(aggregated, "trips", "n_rows") as means:
        means = means.dropna(subset="bucket")
        means = filter_positive_means(means) if positive_only else means
        write_tsv(means, "bucket", ["mean"], output, single_file=single_file)


def matrix_add(
    spark: SparkSession,
    block_rows: int,
    block_cols: int,
    left: str,
    right: str,
    output: str,
    *,
    work: str | None = None,
    line_sep: str | None = None,
    quarantine: Quarantine | None = None,
    single_file: bool = False,
) -> None:
    """Read two matrices of ``i,j,v`` lines and write their sum in the block text format.

    Both matrices are first saved concurrently as block tables. With a ``work`` directory, an
    interrupted run resumes from the tables it completed.
    """
    shape = BlockShape(block_rows, block_cols)
    quarantine = prepare_output(spark, output, quarantine)

    def write_block_table(name: str, source: str, table_path: str) -> None:
        parsed = parse_delimited(read_lines(spark, source, line_sep), ENTRY_FIELDS)
        with quarantine.screen(parsed, name) as entries:
            save_blocks(tile(entries, shape), table_path)

    def load_block_matrix(name: str, source: str) -> BlockMatrix:
        work_folder = WorkFolder.for_inputs(
            spark, work, [source], name, shape, line_sep, quarantine.strict
        )
        return open_blocks(
            spark,
            work_folder.run("blocks", partial(write_block_table, name, source)),
            shape,
        )

    matrices = run_concurrently(
        spark,
        partial(load_block_matrix, "left", left),
        partial(load_block_matrix, "right", right),
    )
    write_block_text(add(*matrices, by_range=True), output, single_file=single_file)


def graph_component_sizes(
    spark: SparkSession,
    source: str,
    output: str,
    rounds: int = DEFAULT_ROUNDS,
    *,
    work: str | None = None,
    line_sep: str | None = None,
    quarantine: Quarantine | None = None,
    single_file: bool = False,
) -> None:
    """Run ``rounds`` rounds of label propagation on adjacency lists and write the vertex count per label as TSV.

    Labels are checkpointed after every round. With a ``work`` directory, an interrupted run, or a later
    run with more rounds, resumes from the last completed round.
    """
    validate_rounds(rounds)
    quarantine = prepare_output(spark, output, quarantine)
    labelling = CheckpointedLabelling(
        WorkFolder.for_inputs(spark, work, [source], line_sep, quarantine.strict)
    )
    if not labelling.has_graph():
        parsed = parse_adjacency(read_lines(spark, source, line_sep))
        with quarantine.screen(parsed, "adjacency") as adjacency_lists:
            labelling.save_graph(explode_neighbours(adjacency_lists))
    sizes = group_count(labelling.labels_after(rounds), "label")
    write_tsv(sizes, "label", ["size"], output, single_file=single_file)


def prepare_output(
    spark: SparkSession, output: str, quarantine: Quarantine | None
) -> Quarantine:
    """Raise if ``output`` exists; otherwise return the given quarantine or a default one next to the output."""
    require_path_absent(spark, output)
    return quarantine or Quarantine.beside(output)
