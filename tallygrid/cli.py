"""Command-line interface for text file jobs, trip table jobs and named queries."""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

import tallygrid
from tallygrid.errors import TallygridError
from tallygrid.jobs import graph_jobs, matrix_jobs, staff_jobs, text_jobs, trip_jobs
from tallygrid.operators.graph.labels import DEFAULT_ROUNDS
from tallygrid.operators.graph.suggestions import DEFAULT_SUGGESTIONS
from tallygrid.operators.trips.charges import BUCKET_LIMIT
from tallygrid.operators.trips.fleet import MAX_TRIP_HOURS
from tallygrid.operators.trips.forecast import Horizon
from tallygrid.operators.trips.ride_search import Closeness
from tallygrid.plans.listing import discover_queries
from tallygrid.session import build_session
from tallygrid.sources.quarantine import Quarantine
from tallygrid.storage.filesystem import require_path_absent
from tallygrid.storage.tables import load_table, save_table

_OUTPUT_HELP = "output folder, which must not exist"
_WORK_HELP = "keep finished stages in this folder, and go on from them after a stop"


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 0 on success, 1 on failure and 2 for bad usage."""
    options = vars(build_parser().parse_args(argv))
    try:
        options.pop("run")(**options)
    except (TallygridError, PySparkException, ValueError) as error:
        print(f"tallygrid: {error}", file=sys.stderr)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each ``dest`` matches a parameter of the subcommand's ``run`` handler."""
    parser = argparse.ArgumentParser(prog="tallygrid", description=tallygrid.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    mean_parser = subparsers.add_parser("mean-by-key", help="the mean of each key")
    mean_parser.add_argument("source", help="file or folder of k,v lines")
    _configure_text_command(mean_parser, text_jobs.mean_by_key)

    join_parser = subparsers.add_parser(
        "employee-departments", help="employees with their departments"
    )
    join_parser.add_argument(
        "employees", help="file or folder of ename,dno,address lines"
    )
    join_parser.add_argument("departments", help="file or folder of dname,dno lines")
    _configure_text_command(join_parser, text_jobs.employee_departments)

    distance_parser = subparsers.add_parser(
        "trip-amount-by-distance", help="the mean charge per distance"
    )
    distance_parser.add_argument("source", help="trip file or folder of trip files")
    distance_parser.add_argument(
        "--bucket-limit",
        type=int,
        default=BUCKET_LIMIT,
        help="keep rounded distances below this",
    )
    distance_parser.add_argument(
        "--all-means",
        dest="positive_only",
        action="store_false",
        help="keep means of zero or less",
    )
    _configure_text_command(distance_parser, text_jobs.trip_amount_by_distance)

    matrix_add_parser = subparsers.add_parser(
        "matrix-add", help="the block sum of two matrices"
    )
    matrix_add_parser.add_argument("block_rows", type=int, help="rows of a block")
    matrix_add_parser.add_argument("block_cols", type=int, help="columns of a block")
    matrix_add_parser.add_argument("left", help="file or folder of i,j,v lines")
    matrix_add_parser.add_argument("right", help="file or folder of i,j,v lines")
    matrix_add_parser.add_argument("--work", help=_WORK_HELP)
    _configure_text_command(matrix_add_parser, text_jobs.matrix_add)

    components_parser = subparsers.add_parser(
        "graph-component-sizes", help="vertices per propagated label"
    )
    components_parser.add_argument("source", help="file or folder of adjacency lines")
    components_parser.add_argument(
        "--rounds", type=int, default=DEFAULT_ROUNDS, help="rounds of propagation"
    )
    components_parser.add_argument("--work", help=_WORK_HELP)
    _configure_text_command(components_parser, text_jobs.graph_component_sizes)

    suggestions_parser = subparsers.add_parser(
        "graph-link-suggestions", help="each vertex's likeliest missing links"
    )
    suggestions_parser.add_argument("source", help="file or folder of adjacency lines")
    suggestions_parser.add_argument(
        "--per-vertex",
        type=int,
        default=DEFAULT_SUGGESTIONS,
        help="suggestions per vertex",
    )
    _configure_text_command(suggestions_parser, graph_jobs.graph_link_suggestions)

    cuts_parser = subparsers.add_parser(
        "graph-cut-vertices", help="the vertices whose loss would split their component"
    )
    cuts_parser.add_argument("source", help="file or folder of adjacency lines")
    _configure_text_command(cuts_parser, graph_jobs.graph_cut_vertices)

    cores_parser = subparsers.add_parser(
        "graph-core-numbers",
        help="how deep in a dense part of the graph each vertex lies",
    )
    cores_parser.add_argument("source", help="file or folder of adjacency lines")
    _configure_text_command(cores_parser, graph_jobs.graph_core_numbers)

    linkage_parser = subparsers.add_parser(
        "employee-record-linkage", help="a table of the lines that describe one person"
    )
    linkage_parser.add_argument(
        "source", help="file or folder of ename,dno,address lines"
    )
    _configure_job_command(linkage_parser, staff_jobs.employee_record_linkage)

    solver_parser = subparsers.add_parser(
        "matrix-least-squares",
        help="the damped least-squares solution of a sparse system",
    )
    solver_parser.add_argument("matrix", help="file or folder of i,j,v lines")
    solver_parser.add_argument("vector", help="file or folder of i,0,v lines")
    solver_parser.add_argument(
        "--damping",
        type=float,
        required=True,
        help="weight of the solution's squared length",
    )
    solver_parser.add_argument(
        "--start", help="an earlier solution to begin from, which saves steps"
    )
    _configure_job_command(solver_parser, matrix_jobs.matrix_least_squares)

    routes_parser = subparsers.add_parser(
        "matrix-cheapest-routes", help="each vertex's cheapest route to a target"
    )
    routes_parser.add_argument("source", help="file or folder of from,to,cost lines")
    routes_parser.add_argument(
        "--target", type=int, default=0, help="the vertex at which all routes end"
    )
    _configure_text_command(routes_parser, matrix_jobs.matrix_cheapest_routes)

    forest_parser = subparsers.add_parser(
        "matrix-spanning-forest",
        help="the cheapest links that keep a network connected",
    )
    forest_parser.add_argument("source", help="file or folder of i,j,cost lines")
    _configure_job_command(forest_parser, matrix_jobs.matrix_spanning_forest)

    forecast_parser = subparsers.add_parser(
        "trip-demand-forecast", help="a table of each zone's coming hourly pickups"
    )
    forecast_parser.add_argument(
        "--start",
        type=date.fromisoformat,
        required=True,
        help="first day to learn from",
    )
    forecast_parser.add_argument(
        "--training-weeks",
        type=int,
        default=Horizon.training_weeks,
        help="weeks to learn from",
    )
    forecast_parser.add_argument(
        "--forecast-weeks",
        type=int,
        default=Horizon.forecast_weeks,
        help="weeks to predict",
    )
    _configure_trip_command(forecast_parser, _run_forecast)

    rides_parser = subparsers.add_parser(
        "trip-shared-rides",
        help="a table of each trip's best partner for sharing a cab",
    )
    rides_parser.add_argument(
        "--seconds",
        type=float,
        default=Closeness.seconds,
        help="most time between two pickups",
    )
    rides_parser.add_argument(
        "--degrees",
        type=float,
        default=Closeness.degrees,
        help="most difference in each coordinate",
    )
    _configure_trip_command(rides_parser, _run_shared_rides)

    fleet_parser = subparsers.add_parser(
        "trip-peak-fleet", help="a table of the cabs that each vendor needs each day"
    )
    fleet_parser.add_argument(
        "--max-hours",
        type=int,
        default=MAX_TRIP_HOURS,
        help="leave out trips that last longer",
    )
    _configure_trip_command(fleet_parser, _run_peak_fleet)

    release_parser = subparsers.add_parser(
        "trip-anonymous-release", help="a table of trips in groups, fit for publication"
    )
    release_parser.add_argument(
        "--min-size",
        type=int,
        default=trip_jobs.MIN_GROUP_SIZE,
        help="fewest trips in a group",
    )
    _configure_trip_command(release_parser, _run_release)

    list_parser = subparsers.add_parser(
        "list-queries", help="the named queries and what they return"
    )
    list_parser.set_defaults(run=_list_queries)

    query_parser = subparsers.add_parser(
        "query", help="save the result of a named query as a Parquet table"
    )
    query_parser.add_argument(
        "name", choices=discover_queries(), metavar="name", help="see list-queries"
    )
    query_parser.add_argument("tables", help="folder that holds the tables")
    query_parser.add_argument("output", help=_OUTPUT_HELP)
    query_parser.set_defaults(run=_run_query)
    return parser


def _configure_text_command(
    parser: argparse.ArgumentParser, job: Callable[..., object]
) -> None:
    _configure_job_command(parser, job)
    parser.add_argument(
        "--single-file", action="store_true", help="write one merged file"
    )


def _configure_job_command(
    parser: argparse.ArgumentParser, job: Callable[..., object]
) -> None:
    parser.set_defaults(run=partial(_run_text_job, job))
    parser.add_argument("output", help=_OUTPUT_HELP)
    parser.add_argument(
        "--strict", action="store_true", help="fail if a line is malformed"
    )
    parser.add_argument(
        "--rejected", help="folder for malformed lines (default: OUTPUT_rejected)"
    )


def _configure_trip_command(
    parser: argparse.ArgumentParser, handler: Callable[..., None]
) -> None:
    parser.set_defaults(run=handler)
    parser.add_argument("trips", help="Parquet table of typed trip reports")
    parser.add_argument("output", help=_OUTPUT_HELP)


def _run_text_job(
    job: Callable[..., object],
    output: str,
    rejected: str | None,
    strict: bool,
    **options: object,
) -> None:
    quarantine = (
        Quarantine(rejected, strict) if rejected else Quarantine.beside(output, strict)
    )
    job(
        build_session(f"tallygrid {job.__name__}"),
        output=output,
        quarantine=quarantine,
        **options,
    )


def _run_forecast(
    trips: str, output: str, start: date, training_weeks: int, forecast_weeks: int
) -> None:
    horizon = Horizon(start.isoformat(), training_weeks, forecast_weeks)
    trip_jobs.publish_forecast(_load_trips(trips, "forecast"), output, horizon)


def _run_shared_rides(trips: str, output: str, seconds: float, degrees: float) -> None:
    trip_jobs.publish_shared_rides(
        _load_trips(trips, "shared rides"), output, Closeness(seconds, degrees)
    )


def _run_peak_fleet(trips: str, output: str, max_hours: int) -> None:
    trip_jobs.publish_peak_fleet(_load_trips(trips, "peak fleet"), output, max_hours)


def _run_release(trips: str, output: str, min_size: int) -> None:
    release = trip_jobs.publish_anonymous_trips(
        _load_trips(trips, "release"), output, min_size
    )
    print(f"trips withheld: {release.n_withheld}")


def _load_trips(table_path: str, job_name: str) -> DataFrame:
    return load_table(build_session(f"tallygrid {job_name}"), table_path)


def _list_queries() -> None:
    for name, query in discover_queries().items():
        print(f"{name:32}{query.__doc__}")


def _run_query(name: str, tables: str, output: str) -> None:
    spark = build_session(f"tallygrid {name}")
    require_path_absent(spark, output)
    save_table(discover_queries()[name](spark, tables), output)
