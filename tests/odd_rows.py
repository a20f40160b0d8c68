"""Edge-case rows for every rule. All are synthetic, and many are intentionally invalid."""

from __future__ import annotations

from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1
EARLY = datetime(2024, 1, 2)
LATE = datetime(2024, 2, 24)

# Falls in the DST gap of the test time zone, which must not affect timezone-naive timestamps.
DST_GAP_TIME = datetime(2024, 3, 10, 2, 30)


def make_trip_line(distance: str = "1.5", total: str = "9.5", **changes: str) -> str:
    """Build a trip CSV line with 19 fields."""
    fields = {
        "vendor": "1",
        "pickup": "2024-01-05 10:00:00",
        "passengers": "1",
        "flag": "N",
    } | changes
    return (
        "{vendor},{pickup},2024-01-05 10:20:00,{passengers},{distance},-38.6,34.2,1,{flag},"
        "-38.5,34.1,1,8,0,0.5,0.7,0,0.3,{total}"
    ).format(distance=distance, total=total, **fields)


def trip(trip_id: int, **changes: object) -> dict:
    """Build a trip record from plausible defaults and ``changes``. Omitted fields are loaded as null."""
    return {
        "trip_id": trip_id,
        "vendor_id": 9001,
        "pickup_at": EARLY - timedelta(hours=1),
        "dropoff_at": EARLY - timedelta(minutes=30),
        "trip_distance": 150.0,
        "pickup_longitude": 10.005,
        "pickup_latitude": 20.005,
        "dropoff_longitude": 10.105,
        "dropoff_latitude": 20.105,
        "total_amount": 20.0,
        "received_at": EARLY,
    } | changes


LINES = {
    "value_lines": [
        *(
            "",
            "   ",
            ",",
            "7",
            "7,",
            ",7",
            "7, ",
            "7,NaN",
            "7,Infinity",
            "7,1e999",
            "7,1d",
            "7,0x1p3",
        ),
        *(
            "007,1.",
            "+7,-.5",
            " 7 , 1E+2 ,more",
            "7,.",
            "7,1e",
            "7\t,1",
            "7.0,1",
            "\u0667,1",
            "- 7,1",
        ),
        *(
            f"{LONG_MAX},1",
            f"{LONG_MAX + 1},1",
            f"{LONG_MIN},2e23",
            "-0,-0.0",
            '"7",1',
            "7,1\u2028",
        ),
    ],
    "employee_lines": [
        *(
            "Ann,777777,x",
            " ann ,+0777777, ",
            "Bo,777777",
            "Bo,777777,",
            ",777777,x",
            "Bo,,x",
        ),
        *(
            '"Lee, Jo",777777,x',
            "Zoë\tTab,777777,a,b",
            "Nobody,888888,x",
            "Cy\rReturn,777777,x",
        ),
    ],
    "department_lines": [
        "Two Words,777777",
        " ,777777,x",
        ",777777",
        "Lone,999999",
        "Bad,7e5",
        "Cut",
    ],
    "trip_lines": [
        *(
            "",
            "VendorID,x",
            "vendorid,x",
            " " + make_trip_line(),
            ":" + make_trip_line(),
            "1,2,3,4",
            "1,2,3,4,,,",
        ),
        *(
            "1,a,b,c,.50,9,7.0,,",
            "1,a,b,c,170",
            "1,a,b,c,,5",
            "1,a,b,c,5, ",
            make_trip_line() + ",1",
        ),
        *(
            make_trip_line(distance)
            for distance in ("-0.5", "-0.51", "199.49", "199.5", "NaN", "1e300")
        ),
        *(
            make_trip_line("0.49999999999999994"),
            make_trip_line("nan"),
            make_trip_line(total=""),
            make_trip_line() + "\r",
        ),
        *(
            make_trip_line("171", "5"),
            make_trip_line("171", " NaN "),
            make_trip_line("172", "-1"),
        ),
        *(
            make_trip_line("173", "3"),
            make_trip_line("173", "-3"),
            make_trip_line(flag=" y "),
            make_trip_line(flag=" "),
        ),
        *(
            make_trip_line(pickup=time)
            for time in ("2024-02-30 10:00:00", "2024-01-05 24:00:00", "")
        ),
        *(
            make_trip_line(pickup=time)
            for time in ("2024-1-5 10:00:00", "2024-01-05", str(DST_GAP_TIME))
        ),
        *(make_trip_line(passengers=count) for count in ("2147483648", "1.0", " -2 ")),
    ],
    "adjacency_lines": [
        *(
            "",
            ",, ,",
            "700005,700001",
            ",700009",
            "700010,,700011, 700011 ,700010",
            "700010,700012",
        ),
        *(
            "700013",
            "700013,700014",
            "700020,x",
            f"700021,{LONG_MAX + 1}",
            f"{LONG_MAX},{LONG_MIN}",
        ),
    ],
}

MATRIX_LINES = {
    "M": [
        "0,0,-7",
        "0,0,4",
        "-0,5,1",
        "1,290,-0.0002",
        "2,290,0.0625",
        "3,290,1.0005",
        "4,290,2e23",
    ],
    "N": [
        "0,0,7",
        "5,290,-0.0",
        "-1,0,1",
        "0,-200,1",
        "1,1",
        "x,-1,?",
        f"{10**15},0,0",
    ],
    "": ["0,0,1"],
    "007": ["0,0,1", "0,0,1.0"],
}

ROWS = {
    "keyed_values": [
        *(
            (None, 1.0, EARLY),
            (None, None, LATE),
            (700001, nan, EARLY),
            (700001, -inf, LATE),
        ),
        *(
            (700002, -0.0, EARLY),
            (700002, 0.0, LATE),
            (700003, 0.1, LATE),
            (700003, 0.1, LATE),
        ),
        *((LONG_MIN, 2e23, EARLY), (LONG_MAX, 4e-4, EARLY), (LONG_MAX, 2.0**-44, LATE)),
    ],
    "employees": [
        *(
            (None, 777777, None, EARLY),
            ("a", 777777, "", LATE),
            ("A", 777777, "", LATE),
        ),
        *(
            ("a", None, "x", EARLY),
            ("a", 888888, "x", EARLY),
            ("b", 666666, "x", EARLY),
        ),
    ],
    "departments": [
        *(
            ("old", 777777, EARLY),
            ("\U0001f600", 777777, LATE),
            ("\uff21", 777777, LATE),
        ),
        *(
            (None, 777777, LATE),
            (None, 666666, LATE),
            ("none", None, LATE),
            ("lone", 999999, LATE),
        ),
    ],
    "matrix_entries": [
        *(
            ("M", 900, 900, 5.0, EARLY),
            ("M", 900, 900, 2.0, LATE),
            ("M", 900, 900, 3.0, LATE),
        ),
        *(
            ("N", 900, 900, -2.0, EARLY),
            ("N", 900, 900, nan, LATE),
            ("M", 950, 950, -0.0, EARLY),
        ),
        *(
            ("M", 960, 1, -0.0002, EARLY),
            ("M", 2**40, 2**41, 0.0625, LATE),
            ("N", 970, 0, 0.0, LATE),
        ),
        *(
            ("M", None, 0, 1.0, EARLY),
            ("M", 0, -6, 1.0, EARLY),
            ("M", 980, 0, inf, EARLY),
        ),
        *(
            ("m", 0, 0, 1.0, EARLY),
            ("", 0, 0, 1.0, EARLY),
            ("void", -1, 0, None, EARLY),
        ),
        *(
            ("V", 1, 3, 1e6, EARLY),
            ("T", 0, 500, 0.0, EARLY),
            ("T", 5000, 600, 2.0, EARLY),
        ),
    ],
    "graph_edges": [
        *(
            (None, None, EARLY),
            (None, 700000, EARLY),
            (700005, 700001, EARLY),
            (700009, None, LATE),
        ),
        *((700010, 700010, EARLY), (700010, 700010, LATE), (LONG_MAX, LONG_MIN, LATE)),
        *((700021, 700022, EARLY), (700023, 700024, EARLY), (700024, 700022, LATE)),
    ],
}

TRIPS = [
    *(
        trip(700000 + n, trip_distance=d)
        for n, d in enumerate((-0.5, -0.51, 199.49, 199.5, nan, inf))
    ),
    *(
        trip(700010 + n, total_amount=a)
        for n, a in enumerate((nan, -inf, None, 0.005, -0.005, 1.005))
    ),
    trip(
        700020,
        trip_distance=0.49999999999999994,
        fare_amount=nan,
        tip_amount=2e9,
        extra=-0.125,
    ),
    trip(700021, trip_distance=151.0, total_amount=2e9, vendor_id=None),
    trip(700022, trip_distance=152.0, total_amount=-4.0),
    *(
        trip(700030, vendor_id=9002, trip_distance=153.0 + n % 2, total_amount=0.1)
        for n in range(12)
    ),
    *(
        trip(700031, vendor_id=9003, trip_distance=155.1, total_amount=float(n))
        for n in range(12)
    ),
    trip(700040, trip_distance=160.0),
    trip(700040, trip_distance=161.0, received_at=LATE),
    trip(700041, trip_distance=162.0),
    trip(700041, trip_distance=162.0, total_amount=nan, received_at=LATE),
    trip(700042, tip_amount=0.0, extra=nan),
    trip(700042, tip_amount=-0.0, extra=-nan, received_at=LATE),
    trip(700050, pickup_at=None, dropoff_at=None, pickup_longitude=nan),
    trip(700051, pickup_at=EARLY - timedelta(hours=24), dropoff_latitude=91.0),
    trip(
        700052,
        pickup_at=EARLY - timedelta(hours=24, microseconds=1),
        pickup_latitude=0.0,
    ),
    trip(
        700053,
        pickup_at=datetime(1969, 12, 31, 23, 30),
        dropoff_at=datetime(1970, 1, 1, 5, 30),
    ),
    trip(
        LONG_MIN,
        pickup_at=DST_GAP_TIME,
        dropoff_at=DST_GAP_TIME + timedelta(minutes=45, microseconds=7),
        received_at=DST_GAP_TIME + timedelta(hours=1),
    ),
    *(trip(LONG_MAX, pickup_longitude=180.0, pickup_latitude=90.0) for _ in range(5)),
    *(trip(700060, pickup_longitude=-180.0, pickup_latitude=-90.0) for _ in range(5)),
]


def write_with_edge_cases(source_dir: Path, target_dir: Path) -> None:
    """Copy the tables from ``source_dir`` to ``target_dir``, appending the edge-case rows above."""
    line_records = {
        name: _number_lines("odd.txt", lines) for name, lines in LINES.items()
    }
    line_records["matrix_lines"] = [
        row | {"matrix": name}
        for name, lines in MATRIX_LINES.items()
        for row in _number_lines(f"odd-{name}.txt", lines)
    ]
    for name, rows in (line_records | ROWS | {"trips": TRIPS}).items():
        table = pq.read_table(source_dir / f"{name}.parquet")
        records = [
            r if isinstance(r, dict) else dict(zip(table.column_names, r)) for r in rows
        ]
        edge_case_table = pa.Table.from_pylist(records, table.schema)
        pq.write_table(
            pa.concat_tables([table, edge_case_table]), target_dir / f"{name}.parquet"
        )


def _number_lines(file_name: str, lines: list[str]) -> list[dict]:
    return [
        {"file_name": file_name, "line_no": line_no, "line": line}
        for line_no, line in enumerate(lines, start=1)
    ]
