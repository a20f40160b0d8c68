"""Test record linkage against an all-pairs comparison. All names and the malformed line are synthetic."""

import random
import unicodedata
from collections import Counter
from itertools import combinations

import pytest

from tallygrid.cli import main
from tallygrid.operators import linkage
from tallygrid.operators.linkage import link_similar_names
from tallygrid.plans.staff import employee_record_linkage
from tallygrid.plans.staff_sql import SCAN_DELIMITED
from tallygrid.storage.scratch import ScratchSpace
from tests import brute_force
from tests.comparison import run_sql
from tests.helpers import to_multiset, create_df, to_tuples, write_file

NAMES_SCHEMA = "entry bigint, block string, name string"


def is_within_edit_distance(max_edits, left, right):
    if max_edits < 0 or not left or not right:
        return len(left + right) <= max_edits
    if left[0] == right[0]:
        prefix_len = next(
            (i for i, pair in enumerate(zip(left, right)) if len(set(pair)) > 1),
            min(len(left), len(right)),
        )
        return is_within_edit_distance(max_edits, left[prefix_len:], right[prefix_len:])
    return any(
        is_within_edit_distance(max_edits - 1, left[a:], right[b:])
        for a, b in ((0, 1), (1, 0), (1, 1))
    )


def folded(text):
    decomposed = unicodedata.normalize("NFD", text)
    return (
        "".join(char for char in decomposed if unicodedata.category(char) != "Mn")
        .lower()
        .replace(" ", "")
    )


def test_linkage_matches_all_pairs_comparison_on_sample_data(spark, odd_tables):
    lines = sorted(to_tuples(run_sql(odd_tables, SCAN_DELIMITED)))
    records = [
        (n, folded(ename), dno, folded(address))
        for n, (_, _, ename, dno, address) in enumerate(lines)
    ]
    links = [
        (a[0], b[0])
        for a, b in combinations(records, 2)
        if (a[2] == b[2] or a[3] == b[3] != "")
        and a[1]
        and b[1]
        and is_within_edit_distance(2, a[1], b[1])
    ]
    cluster_roots = brute_force.components(
        [*links, *((n, None) for n in range(len(lines)))]
    )
    cluster_sizes = Counter(cluster_roots.values())
    expected = [
        (*lines[n][:3], *lines[root][:2], cluster_sizes[root])
        for n, root in cluster_roots.items()
    ]
    assert to_multiset(employee_record_linkage(spark, odd_tables)) == to_multiset(
        expected
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_oversized_block_is_split_without_losing_matches(spark, monkeypatch):
    monkeypatch.setattr(linkage, "NAMES_PER_GROUP", 2)
    rng, alphabet, names = random.Random(1), "abcд😀", set()
    for _ in range(400):
        name = rng.choice(["", "mr"]) + "".join(
            rng.choices(alphabet, k=rng.randint(7, 10))
        )
        for _ in range(rng.randint(1, 3)):
            names.add(("long", name))
            for pos in rng.choices(range(len(name) + 1), k=rng.randint(2, 3)):
                name = (
                    name[:pos]
                    + rng.choice(["", *alphabet])
                    + name[pos + rng.randint(0, 1) :]
                )
    names |= {
        (f"short {n % 30}", "".join(rng.choices("abcdefghij", k=rng.randint(1, 4))))
        for n in range(400)
    }
    rows = [(n, *name) for n, name in enumerate(sorted(names))]
    links = [
        (a[0], b[0])
        for a, b in combinations(rows, 2)
        if a[1] == b[1] and is_within_edit_distance(2, a[2], b[2])
    ]
    with ScratchSpace(spark, "names") as scratch:
        result = (
            link_similar_names(create_df(spark, NAMES_SCHEMA, rows), scratch)
            .filter("entry <> other")
            .collect()
        )
    assert brute_force.components(result) == brute_force.components(links)
    assert len(set(brute_force.components(links).values())) > 150


def test_link_count_stays_linear_when_all_names_match(spark):
    rows = [
        (n, "", f"staff{chr(0x4E00 + n // 50)}{chr(0x4E00 + n % 50)}member")
        for n in range(2500)
    ]
    with ScratchSpace(spark, "names") as scratch:
        result = link_similar_names(
            create_df(spark, NAMES_SCHEMA, rows), scratch
        ).collect()
    assert (
        brute_force.components(result) == dict.fromkeys(range(2500), 0)
        and len(result) <= 2500
    )


def test_job_links_transitively_across_files_and_quarantines_malformed_lines(
    spark, tmp_path
):
    write_file(
        tmp_path / "in/a.txt",
        "Zoë Lind,1,1 Elm Way",
        "no number,x,y",
        " ,1, ",
        "Zoe Lind,9, ",
    )
    write_file(
        tmp_path / "in/b.txt",
        "",
        "ZOE  LINDT,2,1 élm way",
        "Zoey Lindts,+02,2 Oak Row",
        " ,1, ",
    )
    command = ["employee-record-linkage", str(tmp_path / "in"), str(tmp_path / "out")]
    assert [main([*command, "--strict"]), main(command), main(command)] == [1, 0, 1]
    result = spark.read.parquet(command[-1]).selectExpr(
        "right(file_name, 5)",
        "line_no",
        "right(first_file, 5)",
        "first_line",
        "n_lines",
    )
    assert sorted(result.collect()) == [
        *(
            ("a.txt", 1, "a.txt", 1, 3),
            ("a.txt", 3, "a.txt", 3, 1),
            ("a.txt", 4, "a.txt", 4, 1),
        ),
        *(
            ("b.txt", 2, "a.txt", 1, 3),
            ("b.txt", 3, "a.txt", 1, 3),
            ("b.txt", 4, "b.txt", 4, 1),
        ),
    ]
    assert spark.read.parquet(f"{command[-1]}_rejected/employees").count() == 1
