"""Undercuts, the report cube and the quarantine hand-off against plain loops."""

from __future__ import annotations

import collections
import itertools
import random

from pitwall.operators import tables
from pitwall.plans import cube, quality

RACE_RESULT = ("race_id long, race_year int, circuit_location string, team string, "
               "driver_name string, position int, points float")


def test_cube_totals_add_up(spark):
    rng = random.Random(4)
    rows = [(rng.randrange(9), rng.choice((None, 2001, 2002)), rng.choice((None, "", "Here")),
             rng.choice((None, "A", "a")), rng.choice((None, "Kim", "Lee")),
             rng.choice((None, 1, 2, 4)), rng.choice((None, 0.5, 8.0))) for _ in range(300)]
    got = cube.report_cube(spark.createDataFrame(rows, RACE_RESULT)).collect()
    want = {}
    for n in range(5):
        for subset in itertools.combinations(range(1, 5), n):
            groups = collections.defaultdict(list)
            for r in rows:
                groups[tuple(r[i] if i in subset else None for i in range(1, 5))].append(r)
            name = ",".join(cube.DIMENSIONS[i - 1] for i in subset)
            for key, members in groups.items():
                points = [r[6] for r in members if r[6] is not None]
                want[name, *key] = (
                    len({r[0] for r in members}), len(members), sum(r[5] == 1 for r in members),
                    sum(r[5] in (1, 2, 3) for r in members), sum(points) if points else None)
    assert len(got) == len(want) and {tuple(r)[:5]: tuple(r)[5:] for r in got} == want
    assert cube.report_cube(spark.createDataFrame([], RACE_RESULT)).isEmpty()


def test_every_result_is_quarantined_or_loaded(spark, data_dir, scratch):
    results, races, drivers, constructors = (
        spark.read.parquet(f"{data_dir}/odd/{t}.parquet")
        for t in ("results", "races", "drivers", "constructors"))
    loaded = f"{scratch}/accepted_results"
    failed = quality.quarantine_job(results, races, drivers, constructors, f"{scratch}/quarantine",
                                    lambda rows: tables.replace_table(rows, loaded))
    accepted = tables.read_table(spark, loaded, results.schema)
    both = accepted.select(*results.columns).unionAll(failed.select(*results.columns))
    assert accepted.count() > 0 and failed.count() > 0
    assert both.exceptAll(results).isEmpty() and results.exceptAll(both).isEmpty()
