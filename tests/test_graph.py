"""Groups of linked rows against a plain search, on rows made up for the tests."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tessera.operators.graph import linked_rows
from tessera.plans import kennel
from tests.conftest import sf_dir


def plain_groups(rows):
    group = {r[0]: r[0] for r in rows if any(r[1:])}
    changed = True
    while changed:
        changed, least = False, {}
        for i, *values in rows:
            for key in enumerate(values):
                if key[1]:
                    least[key] = min(least.get(key, i), group[i])
        for i, *values in rows:
            best = min([least[key] for key in enumerate(values) if key[1]], default=None)
            if best is not None and best < group[i]:
                group[i], changed = best, True
    return group


def test_groups_of_shared_values(spark):
    random.seed(3)
    rows = [(i, random.choice(["", None, f"a{random.randrange(150)}"]), random.choice([None, f"a{random.randrange(150)}"])) for i in range(300)]
    rows += [(1000 + i, f"chain{i}", f"chain{i + 1}") for i in range(40)] + [(2000 + i, "all the same", None) for i in range(50)]
    rows += [(3000 + i, f"link{i // 2}", f"link{(i + 1) // 2}") for i in range(40)]
    found = linked_rows(spark.createDataFrame(rows, "n int, x string, y string").repartition(3), "n", {"x": F.col("x"), "y": F.col("y")})
    assert {r.id: r.group for r in found.collect()} == plain_groups(rows)


@pytest.mark.parametrize("scale", ["0.001", "odd"])
def test_households_equal_a_plain_search(spark, scale):
    ledger = spark.read.parquet(f"{sf_dir(scale)}/kennel_ledger.parquet").collect()
    digits = lambda x: "".join(c for c in x or "" if c in "0123456789")
    mail = lambda x: re.sub("@+", "@", (x or "").strip().lower())
    rows = [(r.ledger_line, digits(r.phone), mail(r.email), (r.address or "").strip().lower()) for r in ledger]
    found = kennel.kennel_household_groups(spark, sf_dir(scale))
    assert {r.ledger_line: r.household for r in found.collect()} == plain_groups(rows)
