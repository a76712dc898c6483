"""Each query with reference SQL equals that SQL run by DuckDB on the same tables."""

import pytest

import oracle
from transitlens.plans import queries

ORDERED = {"route_lookup", "bottleneck_corridors", "feed_health"}
NAMES = sorted(p.stem for p in oracle.PACKAGE.rglob("*.sql"))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, data_dir, folder, name):
    root = f"{data_dir}/{folder}"
    oracle.compare(getattr(queries, name)(spark, root), name, root, ordered=name in ORDERED)
