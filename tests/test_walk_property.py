"""Pointer-doubling chain walk against a one-hop-at-a-time walk on random link tables."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tenderflow.operators.chain import walk_chain


def sequential(start, links):
    pos, seen, node, out = 0, set(), start, {}
    while node is not None and node not in seen:
        seen.add(node)
        out[node] = pos
        node, pos = links.get(node), pos + 1
    return out


# Each page links to at most one page; targets may be missing pages, the start or earlier pages (cycles).
link_tables = st.integers(min_value=1, max_value=14).flatmap(
    lambda n: st.tuples(st.just(n), st.dictionaries(st.integers(0, n - 1), st.integers(0, n + 2), max_size=n)))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(link_tables, st.sampled_from([0, 1_000_000]))
def test_walk_matches_sequential(spark, table, broadcast_limit):
    n, links = table
    starts = spark.createDataFrame([(0,)], "node bigint")
    edges = spark.createDataFrame(sorted(links.items()) or [(-1, -2)], "src bigint, dst bigint")
    got = {r["node"]: r["pos"] for r in walk_chain(starts, edges, broadcast_limit).collect()}
    assert got == sequential(0, links)
