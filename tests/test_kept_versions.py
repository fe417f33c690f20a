"""Records carried on from refresh to refresh equal those of a run over all pages.

The pages that these tests build are made up.
"""

from __future__ import annotations

import os

import pytest

from test_feed_model import collect
from tenderflow.plans.feed import Feed
from tenderflow.plans.kept_versions import kept_versions, steady_pages

HEAD = "licitacionesPerfilesContratanteCompleto3"
LANDED = ("landing_id bigint, store string, archive string, load_seq bigint, member_pos int, member_name string, landed_at timestamp, xml string")


def page(next_page, entries=(), gone=()):
    """A page with ``entries`` (id, title) and deletion markers ``gone``."""
    tombs = "".join(f'<at:deleted-entry ref="{ref}" when="2024-03-0{day}T00:00:00Z"/>' for ref, day in gone)
    items = "".join(f'<entry><id>{i}</id><link href="{link}"/><updated>2024-02-01T00:00:00Z</updated></entry>' for i, link in entries)
    link = f'<link rel="next" href="https://x/{next_page}"/>' if next_page else ""
    return ('<feed xmlns="http://www.w3.org/2005/Atom" xmlns:at="http://purl.org/atompub/tombstones/1.0">'
            f'<link rel="self" href="x"/>{link}{tombs}{items}</feed>')


def feed_of(spark, pages):
    rows = [(i, "s", f"{HEAD}_202401.zip", 1, i, f"{HEAD}{name}.atom", None, xml) for i, name, xml in pages]
    return Feed(spark.createDataFrame(rows, LANDED))


def rows_of(keyed):
    return sorted((repr(sorted(r.items(), key=lambda x: x[0])) for r in collect(keyed)))


def named(suffix):
    return f"{HEAD}_{suffix}.atom"


OLD = [(1, "", page(named(3), [("a", "a1"), ("b", "b1")], gone=[("c", 1)])),
       (2, "_3", page(named(2), [("a", "a0"), ("c", "c0"), ("d", "d0")])),
       (3, "_2", page(named(1), [("b", "b0"), ("e", "e0")], gone=[("d", 2)])),
       (4, "_1", page(None, [("f", "f0"), ("c", "c-old")], gone=[("e", 3)]))]

RUNS = {
    "new head": [(5, "", page(named(4), [("d", "d2"), ("g", "g0")])), (6, "_4", page(named(3), [("a", "a2")], gone=[("f", 4)])), *OLD[1:]],
    "nothing new": OLD,
    "last page gone": OLD[:3],
    "page gone within the chain": [OLD[0], (7, "_3", page(named(1))), OLD[3]],
    "other order": [(8, "", page(named(1))), (4, "_1", page(named(2), [("f", "f0"), ("c", "c-old")], gone=[("e", 3)])), OLD[2]],
    "all pages new": [(9, "", page(None, [("z", "z0")]))],
}


@pytest.mark.parametrize("change", RUNS)
def test_carried_records_equal_a_full_run(spark, scratch_dir, change):
    assert rows_of(kept_versions(feed_of(spark, OLD), scratch_dir)) == rows_of(feed_of(spark, OLD).keyed("full"))
    for pages in (RUNS[change], OLD):
        want = rows_of(feed_of(spark, pages).keyed("full"))
        assert want and rows_of(kept_versions(feed_of(spark, pages), scratch_dir)) == want


def test_a_stopped_run_is_passed_over(spark, scratch_dir):
    kept_versions(feed_of(spark, OLD), scratch_dir)
    home = os.path.join(scratch_dir, os.listdir(scratch_dir)[0])
    os.makedirs(os.path.join(home, "000000002-stopped", "keys"))
    new = feed_of(spark, RUNS["new head"])
    assert rows_of(kept_versions(new, scratch_dir)) == rows_of(new.keyed("full"))
    assert [name[:9] for name in sorted(os.listdir(home))] == ["000000001", "000000002", "000000003"]


def test_pages_behind_new_ones_are_steady(spark):
    before, now = feed_of(spark, OLD).chain, feed_of(spark, RUNS["new head"]).chain
    assert {r.landing_id: r.steady for r in steady_pages(now, before).collect()} == {5: False, 6: False, 2: True, 3: True, 4: True}
