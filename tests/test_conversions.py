"""Archives converted one by one, and several sources combined, against the sequential model."""

from __future__ import annotations

import os
import re

import feed_model as M
from test_feed_model import collect, same_rows
from tenderflow.plans import conversions


def project_of(entry):
    return M.child(M.payload(entry)[1], "ProcurementProject")


def subject_and_budget(entry):
    names = M.children(project_of(entry), "Name")
    return dict(subject=(names[0].text or "") if names else None,
                budget_net=M.plain_decimal(M.text(project_of(entry), "BudgetAmount", "TaxExclusiveAmount")))


class OneArchive(M.Feed):
    """The pages of one archive as a feed of their own."""

    def __init__(self, path, pages):
        self.head_name = re.sub(r"(?i)\.zip$", ".atom", M.last_segment(path))
        super().__init__("", pages=pages)

    def with_family(self):
        return [dict(r, family="") for r in self.rows]

    def source_ord(self):
        return {("", ""): 0}

    def heads(self):
        pages = [r for (_, _, _), r in self.current_copies().items()]
        named = [r for r in pages if r["member_name"].lower() == self.head_name.lower()]
        order = lambda r: (M.period(r["member_name"]), r["member_name"])
        return {("", ""): (min(named or pages, key=order), not named)}


class Combined(M.Feed):
    """All sources as one feed, in which records and deletion markers have no family."""

    def source_ord(self):
        return {source: i for i, source in enumerate(sorted(self.heads()))}

    def visited_items(self):
        items = [dict(i, family="", own_family=i["family"]) for i in super().visited_items()]
        return sorted(items, key=lambda i: (i["source_ord"], i["page_pos"], not i["is_tomb"], i["item_pos"]))


def test_each_archive_is_converted_alone(spark, folder, scratch_dir):
    want, paths = [], {}
    for table in ("feed_archives", "named_archives"):
        paths.update({a["archive_id"]: a["path"] for a in M.read(folder, table)})
        members = [m for m in M.archive_members(folder, table) if m["error"] is None and "/" not in m["member_name"]]
        for archive_id in {m["archive_id"] for m in members}:
            pages = [dict(m, landing_id=i, store="", archive="") for i, m in enumerate(members) if m["archive_id"] == archive_id]
            feed = OneArchive(paths[archive_id], pages)
            head = feed.heads()["", ""][0]["member_name"]
            want += [dict(archive_id=archive_id, entry_id=v["key"], head_name=head, link=v["link"], **subject_and_budget(v["entry"]),
                          **{c: v[c] for c in ("record_id", "kind", "status", "effective_at")}) for v in feed.snapshot().values()]
    got = collect(conversions.archive_conversion(spark, folder, out=os.path.join(scratch_dir, "out")))
    same_rows(got, want, [])
    converted = {r["archive_id"] for r in want}
    problems = spark.read.parquet(os.path.join(scratch_dir, "out/problems")).collect()
    assert {r.archive_id for r in problems} == set(paths) - converted and all(r.reason for r in problems)
    folders = {f for f in os.listdir(os.path.join(scratch_dir, "out/snapshots")) if f.startswith("archive_id=")}
    assert folders == {f"archive_id={i}" for i in converted}


def test_sources_are_combined_without_duplicates(spark, folder, scratch_dir):
    feed = Combined(folder, pages=M.read(folder, "source_pages"))
    want = [dict(entry_id=v["key"], family=v["own_family"], **subject_and_budget(v["entry"]),
                 **{c: v[c] for c in ("source_ord", "store", "record_id", "kind", "status", "effective_at")}) for v in feed.snapshot().values()]
    assert len({r["source_ord"] for r in want}) > 2
    same_rows(collect(conversions.combined_conversion(spark, folder, out=os.path.join(scratch_dir, "out"))), want, [])
    tenders = spark.read.parquet(os.path.join(scratch_dir, "out/wide")).select("entry_id").distinct().count()
    assert tenders == sum(r["kind"] == "tender" for r in want)
