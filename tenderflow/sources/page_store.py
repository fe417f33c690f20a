"""The lasting page store: every run of a refresh adds to the same store, and each change is one new version.

Pages lie in Parquet folders by cell: the feed of one landing store, and the month in the page
name.  A version is a small file that names the folders of each cell.  It is created after its
folders are complete, so a run that stops halfway leaves the version before it valid, and two
runs at the same time cannot both follow the same version.

Landing pages writes only those pages.  Compaction then reads names and numbers, without page text,
and rewrites only cells that hold superseded or expired pages; months that have expired as a
whole leave the store without being read.

Parsed pages lie next to the texts.  A page is parsed once, when parsed pages are first asked for after
it has landed; later runs read the columns they need from Parquet and parse only new folders.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderflow.functions.names import name_date
from tenderflow.operators.landing import retention_cutoff
from tenderflow.schema import page_schema
from tenderflow.session import broadcast_if_small, file_system, spread
from tenderflow.sources.pages import parse_pages

# Bytes of a row group.  A task reads whole row groups, and text takes more than ten times this once it is unpacked.
ROW_GROUP = 4 << 20

# ``origin`` is the landing or archive that a page came from.
PAGE_COLUMNS = ["store", "family", "page_name", "period", "load_seq", "member_pos", "source", "origin", "xml"]
PAGE_SCHEMA = ("store string, family string, page_name string, period int, load_seq bigint, member_pos int, "
               "source string, origin bigint, xml string")

UNDATED = "000000"


def _cell() -> Column:
    """The cell of a page: a digest of its feed, and the month of the date in its name."""
    feed = F.sha2(F.to_json(F.struct("store", "family")), 256).substr(1, 16)
    return F.concat(feed, F.lit("-"), F.coalesce(F.date_format(name_date(F.col("page_name")), "yyyyMM"), F.lit(UNDATED)))


class PageStore:
    """Page store below ``base``, a folder that all executors share.

    ``level`` is how much of each page it keeps parsed (see :func:`tenderflow.schema.page_schema`).
    A store that lasts needs all; one that a single job makes for itself can do with what the job reads.
    """

    def __init__(self, spark: SparkSession, base: str, level: str = "full"):
        self.spark, self.base, self.level = spark, base.rstrip("/"), level
        self._made: set[str] = set()

    # -- versions ----------------------------------------------------------------------
    def _version(self) -> tuple[int, dict[str, dict]]:
        """Number of the last version file, and the cells of the newest complete one."""
        fs, folder = file_system(self.spark, f"{self.base}/versions")
        names = sorted((s.getPath().getName() for s in fs.listStatus(folder)), reverse=True) if fs.exists(folder) else []
        numbers = [n for n in names if n.endswith(".json") and n[:-5].isdigit()]
        for name in numbers:
            text = self.spark.read.text(f"{self.base}/versions/{name}", wholetext=True).first()
            try:
                return int(numbers[0][:-5]), json.loads(text[0])["cells"]
            except (TypeError, ValueError):  # the run that wrote it stopped halfway
                continue
        return int(numbers[0][:-5]) if numbers else 0, {}

    def _commit(self, after: int, cells: dict[str, dict]) -> None:
        """Create the version that follows ``after``; fails if another run has already done so."""
        fs, path = file_system(self.spark, f"{self.base}/versions/{after + 1:012d}.json")
        out = fs.create(path, False)
        out.write(json.dumps({"cells": cells}).encode())
        out.close()

    def is_empty(self) -> bool:
        return not self._version()[1]

    def _read(self, cells: dict[str, dict]) -> DataFrame:
        folders = [f"{self.base}/{f}" for c in cells.values() for f in c["folders"]]
        return self.spark.read.schema(PAGE_SCHEMA).parquet(*folders) if folders else self.spark.createDataFrame([], PAGE_SCHEMA)

    def pages(self) -> DataFrame:
        """All pages of the newest version: after :meth:`compact` one row for each (store, family, page_name)."""
        return self._read(self._version()[1])

    # -- changes -----------------------------------------------------------------------
    def _write(self, pages: DataFrame) -> dict[str, str]:
        """Write pages to a new folder for each cell; returns the folders."""
        target = f"data/{uuid.uuid4().hex}"
        pages.withColumn("cell", _cell()).write.options(**{"compression": "zstd", "parquet.block.size": ROW_GROUP}).partitionBy("cell").parquet(f"{self.base}/{target}")
        fs, folder = file_system(self.spark, f"{self.base}/{target}")
        names = [s.getPath().getName() for s in fs.listStatus(folder) if s.isDirectory()]
        written = {n.removeprefix("cell="): f"{target}/{n}" for n in names if n.startswith("cell=")}
        self._made.update(written.values())
        return written

    def land(self, pages: DataFrame) -> None:
        """Add pages as one new version, next to the copies that the store already has."""
        number, cells = self._version()
        for cell, folder in self._write(pages.select(*PAGE_COLUMNS)).items():
            held = cells.get(cell, {"folders": []})
            cells[cell] = held | {"folders": held["folders"] + [folder], "compact": False}
        self._commit(number, cells)

    def compact(self, as_of: dt.date | str | None = None, months: int = 5) -> None:
        """Keep the newest copy of each page and, with ``as_of``, drop pages dated more than ``months`` before it.

        Newest means greatest (period, load_seq, member_pos); between equal ones a page from an
        archive wins, then the greatest origin.  Undated pages never expire.
        """
        number, cells = self._version()
        before = json.dumps(cells, sort_keys=True)
        cutoff = self.spark.range(1).select(retention_cutoff(as_of, months)).first()[0] if as_of is not None else dt.date(1000, 1, 1)
        limit = f"{cutoff:%Y%m}".zfill(6)
        month = lambda cell: cell.rsplit("-", 1)[1]
        cells = {c: v for c, v in cells.items() if month(c) == UNDATED or month(c) >= limit}
        open_ = {c: v for c, v in cells.items() if not v["compact"] or month(c) == limit}
        if open_:
            rewritten = self._newest_copies(open_, cutoff)
            cells = {c: v | {"compact": True} for c, v in cells.items() if c not in rewritten}
            cells |= {c: {"folders": [f], "compact": True} for c, f in rewritten.items() if f}
        if json.dumps(cells, sort_keys=True) != before:
            self._commit(number, cells)

    def _newest_copies(self, cells: dict[str, dict], cutoff: dt.date) -> dict[str, str | None]:
        """Rewrite those of ``cells`` that hold superseded or expired pages: their new folders, None where nothing is left."""
        at = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")).alias("at")
        stay = F.coalesce(name_date(F.col("page_name")) >= F.lit(cutoff), F.lit(True))
        order = F.struct("period", "load_seq", "member_pos", F.col("source") == "archive", "origin", "at")
        names = self._read(cells).select(*PAGE_COLUMNS[:-1], at)
        newest = (names.groupBy("store", "family", "page_name").agg(F.max(order).getField("at").alias("at"), F.count("*").alias("copies"))
                  .select(_cell().alias("cell"), "at", "copies", stay.alias("stay")))
        newest = newest.checkpoint()
        changed = [r.cell for r in newest.groupBy("cell").agg((F.max("copies") > 1) | ~F.min("stay")).toDF("cell", "changed").filter("changed").collect()]
        if not changed:
            return {}
        kept = broadcast_if_small(newest.filter(F.col("stay") & F.col("cell").isin(changed)).select("at.file", "at.row"))
        pages = self._read({c: cells[c] for c in changed}).select("*", at)
        newest_pages = pages.join(kept, (F.col("at.file") == kept["file"]) & (F.col("at.row") == kept["row"]), "left_semi")
        written = self._write(newest_pages.select(*PAGE_COLUMNS))
        return {c: written.get(c) for c in changed}

    def merge(self, pages: DataFrame, as_of: dt.date | str | None = None, months: int = 5) -> None:
        """Land pages, then compact."""
        self.land(pages)
        self.compact(as_of, months)

    def parsed(self) -> Callable[[str], DataFrame]:
        """Parse the pages that are not parsed yet; returns a reader of all parsed pages of this version.

        The reader takes a level of :func:`tenderflow.schema.page_schema` and reads only the columns of
        that level.  Rows have the columns of :meth:`pages` but for ``xml``, and those that :func:`tenderflow.sources.pages.parse_pages` adds.
        """
        number, cells = self._version()
        # The first ``covered`` folders of a cell are parsed; folders are only ever added behind them.
        new = {c: v | {"folders": v["folders"][v.get("covered", 0):]} for c, v in cells.items() if v.get("covered", 0) < len(v["folders"])}
        if new:
            texts = self._read(new)
            for cell, folder in self._write(parse_pages(spread(texts, "origin", "member_pos"), self.level)).items():
                cells[cell] = cells[cell] | {"parsed": cells[cell].get("parsed", []) + [folder], "covered": len(cells[cell]["folders"])}
            self._commit(number, cells)
        folders = [f"{self.base}/{f}" for v in cells.values() for f in v["parsed"]]

        def read(level: str) -> DataFrame:
            if self.level != "full" and level not in ("links", self.level):
                raise ValueError(f"pages are parsed at level {self.level!r}, not {level!r}")
            kept = PAGE_SCHEMA.removesuffix(", xml string")
            schema = f"{kept}, page_state string, page struct<{page_schema(level)}>, _payload_tokens array<string>"
            return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

        return read

    def remove_superseded(self) -> None:
        """Delete the folders that this object wrote and the newest version no longer names.

        Folders of earlier runs stay; DataFrames that were read from older versions stop working.
        """
        used = {f for c in self._version()[1].values() for f in c["folders"] + c.get("parsed", [])}
        for folder in sorted(self._made - used):
            fs, path = file_system(self.spark, f"{self.base}/{folder}")
            fs.delete(path, True)
            self._made.discard(folder)
