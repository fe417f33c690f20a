"""Spark jobs that turn paged ATOM change feeds of public-procurement records into tables.

The package follows the life of a landed page:

* ``sources``    read landed pages, archives, listing pages and code-list files;
* ``functions``  column expressions (names, times, values, fields, text cleaning);
* ``operators``  DataFrame-to-DataFrame steps (landing, chain walk, change log, codes);
* ``plans``      the output tables, exports, statistics and the whole jobs;
* ``streaming``  the incremental refresh of the page store.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
