"""DuckDB SQL stating what the queries over flat landing metadata return.

Used by the tests to check the Spark jobs against an independent engine; the
views are the landing tables under their own names.
"""

FAMILY_SQL = ("CASE WHEN strpos(member_name, 'PerfilesContratante') > 0 THEN 'PerfilesContratante' "
              "WHEN strpos(member_name, 'PlataformasAgregadas') > 0 THEN 'PlataformasAgregadas' END")

MEMBER_FAMILIES = f"""
SELECT landing_id, store, member_name, {FAMILY_SQL} AS family
FROM feed_pages WHERE {FAMILY_SQL} IS NOT NULL
"""

PAGE_NAME_DATES = """
SELECT landing_id, member_name,
       coalesce(try_cast(regexp_extract(member_name, '_(\\d{6})\\.', 1) AS INTEGER), 0) AS name_period,
       CAST(try_strptime(nullif(regexp_extract(member_name, '_(\\d{8})_', 1), ''), '%Y%m%d') AS DATE) AS name_date,
       coalesce(try_cast(regexp_extract(archive, '_(\\d{6})\\.', 1) AS INTEGER), 0) AS archive_period
FROM feed_pages
"""

PAGE_RETENTION = f"""
SELECT landing_id, member_name, page_date FROM (
  SELECT landing_id, member_name,
         CAST(try_strptime(nullif(regexp_extract(member_name, '_(\\d{{8}})_', 1), ''), '%Y%m%d') AS DATE) AS page_date
  FROM feed_pages WHERE {FAMILY_SQL} IS NOT NULL)
WHERE page_date IS NULL OR page_date >= DATE '2024-02-29'
"""

CURRENT_PAGE_COPIES = f"""
WITH l AS (
  SELECT *, {FAMILY_SQL} AS family,
         coalesce(try_cast(regexp_extract(archive, '_(\\d{{6}})\\.', 1) AS INTEGER), 0) AS period
  FROM feed_pages WHERE {FAMILY_SQL} IS NOT NULL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY store, family, member_name
                               ORDER BY period DESC, load_seq DESC, member_pos DESC, landing_id DESC) AS rn,
         count(*) OVER (PARTITION BY store, family, member_name) AS copies
  FROM l)
SELECT store, family, member_name, landing_id, period, load_seq, copies FROM r WHERE rn = 1
"""

DUPLICATE_LANDINGS = f"""
SELECT store, member_name, count(*) AS copies, count(DISTINCT xml) AS distinct_contents,
       min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM feed_pages WHERE {FAMILY_SQL} IS NOT NULL
GROUP BY store, member_name HAVING count(*) >= 2
"""

LANDING_SQL = {
    "member_families": MEMBER_FAMILIES,
    "page_name_dates": PAGE_NAME_DATES,
    "page_retention": PAGE_RETENTION,
    "current_page_copies": CURRENT_PAGE_COPIES,
    "duplicate_landings": DUPLICATE_LANDINGS,
}
