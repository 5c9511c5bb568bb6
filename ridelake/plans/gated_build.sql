-- needs: staging_check_suite, check_no_negative_revenue
-- Layer report of the daily build that stops at the first failing gate.
SELECT layer, built, checks_failed FROM (
  WITH s AS (SELECT COUNT(*) FILTER (WHERE status = 'fail') AS failed FROM staging_check_suite),
       i AS (SELECT CASE WHEN COUNT(*) > 0 THEN 1 ELSE 0 END AS failed FROM check_no_negative_revenue)
  SELECT 'staging' AS layer, TRUE AS built, CAST(s.failed AS BIGINT) AS checks_failed FROM s
  UNION ALL
  SELECT 'intermediate', s.failed = 0, CASE WHEN s.failed = 0 THEN CAST(i.failed AS BIGINT) END FROM s, i
  UNION ALL
  SELECT 'marts', s.failed = 0 AND i.failed = 0,
         CASE WHEN s.failed = 0 AND i.failed = 0 THEN CAST(0 AS BIGINT) END FROM s, i) r
