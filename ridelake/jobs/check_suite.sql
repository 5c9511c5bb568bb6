-- needs: raw_check_suite, staging_check_suite, check_no_negative_revenue
-- Every layer's checks in one report.
SELECT 'raw' AS layer, table_name, check_name, column_name, failures, status FROM raw_check_suite
UNION ALL
SELECT 'staging', table_name, check_name, column_name, failures, status FROM staging_check_suite
UNION ALL
SELECT 'intermediate', 'int_trips_enriched', 'no_negative_revenue', CAST(NULL AS VARCHAR),
       CAST(COUNT(*) AS BIGINT), CASE WHEN COUNT(*) = 0 THEN 'pass' ELSE 'fail' END
FROM check_no_negative_revenue
