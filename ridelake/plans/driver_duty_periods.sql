-- needs: driver_online_sessions
-- Closed online sessions joined into duty periods; a rest of six hours or more ends one.
WITH ordered AS (
  SELECT *, LAG(ended_at) OVER (PARTITION BY driver_id ORDER BY started_at, ended_at, start_event_id) AS rested_since
  FROM driver_online_sessions WHERE ended_at IS NOT NULL),
numbered AS (
  SELECT *, SUM(CASE WHEN rested_since IS NULL OR epoch_us(started_at) - epoch_us(rested_since) >= 21600000000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY driver_id ORDER BY started_at, ended_at, start_event_id) AS period
  FROM ordered)
SELECT driver_id, MIN(started_at) AS duty_start, arg_max(ended_at, (started_at, ended_at)) AS duty_end,
       COUNT(*) AS sessions, SUM(epoch_us(ended_at) - epoch_us(started_at)) / 3600000000.0 AS online_hours,
       SUM(epoch_us(ended_at) - epoch_us(started_at)) > 36000000000 AS over_limit
FROM numbered GROUP BY driver_id, period
