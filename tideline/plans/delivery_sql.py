"""Reference SQL (DuckDB dialect) for the jobs over file names."""

MISSING_FILES = r"""
WITH named AS (
  SELECT DISTINCT 'weblog_lines' AS table_name, regexp_extract(file_name, '^(.+)/access\.log-[0-9]{10}$', 1) AS source,
    right(file_name, 10) AS hour_key
  FROM weblog_lines WHERE regexp_full_match(file_name, '.+/access\.log-[0-9]{10}')
  UNION ALL
  SELECT DISTINCT 'feed_lines', split_part(file_name, '_', 1) || '_' || replace(split_part(file_name, '_', 4), '.txt', ''),
    split_part(file_name, '_', 2) || split_part(file_name, '_', 3)
  FROM feed_lines WHERE regexp_full_match(file_name, '[^_]+_[0-9]{8}_[0-9]{2}_[^_]+\.txt')
), has AS (
  SELECT DISTINCT table_name, source, try_strptime(hour_key, '%Y%m%d%H') AS h FROM named
  WHERE try_strptime(hour_key, '%Y%m%d%H') IS NOT NULL
), owed AS (
  SELECT s.table_name, s.source, unnest(generate_series(t.lo, t.hi, INTERVAL 1 HOUR)) AS h
  FROM (SELECT DISTINCT table_name, source FROM has) s
  JOIN (SELECT table_name, min(h) AS lo, max(h) AS hi FROM has GROUP BY 1) t USING (table_name)
), missing AS (
  SELECT o.*, o.h - INTERVAL 1 HOUR * row_number() OVER (PARTITION BY o.table_name, o.source ORDER BY o.h) AS run
  FROM owed o ANTI JOIN has USING (table_name, source, h)
)
SELECT table_name, source, min(h) AS gap_start, max(h) AS gap_end, count(*) AS missing_hours
FROM missing GROUP BY table_name, source, run"""
