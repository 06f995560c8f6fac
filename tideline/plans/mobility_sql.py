"""Reference SQL (DuckDB dialect) for the telecom jobs over the view ``feed_lines``.

The next sighting of a subscriber-day is found with a window here too, but
parsing, deduplication and day closing are written independently of the
Spark jobs.
"""

SIGHTINGS_CTE = """
f AS (
  SELECT line_id, file_name, line, string_split(line, chr(9)) AS fs, starts_with(file_name, 'POS') AS is_pos
  FROM feed_lines
), s0 AS (
  SELECT line_id, file_name, line, fs, is_pos, fs[1] AS imsi,
    CASE WHEN is_pos THEN fs[4] ELSE fs[3] END AS loc,
    CASE WHEN is_pos THEN fs[5] ELSE fs[4] END AS time_text,
    CASE WHEN is_pos THEN 'position' ELSE 'network' END AS source,
    len(fs) < CASE WHEN is_pos THEN 5 ELSE 4 END AS short
  FROM f
), s1 AS (
  SELECT *, CASE WHEN regexp_full_match(time_text,
      '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
    THEN try_strptime(time_text, '%Y-%m-%d %H:%M:%S') END AS ts FROM s0
), sightings AS (
  SELECT line_id, file_name, line, fs, imsi, loc, time_text, ts, CAST(epoch(ts) AS BIGINT) AS epoch_s,
    CAST(ts AS DATE) AS day, source,
    CASE WHEN short THEN 'short_line' WHEN ts IS NULL THEN 'bad_time' END AS reject_reason
  FROM s1
), valid AS (
  SELECT * FROM sightings WHERE reject_reason IS NULL
), dedup AS (
  SELECT imsi, ts, day, epoch_s, max(loc) AS loc FROM valid GROUP BY imsi, ts, day, epoch_s
), iv_all AS (
  SELECT imsi, day, loc, ts, epoch_s,
    coalesce(lead(epoch_s) OVER (PARTITION BY imsi, day ORDER BY ts),
             CAST(epoch(CAST(day AS TIMESTAMP)) AS BIGINT) + 86399) AS end_s
  FROM dedup
), intervals AS (
  SELECT imsi, day, loc, ts, make_timestamp((end_s) * 1000000) AS end_ts, end_s - epoch_s AS gap_s, epoch_s, end_s
  FROM iv_all WHERE end_s - epoch_s > 0
), active AS (
  SELECT * FROM intervals WHERE gap_s <= 3600
), dwell AS (
  SELECT imsi, loc, day, CAST(sum(gap_s) AS BIGINT) AS dwell_seconds, sum(gap_s) / 60.0 AS dwell_minutes
  FROM active GROUP BY imsi, loc, day
)
"""


def _q(body: str) -> str:
    return "WITH " + SIGHTINGS_CTE + body


FEED_ROUTING = """
SELECT line_id, file_name, CASE WHEN starts_with(file_name, 'POS') THEN 'position' ELSE 'network' END AS feed
FROM feed_lines"""

POSITION_PARSE = _q("""
SELECT line_id, fs[1] AS imsi, fs[2] AS imei, fs[3] AS update_type, fs[4] AS loc, fs[5] AS time_text, ts,
  reject_reason FROM sightings WHERE source = 'position'""")

NETWORK_PARSE = _q("""
SELECT line_id, fs[1] AS imsi, fs[2] AS imei, fs[3] AS loc, fs[4] AS time_text, fs[5] AS url, ts,
  reject_reason FROM sightings WHERE source = 'network'""")

SIGHTINGS = _q("SELECT line_id, imsi, loc, ts, epoch_s, day, source, reject_reason FROM sightings")

SIGHTINGS_DEDUP = _q("SELECT imsi, ts, day, loc FROM dedup")

DAILY_TRAJECTORY = _q("""
SELECT imsi, day, row_number() OVER (PARTITION BY imsi, day ORDER BY ts) AS seq, ts, loc FROM dedup""")

SIGHTING_INTERVALS = _q("SELECT imsi, day, loc, ts, end_ts, gap_s FROM intervals")

ACTIVE_INTERVALS = _q("SELECT imsi, day, loc, ts, end_ts, gap_s FROM active")

DWELL_TIME = _q("SELECT imsi, loc, day, dwell_seconds, dwell_seconds / 60.0 AS dwell_minutes FROM dwell")

POWER_OFF_GAPS = _q("""
SELECT imsi, day, count(*) AS gaps, CAST(sum(gap_s) AS BIGINT) AS off_seconds, max(gap_s) AS longest_gap_s
FROM intervals WHERE gap_s > 3600 GROUP BY imsi, day""")

SUBSCRIBER_ACTIVE_DAYS = _q("""
, seen AS (
  SELECT imsi, count(DISTINCT day) AS days_seen, min(day) AS first_day, max(day) AS last_day,
    count(DISTINCT loc) AS cells FROM valid GROUP BY imsi
), tot AS (SELECT imsi, sum(dwell_seconds) AS dwell_seconds FROM dwell GROUP BY imsi)
SELECT s.imsi, days_seen, first_day, last_day, CAST(coalesce(t.dwell_seconds, 0) AS BIGINT) AS dwell_seconds,
  cells FROM seen s LEFT JOIN tot t USING (imsi)""")

IMSI_DEVICE_COUNTS = _q("""
, ok AS (
  SELECT imsi, fs[2] AS imei, ts FROM sightings WHERE reject_reason IS NULL
), firsts AS (
  SELECT imsi, imei AS first_device, row_number() OVER (PARTITION BY imsi ORDER BY ts, imei) AS r FROM ok
)
SELECT o.imsi, count(DISTINCT o.imei) AS devices, any_value(f.first_device) AS first_device, count(*) AS lines
FROM ok o JOIN firsts f ON o.imsi = f.imsi AND f.r = 1 GROUP BY o.imsi""")

NETWORK_URL_HOSTS = _q("""
, n AS (
  SELECT imsi, day, fs[5] AS url FROM sightings WHERE source = 'network' AND reject_reason IS NULL
), h AS (
  SELECT imsi, day, regexp_extract(substr(url, strpos(url, '://') + 3), '^[^/?:]*') AS host
  FROM n WHERE strpos(url, '://') > 0
)
SELECT day, host, count(*) AS records, count(DISTINCT imsi) AS subscribers FROM h GROUP BY day, host""")

COLOCATED_SUBSCRIBERS = _q("""
, pairs AS (
  SELECT a.imsi AS imsi_a, b.imsi AS imsi_b, a.day, a.loc,
    least(a.end_s, b.end_s) - greatest(a.epoch_s, b.epoch_s) AS ov
  FROM active a JOIN active b ON a.loc = b.loc AND a.day = b.day AND a.imsi < b.imsi
    AND a.epoch_s < b.end_s AND b.epoch_s < a.end_s
)
SELECT imsi_a, imsi_b, day, CAST(sum(ov) AS BIGINT) AS overlap_seconds, count(DISTINCT loc) AS cells
FROM pairs GROUP BY imsi_a, imsi_b, day""")

DWELL_TIME_BY_FEED = _q("""
, d2 AS (SELECT source AS feed, imsi, ts, day, epoch_s, max(loc) AS loc FROM valid GROUP BY ALL),
i2 AS (
  SELECT feed, imsi, day, loc, coalesce(lead(epoch_s) OVER (PARTITION BY feed, imsi, day ORDER BY ts),
    CAST(epoch(CAST(day AS TIMESTAMP)) AS BIGINT) + 86399) - epoch_s AS gap_s FROM d2
)
SELECT feed, imsi, loc, day, CAST(sum(gap_s) AS BIGINT) AS dwell_seconds, sum(gap_s) / 60.0 AS dwell_minutes
FROM i2 WHERE gap_s > 0 AND gap_s <= 3600 GROUP BY feed, imsi, loc, day""")

DWELL_QUARANTINE = _q("""
SELECT line_id, file_name, line, source AS feed, reject_reason FROM sightings WHERE reject_reason IS NOT NULL""")

CELL_DAILY_DWELL = _q("""
SELECT loc, day, count(DISTINCT imsi) AS subscribers, CAST(sum(dwell_seconds) AS BIGINT) AS dwell_seconds,
  sum(dwell_seconds) / 60.0 AS dwell_minutes FROM dwell GROUP BY loc, day""")

SUBSCRIBER_DAILY_SUMMARY = _q("""
, a AS (
  SELECT d.imsi, d.day, count(*) AS sightings, count(DISTINCT d.loc) AS cells, min(d.ts) AS first_seen,
    max(d.ts) AS last_seen FROM dedup d GROUP BY d.imsi, d.day
), b AS (
  SELECT imsi, day, sum(gap_s) FILTER (WHERE gap_s <= 3600) AS act, count(*) FILTER (WHERE gap_s > 3600) AS off
  FROM intervals GROUP BY imsi, day
)
SELECT a.imsi, a.day, sightings, cells, first_seen, last_seen, CAST(coalesce(act, 0) AS BIGINT) AS active_seconds,
  coalesce(off, 0) AS off_gaps FROM a LEFT JOIN b USING (imsi, day)""")

TOP_CELL_PER_SUBSCRIBER = _q("""
, per AS (SELECT imsi, loc, sum(dwell_seconds) AS s FROM dwell GROUP BY imsi, loc),
r AS (SELECT *, row_number() OVER (PARTITION BY imsi ORDER BY s DESC, loc) AS rk,
  sum(s) OVER (PARTITION BY imsi) AS total FROM per)
SELECT imsi, loc, CAST(s AS BIGINT) AS dwell_seconds, CAST(total AS BIGINT) AS total_seconds, s / total AS share
FROM r WHERE rk = 1""")

CELL_TRANSITIONS = _q("""
, t AS (
  SELECT imsi, loc AS from_loc, lead(loc) OVER w AS to_loc, lead(epoch_s) OVER w - epoch_s AS dt
  FROM dedup WINDOW w AS (PARTITION BY imsi, day ORDER BY ts)
)
SELECT from_loc, to_loc, count(*) AS moves, count(DISTINCT imsi) AS subscribers,
  count(*) FILTER (WHERE dt <= 3600) AS within_hour
FROM t WHERE to_loc IS NOT NULL AND from_loc <> to_loc GROUP BY from_loc, to_loc""")

CELL_HOURLY_SUBSCRIBERS = _q("""
SELECT loc, date_trunc('hour', ts) AS hour_start, count(DISTINCT imsi) AS subscribers, count(*) AS sightings
FROM valid GROUP BY loc, hour_start""")

CELL_DAILY_SUBSCRIBERS = _q("""
SELECT loc, day, count(DISTINCT imsi) AS subscribers, count(*) AS sightings FROM valid GROUP BY loc, day""")

SUBSCRIBER_CELL_VISITS = _q("""
, m AS (
  SELECT *, CASE WHEN lag(loc) OVER w IS DISTINCT FROM loc THEN 1 ELSE 0 END AS chg
  FROM iv_all WINDOW w AS (PARTITION BY imsi, day ORDER BY ts)
), r AS (
  SELECT *, sum(chg) OVER (PARTITION BY imsi, day ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
    AS run FROM m
)
SELECT imsi, day, any_value(loc) AS loc, min(ts) AS visit_start, make_timestamp((max(end_s)) * 1000000) AS visit_end,
  count(*) AS sightings,
  CAST(coalesce(sum(end_s - epoch_s) FILTER (WHERE end_s - epoch_s > 0 AND end_s - epoch_s <= 3600), 0) AS BIGINT)
    AS active_seconds
FROM r GROUP BY imsi, day, run""")

CELL_HOURLY_OCCUPANCY = _q("""
, hrs AS (
  SELECT imsi, loc, epoch_s, end_s, unnest(range(epoch_s - epoch_s % 3600, end_s, 3600)) AS h FROM active
), p AS (
  SELECT imsi, loc, h, least(end_s, h + 3600) - greatest(epoch_s, h) AS sec FROM hrs
)
SELECT loc, make_timestamp((h) * 1000000) AS hour_start, CAST(sum(sec) AS BIGINT) AS seconds,
  count(DISTINCT imsi) AS subscribers FROM p WHERE sec > 0 GROUP BY loc, h""")

FEED_FILE_QUALITY = _q("""
SELECT file_name, any_value(source) AS feed, count(*) AS lines,
  count(*) FILTER (WHERE reject_reason = 'short_line') AS short_lines,
  count(*) FILTER (WHERE reject_reason = 'bad_time') AS bad_time_lines,
  count(*) FILTER (WHERE reject_reason IS NULL) AS valid_lines
FROM sightings GROUP BY file_name""")

SAME_SECOND_CONFLICTS = _q("""
SELECT imsi, ts, count(DISTINCT loc) AS cells, count(*) AS rows, max(loc) AS kept_loc
FROM valid GROUP BY imsi, ts HAVING count(DISTINCT loc) >= 2""")

FEED_LATENESS = _q("""
, x AS (
  SELECT source, regexp_extract(substr(file_name, strpos(file_name, '_') + 1),
    '([0-9]{8})_([01][0-9]|2[0-3])', 0) AS g, ts FROM valid WHERE strpos(file_name, '_') > 0
), y AS (
  SELECT source, CAST((epoch(try_strptime(g, '%Y%m%d_%H')) - epoch(date_trunc('hour', ts))) / 3600 AS BIGINT)
    AS lateness_h FROM x WHERE g <> ''
)
SELECT source, lateness_h, count(*) AS lines FROM y WHERE lateness_h IS NOT NULL GROUP BY 1, 2""")


HOME_WORK_CELLS = _q("""
, seconds AS (
  SELECT imsi, day, loc, unnest(generate_series(ts, end_ts - INTERVAL 1 SECOND, INTERVAL 1 SECOND)) AS s FROM active
), spent AS (
  SELECT imsi, loc, count(*) FILTER (WHERE hour(s) < 7 OR hour(s) >= 20) AS home,
    count(*) FILTER (WHERE hour(s) BETWEEN 9 AND 16 AND isodow(s) <= 5) AS work
  FROM seconds GROUP BY imsi, loc
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY imsi ORDER BY home DESC, loc) AS h,
    row_number() OVER (PARTITION BY imsi ORDER BY work DESC, loc) AS w FROM spent
)
SELECT imsi, max(CASE WHEN h = 1 AND home > 0 THEN loc END) AS home_loc, max(home) AS home_seconds,
  max(CASE WHEN w = 1 AND work > 0 THEN loc END) AS work_loc, max(work) AS work_seconds
FROM ranked GROUP BY imsi""")
