"""Reference SQL (DuckDB dialect) for the access-log jobs.

Each constant states what one job returns, over the tables registered as
views ``weblog_lines`` and ``tracked_pages``.  The tests run them in DuckDB
and compare with the Spark jobs row for row; DuckDB parses the text with its
own functions, so a parsing mistake cannot cancel out.
"""

# English month abbreviations as the log writes them; any other spelling is not a time.
_MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"

PARSED_LOG = f"""
tok AS (
  SELECT line_id, file_name, line, string_split(rtrim(line, ' '), ' ') AS tk FROM weblog_lines
), fld AS (
  SELECT line_id, file_name, line, len(tk) AS n,
    CASE WHEN len(tk) >= 12 THEN tk[1] END AS remote_addr,
    CASE WHEN len(tk) >= 12 THEN tk[2] END AS remote_user,
    CASE WHEN len(tk) >= 12 THEN substr(tk[4], 2) END AS time_local,
    CASE WHEN len(tk) >= 12 THEN tk[7] END AS request,
    CASE WHEN len(tk) >= 12 AND regexp_full_match(tk[9], '[0-9]+') THEN TRY_CAST(tk[9] AS INTEGER) END AS status,
    CASE WHEN len(tk) >= 12 AND regexp_full_match(tk[10], '[0-9]+') THEN TRY_CAST(tk[10] AS BIGINT) END
      AS body_bytes_sent,
    CASE WHEN len(tk) >= 12 THEN tk[11] END AS http_referer,
    CASE WHEN len(tk) >= 13 THEN tk[12] || ' ' || tk[13] WHEN len(tk) = 12 THEN tk[12] END AS http_user_agent
  FROM tok
), tsd AS (
  SELECT *,
    CASE WHEN regexp_full_match(time_local,
      '[0-9]{{2}}/({_MONTHS})/[0-9]{{4}}:([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
      THEN try_strptime(time_local, '%d/%b/%Y:%H:%M:%S') END AS ts,
    replace(replace(replace(http_referer, '"', ''), 'http://', ''), 'https://', '') AS ref_x,
    CASE WHEN n < 12 THEN 'short_line' WHEN status IS NULL THEN 'bad_status'
         WHEN status >= 400 THEN 'http_error' END AS reject_reason
  FROM fld
), log AS (
  SELECT line_id, file_name, line, remote_addr, remote_user, time_local, request, status, body_bytes_sent,
    http_referer, http_user_agent, ts, strftime(ts, '%Y%m%d%H') AS hour_key,
    CASE WHEN length(http_referer) < 8 THEN http_referer
         WHEN strpos(ref_x, '/') > 1 THEN substr(ref_x, 1, strpos(ref_x, '/') - 1)
         ELSE ref_x END AS referer_domain,
    reject_reason IS NULL AS valid, reject_reason, CAST(ts AS DATE) AS day
  FROM tsd
), tracked AS (
  SELECT * FROM log WHERE valid AND request IN (SELECT page FROM tracked_pages)
), timed AS (
  SELECT * FROM log WHERE valid AND ts IS NOT NULL
)
"""


def _q(body: str) -> str:
    return "WITH " + PARSED_LOG + body


ACCESS_LOG_PARSE = _q("""
SELECT line_id, remote_addr, remote_user, time_local, request, status, body_bytes_sent, http_referer,
  http_user_agent, ts, hour_key, referer_domain, valid, reject_reason FROM log""")

VIEWS_BY_PAGE = _q("SELECT request, count(*) AS views FROM tracked GROUP BY request")

HITS_BY_IP = _q("SELECT remote_addr, count(*) AS hits FROM tracked GROUP BY remote_addr")

VIEWS_BY_AGENT = _q("SELECT http_user_agent, count(*) AS views FROM log WHERE valid GROUP BY 1")

VIEWS_BY_HOUR = _q("SELECT hour_key, count(*) AS views FROM timed GROUP BY 1")

VIEWS_BY_REFERRER = _q("SELECT referer_domain, count(*) AS views FROM log WHERE valid GROUP BY 1")

UNIQUE_IPS_BY_PAGE = _q("SELECT request, count(DISTINCT remote_addr) AS unique_ips FROM tracked GROUP BY 1")

_REPORT = """
report AS (
  SELECT 'page' AS metric, request AS key, count(*) AS value FROM tracked GROUP BY 2
  UNION ALL SELECT 'ip', remote_addr, count(*) FROM tracked GROUP BY 2
  UNION ALL SELECT 'agent', http_user_agent, count(*) FROM log WHERE valid GROUP BY 2
  UNION ALL SELECT 'hour', hour_key, count(*) FROM timed GROUP BY 2
  UNION ALL SELECT 'referrer', referer_domain, count(*) FROM log WHERE valid GROUP BY 2
  UNION ALL SELECT 'page_unique_ips', request, count(DISTINCT remote_addr) FROM tracked GROUP BY 2
)"""

TRAFFIC_REPORT = _q("," + _REPORT + " SELECT metric, key, CAST(value AS BIGINT) AS value FROM report")

COUNT_REPORT_LINES = _q("," + _REPORT + " SELECT metric, key || chr(9) || CAST(value AS VARCHAR) AS line FROM report")

LOG_REJECTS = _q("SELECT line_id, file_name, line, reject_reason FROM log WHERE NOT valid")

LOG_FILE_QUALITY = _q("""
SELECT file_name, count(*) AS lines,
  count(*) FILTER (WHERE reject_reason = 'short_line') AS short_lines,
  count(*) FILTER (WHERE reject_reason = 'bad_status') AS bad_status_lines,
  count(*) FILTER (WHERE reject_reason = 'http_error') AS http_error_lines,
  count(*) FILTER (WHERE valid) AS valid_lines,
  count(*) FILTER (WHERE valid AND ts IS NULL) AS no_time_lines
FROM log GROUP BY file_name""")

_SESSIONS = """
, ordered AS (
  SELECT remote_addr, ts, request,
    CASE WHEN lag(ts) OVER w IS NULL OR epoch(ts) - epoch(lag(ts) OVER w) > 1800 THEN 1 ELSE 0 END AS new_s
  FROM timed WINDOW w AS (PARTITION BY remote_addr ORDER BY ts)
), numbered AS (
  SELECT *, sum(new_s) OVER (PARTITION BY remote_addr ORDER BY ts
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM ordered
), sessions AS (
  SELECT remote_addr, min(ts) AS session_start, max(ts) AS session_end, count(*) AS requests,
    count(DISTINCT request) AS distinct_requests,
    CAST(epoch(max(ts)) - epoch(min(ts)) AS BIGINT) AS duration_s
  FROM numbered GROUP BY remote_addr, sid
)"""

VISITOR_SESSIONS = _q(_SESSIONS + """
SELECT remote_addr, session_start, session_end, requests, distinct_requests, duration_s FROM sessions""")

SESSION_SUMMARY_DAILY = _q(_SESSIONS + """
SELECT CAST(session_start AS DATE) AS day, count(*) AS sessions, count(DISTINCT remote_addr) AS visitors,
  avg(duration_s)::DOUBLE AS avg_duration_s, avg(requests)::DOUBLE AS avg_requests,
  count(*) FILTER (WHERE requests = 1) AS single_request_sessions
FROM sessions GROUP BY 1""")

TIME_ON_PAGE = _q("""
, g AS (
  SELECT request, CAST(epoch(lead(ts) OVER (PARTITION BY remote_addr ORDER BY ts, line_id)) - epoch(ts) AS BIGINT)
    AS gap FROM timed
)
SELECT request, CAST(sum(gap) AS BIGINT) AS seconds, count(*) AS timed_views
FROM g WHERE gap IS NOT NULL AND gap <= 3600 AND request IN (SELECT page FROM tracked_pages)
GROUP BY request""")

VIEWS_BY_PAGE_DEDUP = _q("""
SELECT request, count(DISTINCT line) AS views, count(*) AS copies FROM tracked GROUP BY request""")

REPEATED_LOG_LINES = """
SELECT line, count(*) AS copies, count(DISTINCT file_name) AS files, min(line_id) AS first_line_id
FROM weblog_lines GROUP BY line HAVING count(*) >= 2"""

UNIQUE_IPS_BY_PAGE_DAILY = _q("""
SELECT request, day, count(*) AS views, count(DISTINCT remote_addr) AS unique_ips
FROM tracked WHERE ts IS NOT NULL GROUP BY request, day""")

AGENT_VIEWS_BY_PAGE = _q("SELECT request, http_user_agent, count(*) AS views FROM tracked GROUP BY 1, 2")

IP_PAGE_HITS = _q("SELECT remote_addr, request, count(*) AS hits FROM tracked GROUP BY 1, 2")

DAILY_TRAFFIC_SHARE_TOP_IP = _q("""
, per AS (SELECT day, remote_addr, count(*) AS hits FROM timed GROUP BY 1, 2),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY hits DESC, remote_addr) AS r,
    sum(hits) OVER (PARTITION BY day) AS views FROM per
)
SELECT day, remote_addr AS top_addr, hits AS top_hits, CAST(views AS BIGINT) AS views,
  hits / views AS share FROM ranked WHERE r = 1""")

PAGE_VIEWS_BY_HOUR = _q("""
SELECT request, hour_key, count(*) AS views FROM tracked WHERE ts IS NOT NULL GROUP BY 1, 2""")

STATUS_BY_HOUR = _q("""
SELECT hour_key, CAST(status // 100 AS VARCHAR) || 'xx' AS status_class, count(*) AS requests
FROM log WHERE (reject_reason IS NULL OR reject_reason = 'http_error') AND ts IS NOT NULL GROUP BY 1, 2""")

ERROR_RATE_BY_PAGE = _q("""
SELECT request, count(*) AS requests, count(*) FILTER (WHERE status >= 400) AS errors,
  (count(*) FILTER (WHERE status >= 400)) / count(*) AS error_rate
FROM log WHERE reject_reason IS NULL OR reject_reason = 'http_error' GROUP BY request""")

BYTES_BY_PAGE = _q("""
SELECT request, count(*) AS views, CAST(coalesce(sum(body_bytes_sent), 0) AS BIGINT) AS bytes_sent,
  count(*) FILTER (WHERE body_bytes_sent IS NULL) AS lines_without_bytes
FROM tracked GROUP BY request""")

DAILY_UNIQUE_IPS = _q("""
SELECT day, count(*) AS views, count(DISTINCT remote_addr) AS unique_ips FROM timed GROUP BY day""")

TOP_PAGES_DAILY = _q("""
, per AS (SELECT day, request, count(*) AS views FROM timed GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY views DESC, request) AS rank FROM per)
SELECT day, CAST(rank AS INTEGER) AS rank, request, views FROM ranked WHERE rank <= 10""")

TOP_IPS_DAILY = _q("""
, per AS (SELECT day, remote_addr, count(*) AS hits FROM timed GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY hits DESC, remote_addr) AS rank FROM per)
SELECT day, CAST(rank AS INTEGER) AS rank, remote_addr, hits FROM ranked WHERE rank <= 10""")

REFERRER_PAGE_FLOWS = _q("SELECT referer_domain, request, count(*) AS views FROM tracked GROUP BY 1, 2")

PEAK_HOUR_DAILY = _q("""
, h AS (SELECT hour_key, count(*) AS views FROM timed GROUP BY 1),
d AS (
  SELECT CAST(strptime(substr(hour_key, 1, 8), '%Y%m%d') AS DATE) AS day, hour_key, views,
    row_number() OVER (PARTITION BY substr(hour_key, 1, 8) ORDER BY views DESC, hour_key) AS r,
    sum(views) OVER (PARTITION BY substr(hour_key, 1, 8)) AS day_views FROM h
)
SELECT day, hour_key, views, CAST(day_views AS BIGINT) AS day_views FROM d WHERE r = 1""")

NEW_IPS_DAILY = _q("""
, first AS (SELECT remote_addr, min(day) AS first_day FROM timed GROUP BY 1),
seen AS (SELECT DISTINCT remote_addr, day FROM timed)
SELECT s.day, count(*) FILTER (WHERE s.day = f.first_day) AS new_ips,
  count(*) FILTER (WHERE s.day > f.first_day) AS returning_ips
FROM seen s JOIN first f USING (remote_addr) GROUP BY s.day""")

LOG_LATENESS = _q("""
, fh AS (
  SELECT *, regexp_extract(file_name, '-([0-9]{10})$', 1) AS tail FROM timed
), x AS (
  SELECT CAST((epoch(try_strptime(tail, '%Y%m%d%H')) - epoch(date_trunc('hour', ts))) / 3600 AS BIGINT)
    AS lateness_h FROM fh WHERE tail <> ''
)
SELECT lateness_h, count(*) AS lines FROM x WHERE lateness_h IS NOT NULL GROUP BY 1""")

VIEWS_BY_SECTION = _q("""
SELECT p.section, count(DISTINCT t.request) AS pages, count(*) AS views
FROM tracked t JOIN tracked_pages p ON t.request = p.page GROUP BY p.section""")

VISITOR_RETENTION = _q("""
, seen AS (SELECT DISTINCT remote_addr, day FROM timed),
first AS (SELECT remote_addr, min(day) AS first_day FROM seen GROUP BY 1),
size AS (SELECT first_day, count(*) AS first_visitors FROM first GROUP BY 1)
SELECT first_day, CAST(s.day - first_day AS INTEGER) AS days_later, count(*) AS visitors, first_visitors,
  count(*) / first_visitors AS share
FROM seen s JOIN first USING (remote_addr) JOIN size USING (first_day) GROUP BY first_day, s.day, first_visitors""")
