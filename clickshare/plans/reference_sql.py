"""DuckDB SQL that states what some queries return, used to test them.

Each constant is a complete query over tables registered as views under their
own names (``click_log``, ``events``...).  They restate the semantics in SQL,
independently of the Spark plans: the positional tokenizer, the JVM text form
of doubles and the compact JSON report.
"""

from __future__ import annotations

# Tokens of each log line as a 1-based DuckDB list: white space runs become
# ';', trailing ';' are removed, then the text is split at each ';'.  A
# non-empty line with nothing left has no tokens; an empty line has one.
def _tokenized(table: str) -> str:
    return rf"""
    SELECT value,
           CASE WHEN j = '' AND value <> '' THEN []::VARCHAR[] ELSE string_split(j, ';') END AS tokens
    FROM (SELECT value,
                 regexp_replace(regexp_replace(value, '[ \t\n\r\f\v]+', ';', 'g'), ';+$', '') AS j
          FROM {table})"""


def _java_double_text(x: str) -> str:
    """SQL for the JVM's shortest text form of a double (``0.25``, ``5.0E-4``, ``1.0E7``)."""
    s = f"CAST({x} AS VARCHAR)"
    frac = f"split_part({s}, '.', 2)"
    small_digits = f"ltrim({frac}, '0')"
    small_zeros = f"(length({frac}) - length({small_digits}))"
    big_int = f"split_part({s}, '.', 1)"
    big_digits = f"rtrim({big_int} || rtrim({frac}, '0'), '0')"
    mant = "split_part({s}, 'e', 1)".format(s=s)
    return f"""(CASE
      WHEN isnan({x}) THEN 'NaN'
      WHEN {x} = 'Infinity'::DOUBLE THEN 'Infinity'
      WHEN {x} = '-Infinity'::DOUBLE THEN '-Infinity'
      WHEN {x} = 0 THEN '0.0'
      WHEN abs({x}) >= 0.001 AND abs({x}) < 10000000 THEN {s}
      WHEN contains({s}, 'e') THEN
           {mant} || CASE WHEN contains({mant}, '.') THEN '' ELSE '.0' END
           || 'E' || CAST(CAST(split_part({s}, 'e', 2) AS INTEGER) AS VARCHAR)
      WHEN abs({x}) < 0.001 THEN
           left({small_digits}, 1) || '.' || coalesce(nullif(substr({small_digits}, 2), ''), '0')
           || 'E-' || CAST({small_zeros} + 1 AS VARCHAR)
      ELSE left({big_digits}, 1) || '.' || coalesce(nullif(substr({big_digits}, 2), ''), '0')
           || 'E' || CAST(length({big_int}) - 1 AS VARCHAR)
    END)"""


def _report(counts_sql: str, key: str = "app_id", attr: str = "attr", clicks: str = "clicks") -> str:
    """Compact JSON report per key from a (key, attr, clicks) relation."""
    share = f"CAST({clicks} AS DOUBLE) / CAST(total AS DOUBLE)"
    return f"""
    WITH c AS ({counts_sql}),
    t AS (SELECT {key}, SUM({clicks}) AS total FROM c GROUP BY {key})
    SELECT c.{key} AS app_id,
           '{{' || to_json(c.{key}) || ':{{' ||
           string_agg(to_json({attr}) || ':' || to_json({_java_double_text(share)}), ',' ORDER BY {attr})
           || '}}}}' AS json
    FROM c JOIN t USING ({key})
    GROUP BY c.{key}"""


def _log_counts(key_index: int, attr_index: int, table: str = "click_log") -> str:
    need = max(key_index, attr_index) + 1
    return f"""
    SELECT tokens[{key_index + 1}] AS app_id, tokens[{attr_index + 1}] AS attr, COUNT(*) AS clicks
    FROM ({_tokenized(table)})
    WHERE len(tokens) >= {need}
    GROUP BY 1, 2"""


# Positional tokens of every log line.
LOG_TOKENS = f"SELECT value, tokens, CAST(len(tokens) AS INTEGER) AS n_tokens FROM ({_tokenized('click_log')})"

# App and device-model token of lines that have both.
LOG_APP_AND_MODEL = f"""
SELECT tokens[1] AS app_id, tokens[4] AS attr FROM ({_tokenized('click_log')}) WHERE len(tokens) >= 4"""

# Lines without a device-model token.
LOG_LINES_WITHOUT_MODEL = f"""
SELECT value, CAST(len(tokens) AS INTEGER) AS n_tokens FROM ({_tokenized('click_log')}) WHERE len(tokens) < 4"""

# Tokens made only of ASCII digits, with their 0-based positions.
LOG_DIGIT_TOKENS = f"""
SELECT token, CAST(pos - 1 AS INTEGER) AS pos FROM (
  SELECT unnest(tokens) AS token, unnest(generate_series(1, len(tokens))) AS pos
  FROM ({_tokenized('click_log')}))
WHERE regexp_full_match(token, '[0-9]*')"""

# Lines containing a semicolon.
LOG_LINES_WITH_SEMICOLON = "SELECT value FROM click_log WHERE contains(value, ';')"

# Clicks per (app, device model).
DEVICE_MODEL_COUNTS = _log_counts(0, 3)

# Clicks per app over all lines that have a token.
APP_TOTALS = f"""
SELECT tokens[1] AS app_id, COUNT(*) AS total FROM ({_tokenized('click_log')})
WHERE len(tokens) >= 1 GROUP BY 1"""

# The long device-model share table.
DEVICE_MODEL_SHARES = f"""
WITH c AS ({DEVICE_MODEL_COUNTS}),
t AS (SELECT app_id, CAST(SUM(clicks) AS BIGINT) AS total FROM c GROUP BY 1)
SELECT app_id, attr, clicks, total, CAST(clicks AS DOUBLE) / total AS share FROM c JOIN t USING (app_id)"""

# Device-model shares with their report text.
DEVICE_MODEL_SHARE_TEXT = f"""
SELECT app_id, attr, share, {_java_double_text('share')} AS share_text FROM ({DEVICE_MODEL_SHARES})"""

# One JSON document of device-model shares per app.
DEVICE_MODEL_REPORT = _report(DEVICE_MODEL_COUNTS)

# One JSON document of OS-version shares per app.
OS_VERSION_REPORT = _report(_log_counts(0, 4))

# One JSON document of event-type shares per user.
EVENT_TYPE_REPORT = _report("""
SELECT CAST(user_id AS VARCHAR) AS app_id, event_type AS attr, COUNT(*) AS clicks
FROM events WHERE user_id IS NOT NULL AND event_type IS NOT NULL GROUP BY 1, 2""")


def _share_text_of(clicks: str, total: str) -> str:
    """SQL text of clicks / total with 0 totals giving Infinity or NaN."""
    ratio = f"CAST({clicks} AS DOUBLE) / CAST({total} AS DOUBLE)"
    return (f"(CASE WHEN {total} = 0 THEN CASE WHEN {clicks} = 0 THEN 'NaN' ELSE 'Infinity' END "
            f"ELSE {_java_double_text(ratio)} END)")


def _report_with_totals(counts_sql: str, totals_sql: str) -> str:
    """Full-outer report of (app_id, attr, clicks) against (app_id, total)."""
    return f"""
    WITH c AS ({counts_sql}), t AS ({totals_sql}),
    apps AS (SELECT app_id FROM c UNION SELECT app_id FROM t),
    e AS (SELECT c.app_id, string_agg(to_json(c.attr) || ':' || to_json({_share_text_of('c.clicks', 'coalesce(t.total, 0)')}),
                                      ',' ORDER BY c.attr) AS body
          FROM c LEFT JOIN t USING (app_id) GROUP BY c.app_id)
    SELECT apps.app_id, '{{' || to_json(apps.app_id) || ':{{' || coalesce(e.body, '') || '}}}}' AS json
    FROM apps LEFT JOIN e USING (app_id)"""


def _long_with_totals(counts_sql: str, totals_sql: str) -> str:
    share = (f"CASE WHEN c.clicks IS NULL THEN NULL WHEN coalesce(t.total, 0) = 0 THEN "
             f"CASE WHEN c.clicks = 0 THEN 'NaN'::DOUBLE ELSE 'Infinity'::DOUBLE END "
             f"ELSE CAST(c.clicks AS DOUBLE) / t.total END")
    return f"""
    WITH c AS ({counts_sql}), t AS ({totals_sql})
    SELECT coalesce(c.app_id, t.app_id) AS app_id, c.attr, c.clicks,
           CAST(coalesce(t.total, 0) AS BIGINT) AS total, {share} AS share
    FROM c FULL JOIN t ON c.app_id = t.app_id"""


_COUNT_FIELDS = "(SELECT value, string_split(value, chr(9)) AS f FROM count_lines)"

# Valid stored count lines, repeated lines included.
STORED_COUNTS = f"""
SELECT f[1] AS app_id, f[2] AS attr, CAST(f[3] AS BIGINT) AS clicks FROM {_COUNT_FIELDS}
WHERE len(f) >= 3 AND regexp_full_match(f[3], '[0-9]+') AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL"""

# Valid stored total lines, repeated lines included.
STORED_TOTALS = f"""
SELECT tokens[1] AS app_id, CAST(tokens[2] AS BIGINT) AS total FROM ({_tokenized('total_lines')})
WHERE len(tokens) >= 2 AND regexp_full_match(tokens[2], '[0-9]+') AND TRY_CAST(tokens[2] AS BIGINT) IS NOT NULL"""

_CONSISTENT_COUNTS = f"""
SELECT app_id, attr, MIN(clicks) AS clicks FROM ({STORED_COUNTS}) GROUP BY 1, 2 HAVING MIN(clicks) = MAX(clicks)"""

_CONSISTENT_TOTALS = f"""
SELECT app_id, MIN(total) AS total FROM ({STORED_TOTALS}) GROUP BY 1 HAVING MIN(total) = MAX(total)"""

# Counts of apps whose stored totals agree (or that have none).
_STAGED_COUNTS = f"""
SELECT * FROM ({_CONSISTENT_COUNTS}) WHERE app_id NOT IN (
  SELECT app_id FROM ({STORED_TOTALS}) GROUP BY 1 HAVING MIN(total) <> MAX(total))"""

# Stored pairs with two or more different counts.
STORED_COUNT_CONFLICTS = f"""
SELECT app_id, attr, COUNT(*) AS n_lines, COUNT(DISTINCT clicks) AS n_values,
       MIN(clicks) AS min_clicks, MAX(clicks) AS max_clicks
FROM ({STORED_COUNTS}) GROUP BY 1, 2 HAVING COUNT(DISTINCT clicks) >= 2"""

# Stored counts summed per app against the stored total.
COUNTS_TOTALS_CONSISTENCY = f"""
WITH s AS (SELECT app_id, CAST(SUM(clicks) AS BIGINT) AS counts_sum FROM ({_STAGED_COUNTS}) GROUP BY 1),
t AS ({_CONSISTENT_TOTALS})
SELECT coalesce(s.app_id, t.app_id) AS app_id, s.counts_sum, t.total,
       CASE WHEN t.total IS NULL THEN 'no_total' WHEN s.counts_sum IS NULL THEN 'no_counts'
            WHEN s.counts_sum = t.total THEN 'match' WHEN t.total > s.counts_sum THEN 'total_larger'
            ELSE 'total_smaller' END AS status
FROM s FULL JOIN t ON s.app_id = t.app_id"""

# The report from stored counts and stored totals.
STAGED_REPORT = _report_with_totals(_STAGED_COUNTS, _CONSISTENT_TOTALS)

# Stored counts full outer stored totals, long.
STAGED_LONG = _long_with_totals(_STAGED_COUNTS, _CONSISTENT_TOTALS)

# Log totals: lines with at least one token, per token 0.
LOG_TOTALS = APP_TOTALS

# Stored counts full outer log totals, long.
LOG_COUNTS_LONG = _long_with_totals(_CONSISTENT_COUNTS, LOG_TOTALS)

# The report from stored counts and log totals.
LOG_AND_COUNTS_REPORT = _report_with_totals(_CONSISTENT_COUNTS, LOG_TOTALS)

# Log clicks and stored counts as (app_id, payload).
LOG_AND_COUNTS_UNION = f"""
SELECT tokens[1] AS app_id, '1' AS payload FROM ({_tokenized('click_log')}) WHERE len(tokens) >= 1
UNION ALL
SELECT f[1] AS app_id, f[2] || chr(9) || f[3] AS payload FROM {_COUNT_FIELDS} WHERE len(f) >= 3"""

# All-digit payloads of the union summed per app.
DIGIT_PAYLOAD_SUMS = f"""
SELECT app_id, SUM(CASE WHEN regexp_full_match(payload, '[0-9]*') THEN coalesce(TRY_CAST(payload AS DOUBLE), 0.0)
                        ELSE 0.0 END) AS total
FROM ({LOG_AND_COUNTS_UNION}) GROUP BY 1"""

# Totals of the good lines (at least 4 tokens) per app.
_GOOD_LINE_TOTALS = f"""
SELECT tokens[1] AS app_id, COUNT(*) AS total FROM ({_tokenized('click_log')}) WHERE len(tokens) >= 4 GROUP BY 1"""

# Stored counts plus the log's counts.
MERGED_COUNTS = f"""
WITH s AS ({_CONSISTENT_COUNTS}), b AS ({DEVICE_MODEL_COUNTS})
SELECT coalesce(s.app_id, b.app_id) AS app_id, coalesce(s.attr, b.attr) AS attr,
       CAST(coalesce(s.clicks, 0) + coalesce(b.clicks, 0) AS BIGINT) AS clicks
FROM s FULL JOIN b ON s.app_id = b.app_id AND s.attr = b.attr"""

# Stored totals plus the log's good lines per app.
MERGED_TOTALS = f"""
WITH s AS ({_CONSISTENT_TOTALS}), b AS ({_GOOD_LINE_TOTALS})
SELECT coalesce(s.app_id, b.app_id) AS app_id, CAST(coalesce(s.total, 0) + coalesce(b.total, 0) AS BIGINT) AS total
FROM s FULL JOIN b ON s.app_id = b.app_id"""

# The report from merged counts and merged totals.
INCREMENTAL_REPORT = _report_with_totals(MERGED_COUNTS, MERGED_TOTALS)

# Three most clicked device models per app.
TOP_MODELS = f"""
SELECT app_id, CAST(rank AS INTEGER) AS rank, attr, clicks, share FROM (
  SELECT *, row_number() OVER (PARTITION BY app_id ORDER BY clicks DESC, attr ASC) AS rank
  FROM ({DEVICE_MODEL_SHARES})) WHERE rank <= 3"""

# Per app, each device's share.
DEVICE_SHARES = f"""
WITH c AS ({_log_counts(0, 1)}), t AS (SELECT app_id, CAST(SUM(clicks) AS BIGINT) AS total FROM c GROUP BY 1)
SELECT app_id, attr AS device_id, clicks, total, CAST(clicks AS DOUBLE) / total AS share FROM c JOIN t USING (app_id)"""

# Share tables of positions 1 to 6.
MULTI_POSITION_SHARES = f"""
WITH tk AS ({_tokenized('click_log')}),
c AS (SELECT CAST(i AS INTEGER) AS attr_index, tokens[1] AS app_id, tokens[i + 1] AS attr, COUNT(*) AS clicks
      FROM tk, range(1, 7) r(i) WHERE len(tokens) > i GROUP BY 1, 2, 3),
t AS (SELECT attr_index, app_id, CAST(SUM(clicks) AS BIGINT) AS total FROM c GROUP BY 1, 2)
SELECT attr_index, app_id, attr, clicks, total, CAST(clicks AS DOUBLE) / total AS share FROM c JOIN t USING (attr_index, app_id)"""

# Exact distinct devices and clicks per app.
DISTINCT_DEVICES = f"""
SELECT tokens[1] AS app_id, COUNT(DISTINCT tokens[2]) AS devices, COUNT(*) AS clicks
FROM ({_tokenized('click_log')}) WHERE len(tokens) >= 2 GROUP BY 1"""

# App totals with their position in byte order of the app id.
SORTED_TOTALS = f"""
SELECT app_id, total, row_number() OVER (ORDER BY app_id) AS pos FROM ({APP_TOTALS})"""

# Typed rows of the well-formed narrow log lines.
NARROW_TYPED = f"""
SELECT tokens[1] AS app_id, tokens[2] AS device_id, tokens[3] AS region_code, tokens[4] AS device_model,
       tokens[5] AS os_version, CAST(tokens[6] AS INTEGER) AS flag_a, CAST(tokens[7] AS INTEGER) AS flag_b
FROM ({_tokenized('click_log')})
WHERE len(tokens) = 7 AND regexp_full_match(tokens[6], '[0-9]+') AND TRY_CAST(tokens[6] AS INTEGER) IS NOT NULL
  AND regexp_full_match(tokens[7], '[0-9]+') AND TRY_CAST(tokens[7] AS INTEGER) IS NOT NULL"""

# Per app (token 1), device-model (token 11) shares of the wide log.
WIDE_MODEL_REPORT = _report(_log_counts(1, 11, "wide_log"))

_WIDE_DATE = "TRY_STRPTIME(tokens[45], '%Y%m%d')"

# Per log date and app, OS-name shares of the wide log.
WIDE_DAILY_OS_SHARES = f"""
WITH g AS (SELECT CAST({_WIDE_DATE} AS DATE) AS log_date, tokens[2] AS app_id, tokens[14] AS attr
           FROM ({_tokenized('wide_log')})
           WHERE len(tokens) >= 45 AND regexp_full_match(tokens[45], '[0-9]{{8}}') AND {_WIDE_DATE} IS NOT NULL),
c AS (SELECT log_date, app_id, attr, COUNT(*) AS clicks FROM g GROUP BY 1, 2, 3),
t AS (SELECT log_date, app_id, CAST(SUM(clicks) AS BIGINT) AS total FROM c GROUP BY 1, 2)
SELECT log_date, app_id, attr, clicks, total, CAST(clicks AS DOUBLE) / total AS share FROM c JOIN t USING (log_date, app_id)"""

_WIDE_EVENT = "TRY_STRPTIME(tokens[1], '%Y%m%d%H%M%S')"

# Per log date, late lines and the earliest event time.
WIDE_LATE_LINES = f"""
WITH g AS (SELECT CAST({_WIDE_DATE} AS DATE) AS log_date, CAST({_WIDE_EVENT} AS TIMESTAMP) AS event_time
           FROM ({_tokenized('wide_log')})
           WHERE len(tokens) >= 45 AND regexp_full_match(tokens[45], '[0-9]{{8}}') AND {_WIDE_DATE} IS NOT NULL
             AND regexp_full_match(tokens[1], '[0-9]{{14}}') AND {_WIDE_EVENT} IS NOT NULL)
SELECT log_date, COUNT(*) AS lines, COUNT(*) FILTER (WHERE event_time < CAST(log_date AS TIMESTAMP)) AS late_lines,
       MIN(event_time) AS earliest_event
FROM g GROUP BY 1"""

# Lines per token count of the wide log.
WIDE_TOKEN_PROFILE = f"""
WITH n AS (SELECT CAST(len(tokens) AS INTEGER) AS n_tokens, COUNT(*) AS lines FROM ({_tokenized('wide_log')}) GROUP BY 1)
SELECT n_tokens, lines, CAST(lines AS DOUBLE) / SUM(lines) OVER () AS share, n_tokens = 45 AS conforming FROM n"""

# First delivery of each click id (the smallest row among ties, NULL first).
FIRST_DELIVERIES = """
SELECT click_id, click_ts, received_ts, app_id, device_id, region_code, device_model, os_version, flag_a, flag_b, ext
FROM (SELECT *, row_number() OVER (PARTITION BY click_id ORDER BY received_ts NULLS FIRST, click_ts NULLS FIRST,
        app_id NULLS FIRST, device_id NULLS FIRST, region_code NULLS FIRST, device_model NULLS FIRST,
        os_version NULLS FIRST, flag_a NULLS FIRST, flag_b NULLS FIRST, ext NULLS FIRST) AS rn FROM app_clicks)
WHERE rn = 1"""

_TABLE_MODEL_COUNTS = """
SELECT app_id, device_model AS attr, COUNT(*) AS clicks FROM {src}
WHERE app_id IS NOT NULL AND device_model IS NOT NULL GROUP BY 1, 2"""

# Device-model report over every row of the click table.
TABLE_MODEL_REPORT = _report(_TABLE_MODEL_COUNTS.format(src="app_clicks"))

# Device-model report over first deliveries.
FIRST_DELIVERY_MODEL_REPORT = _report(_TABLE_MODEL_COUNTS.format(src=f"({FIRST_DELIVERIES})"))

# Clicks per app and event hour over first deliveries.
HOURLY_CLICKS = f"""
SELECT app_id, date_trunc('hour', click_ts) AS hour, COUNT(*) AS clicks
FROM ({FIRST_DELIVERIES}) WHERE app_id IS NOT NULL GROUP BY 1, 2"""

# Per day, event-type shares.
DAILY_EVENT_TYPE_SHARES = """
WITH c AS (SELECT CAST(ts AS DATE) AS day, event_type, COUNT(*) AS events FROM events
           WHERE ts IS NOT NULL AND event_type IS NOT NULL GROUP BY 1, 2),
t AS (SELECT day, CAST(SUM(events) AS BIGINT) AS total FROM c GROUP BY 1)
SELECT day, event_type, events, total, CAST(events AS DOUBLE) / total AS share FROM c JOIN t USING (day)"""

# Per source, language shares of documents.
SOURCE_LANGUAGE_SHARES = """
WITH c AS (SELECT source, lang, COUNT(*) AS docs FROM documents WHERE source IS NOT NULL AND lang IS NOT NULL GROUP BY 1, 2),
t AS (SELECT source, CAST(SUM(docs) AS BIGINT) AS total FROM c GROUP BY 1)
SELECT source, lang, docs, total, CAST(docs AS DOUBLE) / total AS share FROM c JOIN t USING (source)"""

# Per return flag, part shares of line items.
FLAG_PART_SHARES = """
WITH c AS (SELECT l_returnflag, l_partkey, COUNT(*) AS lines FROM lineitem
           WHERE l_returnflag IS NOT NULL AND l_partkey IS NOT NULL GROUP BY 1, 2),
t AS (SELECT l_returnflag, CAST(SUM(lines) AS BIGINT) AS total FROM c GROUP BY 1)
SELECT l_returnflag, l_partkey, lines, total, CAST(lines AS DOUBLE) / total AS share FROM c JOIN t USING (l_returnflag)"""

# Per customer, order-priority report.
CUSTOMER_PRIORITY_REPORT = _report("""
SELECT CAST(o_custkey AS VARCHAR) AS app_id, o_orderpriority AS attr, COUNT(*) AS clicks FROM orders
WHERE o_custkey IS NOT NULL AND o_orderpriority IS NOT NULL GROUP BY 1, 2""")

# Per conversation, role shares of turns.
CONVERSATION_ROLE_SHARES = """
WITH c AS (SELECT conv_id, role, COUNT(*) AS turns FROM conversations WHERE role IS NOT NULL GROUP BY 1, 2),
t AS (SELECT conv_id, CAST(SUM(turns) AS BIGINT) AS total FROM c GROUP BY 1)
SELECT conv_id, role, turns, total, CAST(turns AS DOUBLE) / total AS share FROM c JOIN t USING (conv_id)"""

# Running events per user and type.
EVENT_TYPE_COUNTS = """
SELECT user_id, event_type, COUNT(*) AS events FROM events
WHERE user_id IS NOT NULL AND event_type IS NOT NULL GROUP BY 1, 2"""

# The direct report as JSON lines only.
DEVICE_MODEL_REPORT_LINES = f"SELECT json FROM ({DEVICE_MODEL_REPORT})"

# The wide report as JSON lines only.
WIDE_MODEL_REPORT_LINES = f"SELECT json FROM ({WIDE_MODEL_REPORT})"

# Each app's device-model shares as a map of share texts.
DEVICE_MODEL_SHARE_MAP = f"""
SELECT app_id, map_from_entries(list(struct_pack(k := attr, v := share_text) ORDER BY attr)) AS shares
FROM ({DEVICE_MODEL_SHARE_TEXT}) GROUP BY 1"""

# One JSON document of region-code shares per app.
REGION_REPORT = _report(_log_counts(0, 2))

_WIDE_RECEIVE = "TRY_STRPTIME(tokens[20], '%Y%m%d%H%M%S')"

# Typed rows of the well-formed wide log lines.
WIDE_TYPED = f"""
SELECT CAST({_WIDE_EVENT} AS TIMESTAMP) AS event_time, tokens[2] AS app_id, tokens[8] AS device_id,
       tokens[12] AS device_model, tokens[14] AS os_name, CAST({_WIDE_RECEIVE} AS TIMESTAMP) AS receive_time,
       tokens[36] AS os_version, CAST(tokens[39] AS DOUBLE) AS bid_price, CAST({_WIDE_DATE} AS DATE) AS log_date
FROM ({_tokenized('wide_log')})
WHERE len(tokens) = 45
  AND regexp_full_match(tokens[1], '[0-9]{{14}}') AND {_WIDE_EVENT} IS NOT NULL
  AND regexp_full_match(tokens[20], '[0-9]{{14}}') AND {_WIDE_RECEIVE} IS NOT NULL
  AND regexp_full_match(tokens[45], '[0-9]{{8}}') AND {_WIDE_DATE} IS NOT NULL
  AND regexp_full_match(tokens[39], '-?[0-9]+([.][0-9]+)?')"""
