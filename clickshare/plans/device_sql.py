"""DuckDB SQL that states what the queries of :mod:`clickshare.plans.device_queries` return, used to test them."""

from __future__ import annotations

from clickshare.plans.reference_sql import DEVICE_MODEL_SHARES, FIRST_DELIVERIES, _log_counts, _report, _tokenized

_TIME = "TRY_STRPTIME({0}, '%Y%m%d%H%M%S')"
_IS_TIME = "(regexp_full_match({0}, '[0-9]{{14}}') AND " + _TIME + " IS NOT NULL)"
_FIELDS = "SELECT value, string_split(value, chr(9)) AS f FROM wide_log"

INSTALL_ATTRIBUTION = rf"""
WITH good AS (SELECT value, tokens, string_split(value, chr(9)) AS f FROM ({_tokenized('wide_log')})
              WHERE len(tokens) >= 12 AND tokens[7] IN ('1', '2') AND {_IS_TIME.format('tokens[1]')}),
one AS (SELECT min(value) AS value FROM good
        GROUP BY CASE WHEN regexp_full_match(f[19], '[0-9a-f]{{16}}') AND regexp_full_match(f[20], '[0-9]{{14}}')
                      THEN f[19] ELSE 'line ' || value END),
event AS (SELECT DISTINCT value, tokens[1] AS moment, tokens[2] AS app_id, tokens[5] AS campaign, tokens[7] AS kind, tokens[8] AS device
          FROM good JOIN one USING (value)),
credited AS (SELECT i.app_id, c.campaign FROM event i JOIN event c USING (app_id, device)
             WHERE i.kind = '2' AND c.kind = '1' AND c.moment <= i.moment
             QUALIFY row_number() OVER (PARTITION BY i.value ORDER BY c.moment DESC, c.value DESC) = 1),
clicks AS (SELECT app_id, campaign, count(*) AS clicks FROM event WHERE kind = '1' GROUP BY ALL),
installs AS (SELECT app_id, campaign, count(*) AS installs FROM credited GROUP BY ALL)
SELECT app_id, campaign, clicks, coalesce(installs, 0) AS installs, coalesce(installs, 0) / clicks AS install_rate
FROM clicks LEFT JOIN installs USING (app_id, campaign)"""

AUDIENCE_OVERLAP = f"""
WITH m AS (SELECT DISTINCT tokens[1] AS app, tokens[2] AS device FROM ({_tokenized('click_log')})
           WHERE tokens[1] <> '' AND tokens[2] <> ''),
size AS (SELECT app, count(*) AS n FROM m GROUP BY app),
pair AS (SELECT a.app, b.app AS other, count(*) AS shared FROM m a JOIN m b USING (device) WHERE a.app <> b.app GROUP BY ALL),
measured AS (SELECT pair.app, other, shared, shared / (s.n + o.n - shared) AS similarity
             FROM pair JOIN size s ON s.app = pair.app JOIN size o ON o.app = other)
SELECT app AS app_id, CAST(row_number() OVER (PARTITION BY app ORDER BY similarity DESC, other) AS INTEGER) AS rank,
       other AS other_app, shared, similarity
FROM measured QUALIFY rank <= 10"""

DAILY_STORE = f"""
WITH good AS (SELECT TRY_STRPTIME(tokens[-1], '%Y%m%d')::DATE AS day, tokens[2] AS app_id, tokens[12] AS attr
              FROM ({_tokenized('wide_log')})
              WHERE len(tokens) >= 12 AND regexp_full_match(tokens[-1], '[0-9]{{8}}') AND TRY_STRPTIME(tokens[-1], '%Y%m%d') IS NOT NULL)
SELECT app_id, attr, count(*) AS clicks, CAST(sum(count(*)) OVER (PARTITION BY app_id) AS BIGINT) AS total,
       count(*) / sum(count(*)) OVER (PARTITION BY app_id) AS share, count(DISTINCT day) AS batches, max(day) AS last_batch
FROM good GROUP BY app_id, attr"""

LATE_CLICK_SHARES = f"""
WITH counted AS (SELECT click_ts::DATE AS day, app_id, device_model, count(*) AS clicks,
                        count(*) FILTER (received_ts::DATE > click_ts::DATE) AS late
                 FROM ({FIRST_DELIVERIES}) WHERE app_id IS NOT NULL AND device_model IS NOT NULL GROUP BY ALL)
SELECT day, app_id, device_model, clicks, late AS late_clicks,
       (clicks - late) / nullif(sum(clicks - late) OVER (PARTITION BY day, app_id), 0) AS first_share,
       clicks / sum(clicks) OVER (PARTITION BY day, app_id) AS final_share
FROM counted"""

STRICT_REPORTS = " UNION ALL ".join(f"""
SELECT {index} AS attr_index, app_id, json FROM ({_report(_log_counts(1, index, 'wide_log'))})
WHERE (SELECT min(len(tokens)) FROM ({_tokenized('wide_log')})) > {index}""" for index in (11, 35))

INSTALL_CLICKS = f"""
WITH event AS (SELECT f[7] AS kind, f[2] AS app_id, f[8] AS device_id, f[19] AS id, f[5] AS campaign,
                      {_TIME.format('f[1]')}::TIMESTAMP AS moment, {_TIME.format('f[20]')}::TIMESTAMP AS received FROM ({_FIELDS})
               WHERE f[7] IN ('1', '2') AND f[8] <> '' AND {_IS_TIME.format('f[1]')} AND {_IS_TIME.format('f[20]')}),
good AS (SELECT * FROM event WHERE moment <= received AND moment >= received - INTERVAL 72 HOURS)
SELECT DISTINCT app_id, device_id, i.id AS install_id, i.moment AS install_time, c.id AS click_id, c.moment AS click_time, c.campaign
FROM good i JOIN good c USING (app_id, device_id)
WHERE i.kind = '2' AND c.kind = '1' AND c.moment <= i.moment AND c.moment >= i.moment - INTERVAL 7 DAYS"""

DEVICE_SESSIONS = f"""
WITH event AS (SELECT DISTINCT value, f[8] AS device_id, f[2] AS app_id, {_TIME.format('f[1]')}::TIMESTAMP AS moment
               FROM ({_FIELDS}) WHERE f[8] <> '' AND {_IS_TIME.format('f[1]')}),
begun AS (SELECT *, coalesce(moment > lag(moment) OVER w + INTERVAL 30 MINUTES, true) AS first FROM event WINDOW w AS (PARTITION BY device_id ORDER BY moment)),
numbered AS (SELECT *, sum(first::INT) OVER (PARTITION BY device_id ORDER BY moment) AS number FROM begun)
SELECT device_id, min(moment) AS session_start, max(moment) AS session_end, count(*) AS events, count(DISTINCT app_id) AS apps
FROM numbered GROUP BY device_id, number"""

EXACT_REACH = """
WITH seen AS (SELECT DISTINCT app_id, lower(device_id) AS device, received_ts::DATE AS day FROM app_clicks
              WHERE app_id IS NOT NULL AND device_id IS NOT NULL)
SELECT d.app_id, d.day, count(DISTINCT s.device) FILTER (s.day = d.day) AS devices_1d, count(DISTINCT s.device) AS devices_7d
FROM (SELECT DISTINCT app_id, day FROM seen) d JOIN seen s ON s.app_id = d.app_id AND s.day BETWEEN d.day - 6 AND d.day
GROUP BY d.app_id, d.day"""

PLACE_SHARES = f"""
WITH click AS (SELECT f[2] AS app, f[22] AS place, f[23] AS town FROM ({_FIELDS}) WHERE len(f) = 43),
apps AS (SELECT app AS app_id, place, town FROM click UNION ALL SELECT NULL, place, town FROM click),
levels AS (SELECT app_id, 'city' AS level, place AS province, town AS city FROM apps
           UNION ALL SELECT app_id, 'province', place, NULL FROM apps UNION ALL SELECT app_id, 'total', NULL, NULL FROM apps)
SELECT app_id, level, province, city, count(*) AS clicks, count(*) / sum(count(*)) OVER (PARTITION BY app_id, level) AS share
FROM levels GROUP BY app_id, level, province, city"""

MODEL_LIFT = f"""
WITH s AS (SELECT app_id, attr, clicks, share, sum(clicks) OVER (PARTITION BY attr) / sum(clicks) OVER () AS overall_share
           FROM ({DEVICE_MODEL_SHARES}))
SELECT *, share / overall_share AS lift FROM s"""
