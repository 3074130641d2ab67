"""Reference SQL for the named jobs, in DuckDB's dialect.

Each constant states, over views named after the input tables, what one job
returns, written independently of the Spark operators (brute force where
that is clearer, such as snapshotting every repository at every run time).
The tests run them in DuckDB and compare with the Spark results.
"""

from __future__ import annotations


def _enc(col: str) -> str:
    return (f"CASE WHEN {col} IS NULL THEN '~' "
            f"ELSE CAST(length(CAST({col} AS VARCHAR)) AS VARCHAR) || ':' || CAST({col} AS VARCHAR) END")


def fingerprint_sql(prefix: str = "") -> str:
    """MD5 of the length-prefixed stars, description, language and topic."""
    parts = ", ".join(_enc(f"{prefix}{c}") for c in ("stars", "description", "language", "topic"))
    return f"md5(concat_ws('|', {parts}))"


FP = fingerprint_sql()

_SAME_AS_PREVIOUS = ("stars IS NOT DISTINCT FROM p_stars AND description IS NOT DISTINCT FROM "
                     "p_description AND language IS NOT DISTINCT FROM p_language AND "
                     "topic IS NOT DISTINCT FROM p_topic")

_LAGS = ("lag(stars) OVER w AS p_stars, lag(description) OVER w AS p_description, "
         "lag(language) OVER w AS p_language, lag(topic) OVER w AS p_topic, "
         "row_number() OVER w AS rn")


def _flags(src: str) -> str:
    def any_of(words, col="txt"):
        return " OR ".join(f"contains({col}, '{w}')" for w in words)

    def flag(cond, name):
        return f"CAST(CASE WHEN {cond} THEN 1 ELSE 0 END AS INTEGER) AS {name}"

    pipeline = any_of(["pipeline", "etl", "elt", "ingestion", "data engineer", "orchestration",
                       "data stack", "data quality", "warehousing", "analytics database",
                       "workflow engine", "business intelligence", "compare tables"])
    return f"""
SELECT *,
  {flag(any_of(['dbt']), 'has_dbt')},
  {flag(f"{pipeline} OR coalesce(contains(lower(name), 'data-engineering'), false)", 'has_pipeline')},
  {flag(any_of(['airflow', 'prefect', 'dag']), 'has_orchestration')},
  {flag("coalesce(language = 'SQL', false) OR " + any_of(['spark', 'bigquery', 'warehouse']), 'has_sql')},
  {flag(any_of(['llm', 'gpt', 'transformer']), 'has_llm')},
  {flag(any_of(['langchain', 'llama', 'huggingface', 'autogpt', 'ollama', 'webui', 'agent', 'claude', 'codex']), 'has_ai_frameworks')},
  {flag(any_of(['embedding', 'vector', 'rag']), 'has_embeddings')},
  {flag(any_of(['machine learning', 'deep learning', 'neural', 'tensorflow', 'pytorch', 'scikit', 'automl', 'mlops', 'ai-driven', 'scrape', 'jupyterlab']), 'has_ml_framework')}
FROM (SELECT *, lower(coalesce(name, '') || ' ' || coalesce(description, '')) AS txt FROM {src})
"""


def _scored(src: str) -> str:
    return f"""
SELECT *, CAST(3*has_dbt + 2*has_pipeline + 2*has_orchestration + has_sql AS INTEGER) AS de_score,
  CAST(3*has_llm + 2*has_ai_frameworks + 2*has_embeddings + 2*has_ml_framework AS INTEGER) AS ai_score
FROM ({_flags(src)})
"""


def _labelled(src: str) -> str:
    return f"""
SELECT *, CASE WHEN ai_score > de_score AND ai_score >= 1 THEN 'AI'
  WHEN de_score > ai_score AND de_score >= 2 THEN 'DE'
  WHEN de_score = ai_score AND de_score >= 2 THEN 'DE' ELSE 'OTHER' END AS topic_reclassified
FROM ({_scored(src)})
"""


EXTRACTED_FEATURES_SQL = f"""
SELECT repo_id, name, description, language, topic, has_dbt, has_pipeline, has_orchestration,
  has_sql, has_llm, has_ai_frameworks, has_embeddings, has_ml_framework
FROM ({_flags('staging_cleaned')})
"""

REPO_SCORES_SQL = f"SELECT repo_id, name, de_score, ai_score FROM ({_scored('staging_cleaned')})"

REPO_LABELS_SQL = (f"SELECT repo_id, name, de_score, ai_score, topic_reclassified "
                   f"FROM ({_labelled('staging_cleaned')})")

CURRENT_REPO_LABELS_SQL = f"""
SELECT repo_id, start_date, name, de_score, ai_score, topic_reclassified
FROM ({_labelled('(SELECT DISTINCT * FROM repo_history WHERE is_current)')})
"""

LABEL_AGREEMENT_SQL = f"""
SELECT topic, topic_reclassified, CAST(count(*) AS BIGINT) AS repos,
  count(*) / (SELECT count(*) FROM staging_cleaned)::DOUBLE AS share
FROM ({_labelled('staging_cleaned')}) GROUP BY topic, topic_reclassified
"""

DEDUPED_HITS_SQL = """
SELECT repo_id, loaded_at, query_id, name, description, language, stars, topic, landed_at
FROM (SELECT *, row_number() OVER (PARTITION BY repo_id, loaded_at ORDER BY query_id) AS rn
      FROM search_hits) WHERE rn = 1
"""

HIT_FINGERPRINTS_SQL = f"SELECT repo_id, loaded_at, {FP} AS fingerprint FROM ({DEDUPED_HITS_SQL})"

LATEST_STAGING_SQL = f"""
SELECT repo_id, name, description, language, stars, topic, {FP} AS fingerprint, loaded_at
FROM ({DEDUPED_HITS_SQL}) WHERE loaded_at = (SELECT max(loaded_at) FROM search_hits)
"""

RUN_CHANGE_COUNTS_SQL = f"""
WITH l AS (SELECT *, {_LAGS} FROM ({DEDUPED_HITS_SQL})
           WINDOW w AS (PARTITION BY repo_id ORDER BY loaded_at))
SELECT loaded_at,
  CAST(count(*) FILTER (WHERE rn = 1) AS BIGINT) AS new_repos,
  CAST(count(*) FILTER (WHERE rn > 1 AND NOT ({_SAME_AS_PREVIOUS})) AS BIGINT) AS changed_repos,
  CAST(count(*) FILTER (WHERE rn > 1 AND ({_SAME_AS_PREVIOUS})) AS BIGINT) AS unchanged_repos
FROM l GROUP BY loaded_at
"""

LATE_RUNS_SQL = """
WITH m AS (
  SELECT h.loaded_at, h.landed_at,
    EXISTS (SELECT 1 FROM search_hits o WHERE o.loaded_at > h.loaded_at
            AND o.landed_at < h.landed_at) AS late
  FROM search_hits h)
SELECT loaded_at, CAST(count(*) FILTER (WHERE late) AS BIGINT) AS late_rows,
  CAST(count(*) AS BIGINT) AS all_rows, min(landed_at) FILTER (WHERE late) AS first_late
FROM m GROUP BY loaded_at HAVING count(*) FILTER (WHERE late) > 0
"""

QUERY_YIELD_SQL = """
WITH a AS (SELECT query_id, loaded_at, count(*) AS hit_rows, count(DISTINCT repo_id) AS repos
           FROM search_hits GROUP BY query_id, loaded_at),
     w AS (SELECT min(query_id) AS query_id, loaded_at FROM search_hits GROUP BY repo_id, loaded_at),
     b AS (SELECT query_id, loaded_at, count(*) AS wins FROM w GROUP BY query_id, loaded_at)
SELECT a.query_id, a.loaded_at, q.query_text, CAST(a.hit_rows AS BIGINT) AS hit_rows,
  CAST(a.repos AS BIGINT) AS repos, CAST(coalesce(b.wins, 0) AS BIGINT) AS wins
FROM a LEFT JOIN b USING (query_id, loaded_at) LEFT JOIN search_queries q USING (query_id)
"""

CURRENT_REPOS_SQL = """
SELECT repo_id, name, description, language, stars, topic, fingerprint, start_date AS loaded_at
FROM repo_history WHERE is_current
"""

STATE_AS_OF_SQL = """
SELECT repo_id, name, description, language, stars, topic, start_date FROM repo_history
WHERE start_date <= TIMESTAMP '2024-02-15 00:00:00'
  AND (end_date IS NULL OR TIMESTAMP '2024-02-15 00:00:00' < end_date)
"""

HISTORY_ISSUES_SQL = """
WITH d AS (SELECT DISTINCT * FROM repo_history),
dn AS (SELECT *, row_number() OVER () AS rid FROM d
       WHERE end_date IS NULL OR end_date > start_date),
issues AS (
  SELECT repo_id, 'repeated_row' AS issue FROM (
    SELECT repo_id, count(*) AS n FROM repo_history
    GROUP BY repo_id, name, description, language, stars, topic, fingerprint, start_date,
             end_date, is_current) WHERE n > 1
  UNION ALL
  SELECT repo_id, 'several_current' FROM d WHERE is_current GROUP BY repo_id HAVING count(*) > 1
  UNION ALL
  SELECT repo_id, 'flag_mismatch' FROM repo_history WHERE is_current <> (end_date IS NULL)
  UNION ALL
  SELECT repo_id, 'bad_interval' FROM repo_history WHERE end_date <= start_date
  UNION ALL
  SELECT a.repo_id, 'overlap' FROM dn a JOIN dn b ON a.repo_id = b.repo_id AND a.rid < b.rid
  WHERE a.start_date < coalesce(b.end_date, TIMESTAMP '9999-12-31')
    AND b.start_date < coalesce(a.end_date, TIMESTAMP '9999-12-31'))
SELECT DISTINCT repo_id, issue FROM issues
"""

IMPORTED_HISTORY_SQL = f"""
SELECT DISTINCT repo_id, name, description, language, stars, topic, {FP} AS fingerprint,
  start_date, end_date, is_current FROM repo_history
"""

STAGING_CHANGES_SQL = f"""
WITH s AS (SELECT repo_id, {FP} AS fp FROM staging_cleaned),
c AS (SELECT repo_id, {FP} AS hfp FROM repo_history WHERE is_current)
SELECT repo_id,
  CASE WHEN NOT EXISTS (SELECT 1 FROM c WHERE c.repo_id = s.repo_id) THEN 'new'
       WHEN EXISTS (SELECT 1 FROM c WHERE c.repo_id = s.repo_id AND c.hfp = s.fp) THEN 'unchanged'
       ELSE 'changed' END AS change
FROM s
"""

def _merged(staged: str, run_time: str) -> str:
    """``repo_history`` (fingerprints recomputed) after merging ``staged`` at ``run_time``."""
    return f"""
WITH h AS (SELECT repo_id, name, description, language, stars, topic, {FP} AS fingerprint,
                  start_date, end_date, is_current FROM repo_history),
s AS (SELECT repo_id, name, description, language, stars, topic, {FP} AS fingerprint
      FROM {staged}),
t AS (SELECT {run_time} AS t)
SELECT h.repo_id, h.name, h.description, h.language, h.stars, h.topic, h.fingerprint, h.start_date,
  CASE WHEN h.is_current AND s.fingerprint IS NOT NULL AND s.fingerprint <> h.fingerprint
       THEN (SELECT t FROM t) ELSE h.end_date END AS end_date,
  CASE WHEN h.is_current AND s.fingerprint IS NOT NULL AND s.fingerprint <> h.fingerprint
       THEN false ELSE h.is_current END AS is_current
FROM h LEFT JOIN s ON h.repo_id = s.repo_id
UNION ALL
SELECT s.repo_id, s.name, s.description, s.language, s.stars, s.topic, s.fingerprint,
  (SELECT t FROM t), CAST(NULL AS TIMESTAMP), true
FROM s WHERE NOT EXISTS (SELECT 1 FROM h WHERE h.repo_id = s.repo_id AND h.is_current
                         AND h.fingerprint = s.fingerprint)
"""


MERGED_HISTORY_SQL = _merged("staging_cleaned", "(SELECT max(loaded_at) FROM staging_cleaned)")


def _rebuilt(observations: str) -> str:
    return f"""
WITH l AS (SELECT *, {_LAGS} FROM ({observations})
           WINDOW w AS (PARTITION BY repo_id ORDER BY loaded_at)),
cp AS (SELECT * FROM l WHERE rn = 1 OR NOT ({_SAME_AS_PREVIOUS}))
SELECT repo_id, name, description, language, stars, topic, {FP} AS fingerprint,
  loaded_at AS start_date, lead(loaded_at) OVER v AS end_date,
  lead(loaded_at) OVER v IS NULL AS is_current,
  lag(stars) OVER v AS prev_version_stars
FROM cp WINDOW v AS (PARTITION BY repo_id ORDER BY loaded_at)
"""


_HISTORY_COLS = ("repo_id, name, description, language, stars, topic, fingerprint, start_date, "
                 "end_date, is_current")

REBUILT_HISTORY_SQL = f"SELECT {_HISTORY_COLS} FROM ({_rebuilt(DEDUPED_HITS_SQL)})"


def _growth_pct(cur: str, prev: str) -> str:
    d = f"({cur} - {prev})"
    return (f"CASE WHEN {prev} IS NULL OR {prev} = 0 OR {cur} IS NULL THEN NULL ELSE "
            f"CAST(sign({d}) * ((abs({d}) * 20000 + {prev}) // (2 * {prev})) / 100.0 "
            f"AS DECIMAL(27,2)) END")


LATEST_GROWTH_FROM_HITS_SQL = f"""
SELECT repo_id, name, topic, stars AS current_stars, prev_version_stars AS prev_stars,
  stars - prev_version_stars AS star_growth,
  {_growth_pct('stars', 'prev_version_stars')} AS growth_pct, start_date AS last_updated
FROM ({_rebuilt(DEDUPED_HITS_SQL)}) WHERE is_current
"""

SNAPSHOT_LAYER_SQL = f"""
WITH ts AS (SELECT DISTINCT start_date AS t FROM repo_history),
h AS (SELECT DISTINCT * FROM repo_history),
pairs AS (SELECT h.*, ts.t FROM h JOIN ts ON h.start_date <= ts.t
          AND (h.end_date IS NULL OR ts.t < h.end_date)),
src AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY repo_id, t ORDER BY
          start_date DESC, stars DESC NULLS LAST, description DESC NULLS LAST,
          language DESC NULLS LAST, topic DESC NULLS LAST, name DESC NULLS LAST,
          fingerprint DESC NULLS LAST) AS pick FROM pairs) WHERE pick = 1),
l AS (SELECT *, {_LAGS} FROM src WINDOW w AS (PARTITION BY repo_id ORDER BY t)),
o AS (SELECT * FROM l WHERE rn = 1 OR NOT ({_SAME_AS_PREVIOUS}))
SELECT repo_id, name, description, language, stars, topic, fingerprint, start_date AS loaded_at,
  t AS dbt_valid_from, lead(t) OVER (PARTITION BY repo_id ORDER BY t) AS dbt_valid_to
FROM o
"""

STALE_CURRENT_SQL = """
SELECT repo_id, max(start_date) AS last_start, CAST(count(*) AS BIGINT) AS current_rows
FROM repo_history WHERE is_current AND repo_id NOT IN (SELECT repo_id FROM staging_cleaned)
GROUP BY repo_id
"""

STALE_NAMES_SQL = """
SELECT DISTINCT h.repo_id, h.name AS history_name, s.name AS staging_name
FROM repo_history h JOIN staging_cleaned s ON h.repo_id = s.repo_id
WHERE h.is_current AND h.name IS DISTINCT FROM s.name
"""

PREVIOUS_STARS_SQL = """
SELECT repo_id, stars AS prev_stars FROM (
  SELECT repo_id, stars, row_number() OVER (PARTITION BY repo_id
    ORDER BY start_date DESC, stars DESC NULLS LAST) AS rn
  FROM repo_history WHERE end_date IS NOT NULL) WHERE rn = 1
"""


def _trends(history: str) -> str:
    prev = f"""
SELECT repo_id, stars AS prev_stars FROM (
  SELECT repo_id, stars, row_number() OVER (PARTITION BY repo_id
    ORDER BY start_date DESC, stars DESC NULLS LAST) AS rn
  FROM {history} WHERE end_date IS NOT NULL) WHERE rn = 1"""
    return f"""
SELECT o.repo_id, o.name, o.topic, o.stars AS current_stars, p.prev_stars,
  o.stars - p.prev_stars AS star_growth, {_growth_pct('o.stars', 'p.prev_stars')} AS growth_pct,
  o.start_date AS last_updated
FROM (SELECT * FROM {history} WHERE end_date IS NULL) o LEFT JOIN ({prev}) p USING (repo_id)
"""


REPO_TRENDS_SQL = _trends("repo_history")

TRENDS_AS_OF_SQL = _trends("""(SELECT * REPLACE (CASE WHEN end_date <= TIMESTAMP '2024-03-01 00:00:00'
  THEN end_date END AS end_date) FROM repo_history
  WHERE start_date <= TIMESTAMP '2024-03-01 00:00:00')""")

GROWTH_RANKING_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY star_growth DESC NULLS LAST, repo_id,
  last_updated DESC) AS INTEGER) AS growth_rank, repo_id, name, current_stars, prev_stars,
  star_growth, growth_pct, last_updated FROM ({REPO_TRENDS_SQL})
"""

TOP_STARRED_SQL = """
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY stars DESC NULLS FIRST, repo_id,
  start_date DESC) AS INTEGER) AS rank, repo_id, name, stars, start_date
FROM repo_history WHERE end_date IS NULL) WHERE rank <= 5
"""

TOP_HISTORY_SQL = f"""
SELECT name, repo_id, stars, start_date FROM repo_history
WHERE name IN (SELECT name FROM ({TOP_STARRED_SQL}) WHERE name IS NOT NULL)
"""

FRESHNESS_SQL = "SELECT max(start_date) AS last_updated FROM repo_history WHERE end_date IS NULL"

_LABEL_ROWS = f"""(SELECT repo_id AS label_repo_id, name AS label_name, de_score, ai_score,
  topic_reclassified FROM ({REPO_LABELS_SQL}))"""

_REPORT_COLS = ("t.repo_id, t.name, t.topic, t.current_stars, t.prev_stars, t.star_growth, "
                "t.growth_pct, t.last_updated, l.label_repo_id, l.de_score, l.ai_score, "
                "l.topic_reclassified")

REPORT_BY_NAME_SQL = f"""
SELECT {_REPORT_COLS} FROM ({REPO_TRENDS_SQL}) t LEFT JOIN {_LABEL_ROWS} l
  ON t.name IS NOT DISTINCT FROM l.label_name
"""

REPORT_BY_ID_SQL = f"""
SELECT {_REPORT_COLS} FROM ({REPO_TRENDS_SQL}) t LEFT JOIN {_LABEL_ROWS} l
  ON t.repo_id = l.label_repo_id
"""

_BOTH_REPORTS = f"""(SELECT 'name' AS join_key, * FROM ({REPORT_BY_NAME_SQL})
  UNION ALL SELECT 'repo_id' AS join_key, * FROM ({REPORT_BY_ID_SQL}))"""

_CATEGORIZED = f"""(SELECT r.*, c.category FROM {_BOTH_REPORTS} r
  JOIN (VALUES ('ALL'), ('DE'), ('AI'), ('OTHER')) c(category)
  ON c.category = 'ALL' OR r.topic_reclassified = c.category)"""

KPIS_SQL = f"""
SELECT k.join_key, c.category, CAST(count(r.join_key) AS BIGINT) AS rows_tracked,
  CAST(coalesce(sum(r.current_stars), 0) AS BIGINT) AS total_stars,
  CAST(sum(r.growth_pct) AS DOUBLE) / nullif(count(r.growth_pct), 0) AS mean_growth_pct
FROM (VALUES ('name'), ('repo_id')) k(join_key)
CROSS JOIN (VALUES ('ALL'), ('DE'), ('AI'), ('OTHER')) c(category)
LEFT JOIN {_BOTH_REPORTS} r ON r.join_key = k.join_key
  AND (c.category = 'ALL' OR r.topic_reclassified = c.category)
GROUP BY k.join_key, c.category
"""

TOPIC_SUMMARY_SQL = f"""
SELECT join_key, topic_reclassified, CAST(count(name) AS BIGINT) AS repos,
  CAST(sum(growth_pct) AS DOUBLE) / nullif(count(growth_pct), 0) AS avg_growth_pct,
  CAST(coalesce(sum(current_stars), 0) AS BIGINT) AS total_stars
FROM {_BOTH_REPORTS} WHERE topic_reclassified IS NOT NULL
GROUP BY join_key, topic_reclassified
"""

CATEGORY_SPLIT_SQL = f"""
SELECT join_key, topic_reclassified, repos,
  repos / nullif(sum(repos) OVER (PARTITION BY join_key), 0)::DOUBLE AS share
FROM (SELECT join_key, topic_reclassified, CAST(count(name) AS BIGINT) AS repos
      FROM {_BOTH_REPORTS} WHERE topic_reclassified IS NOT NULL
      GROUP BY join_key, topic_reclassified)
"""

_REPORT_ORDER = ("star_growth DESC NULLS LAST, repo_id, label_repo_id NULLS FIRST, "
                 "last_updated DESC")
_PERCENT_ORDER = ("growth_pct DESC NULLS LAST, repo_id, label_repo_id NULLS FIRST, "
                  "last_updated DESC")

TOP_MOVERS_SQL = f"""
SELECT join_key, category, repo_id, label_repo_id, name, star_growth, growth_pct FROM (
  SELECT *, row_number() OVER (PARTITION BY join_key, category ORDER BY {_REPORT_ORDER}) AS rk
  FROM {_CATEGORIZED}) WHERE rk = 1
"""

TOP_GROWTH_SQL = f"""
SELECT join_key, category, CAST(rk AS INTEGER) AS rank, repo_id, label_repo_id, name, growth_pct,
  star_growth, topic_reclassified FROM (
  SELECT *, row_number() OVER (PARTITION BY join_key, category ORDER BY {_PERCENT_ORDER}) AS rk
  FROM {_CATEGORIZED}) WHERE rk <= 10
"""

RANKED_TABLE_SQL = f"""
SELECT category, CAST(row_number() OVER (PARTITION BY category ORDER BY {_REPORT_ORDER})
  AS INTEGER) AS rank, name AS repo, topic_reclassified AS label, current_stars AS stars,
  star_growth, growth_pct, last_updated, repo_id, label_repo_id
FROM {_CATEGORIZED} WHERE join_key = 'name'
"""

LANGUAGE_TOPIC_COUNTS_SQL = """
SELECT language, topic, CAST(count(*) AS BIGINT) AS repo_count FROM repo_history
WHERE is_current AND language IS NOT NULL GROUP BY language, topic
"""

TOP_LANGUAGES_SQL = f"""
WITH c AS ({LANGUAGE_TOPIC_COUNTS_SQL}),
s AS (SELECT 'ALL' AS category, language, sum(repo_count) AS repo_count FROM c GROUP BY language
      UNION ALL
      SELECT topic, language, sum(repo_count) FROM c WHERE topic IN ('DE', 'AI', 'OTHER')
      GROUP BY topic, language)
SELECT category, CAST(rk AS INTEGER) AS rank, language, CAST(repo_count AS BIGINT) AS repo_count
FROM (SELECT *, row_number() OVER (PARTITION BY category ORDER BY repo_count DESC, language) AS rk
      FROM s) WHERE rk <= 10
"""

def _payload_typed(src: str) -> str:
    return f"""
SELECT *,
  CASE WHEN NOT coalesce(json_valid(payload), false) OR json_type(payload) <> 'OBJECT'
         THEN 'invalid_json'
       WHEN json_type(payload, '$.id') IS NULL OR json_type(payload, '$.id') = 'NULL'
         THEN 'missing_id'
       WHEN json_type(payload, '$.id') NOT IN ('BIGINT', 'UBIGINT') THEN 'bad_id' END AS reason
FROM {src}
"""


def _text_field(field: str) -> str:
    return (f"CASE WHEN json_type(payload, '$.{field}') = 'VARCHAR' "
            f"THEN json_extract_string(payload, '$.{field}') END")


def _parsed(src: str) -> str:
    return f"""
SELECT payload_id, CAST(json_extract(payload, '$.id') AS BIGINT) AS repo_id, query_id,
  {_text_field('name')} AS name, {_text_field('description')} AS description,
  {_text_field('language')} AS language,
  CASE WHEN json_type(payload, '$.stargazers_count') IN ('BIGINT', 'UBIGINT')
       THEN CAST(json_extract(payload, '$.stargazers_count') AS BIGINT) END AS stars,
  topic, loaded_at, landed_at
FROM ({_payload_typed(src)}) WHERE reason IS NULL
"""


PARSED_PAYLOADS_SQL = _parsed("raw_repo_payloads")

REJECTED_PAYLOADS_SQL = f"""
SELECT payload_id, loaded_at, landed_at, payload, reason
FROM ({_payload_typed('raw_repo_payloads')}) WHERE reason IS NOT NULL
"""

LANDED_PAYLOADS_SQL = """
SELECT payload_id, query_id, topic, loaded_at, landed_at, payload,
  CAST(loaded_at AS DATE) AS load_date FROM raw_repo_payloads
"""

def _run_observations(src: str) -> str:
    return f"""
SELECT * EXCLUDE (pick) FROM (SELECT *, row_number() OVER (PARTITION BY repo_id, loaded_at
  ORDER BY query_id, payload_id) AS pick FROM ({_parsed(src)})) WHERE pick = 1
"""


_RUN_OBSERVATIONS = _run_observations("raw_repo_payloads")

REPLAYED_RAW_HISTORY_SQL = f"SELECT {_HISTORY_COLS} FROM ({_rebuilt(_RUN_OBSERVATIONS)})"

# The earliest run's accepted payloads, one per repository.
_RUN_OBSERVATIONS_ONE_PER_REPO = f"""
SELECT * FROM ({_RUN_OBSERVATIONS})
WHERE loaded_at = (SELECT min(loaded_at) FROM raw_repo_payloads)
"""

DAILY_INGEST_HISTORY_SQL = _merged(
    f"""({_RUN_OBSERVATIONS_ONE_PER_REPO})""", "(SELECT min(loaded_at) FROM raw_repo_payloads)")

# Payload rows that landed before every row of a later run: the rows the
# stream applies.
_ON_TIME_PAYLOADS = """(
  SELECT * FROM raw_repo_payloads r WHERE NOT EXISTS (
    SELECT 1 FROM raw_repo_payloads o WHERE o.loaded_at > r.loaded_at
      AND o.landed_at < r.landed_at))"""

STREAMED_HISTORY_SQL = (f"SELECT {_HISTORY_COLS} "
                        f"FROM ({_rebuilt(_run_observations(_ON_TIME_PAYLOADS))})")

SHARED_NAMES_SQL = f"""
WITH t AS (SELECT name, count(*) AS trend_rows FROM ({REPO_TRENDS_SQL}) GROUP BY name),
l AS (SELECT name, count(*) AS label_rows FROM staging_cleaned GROUP BY name)
SELECT t.name, CAST(t.trend_rows AS BIGINT) AS trend_rows, CAST(l.label_rows AS BIGINT) AS label_rows,
  CAST(t.trend_rows * l.label_rows AS BIGINT) AS report_rows,
  CAST(t.trend_rows * l.label_rows - t.trend_rows AS BIGINT) AS extra_rows
FROM t JOIN l ON t.name IS NOT DISTINCT FROM l.name WHERE l.label_rows > 1
"""

STAR_VELOCITY_SQL = """
WITH p AS (SELECT repo_id, start_date AS prev_start, stars AS prev_stars FROM (
  SELECT repo_id, start_date, stars, row_number() OVER (PARTITION BY repo_id
    ORDER BY start_date DESC, stars DESC NULLS LAST) AS rn
  FROM repo_history WHERE end_date IS NOT NULL) WHERE rn = 1),
o AS (SELECT repo_id, name, stars AS current_stars, start_date AS last_updated
      FROM repo_history WHERE end_date IS NULL),
j AS (SELECT o.*, p.prev_stars, p.prev_start,
        (epoch(o.last_updated) - epoch(p.prev_start)) / 86400.0 AS days
      FROM o LEFT JOIN p USING (repo_id))
SELECT repo_id, name, current_stars, prev_stars, current_stars - prev_stars AS star_growth,
  prev_start, last_updated, days,
  CASE WHEN days > 0 THEN (current_stars - prev_stars) / days END AS stars_per_day
FROM j
"""

_PARSED = f"({PARSED_PAYLOADS_SQL})"


def _readings(*more: str) -> str:
    """Rows with stars of all four tables, with ``more`` of their columns."""
    cols = ", ".join(("stars", *more))
    return " UNION ALL ".join(
        f"SELECT repo_id, {time} AS read_at, {cols} FROM {table} WHERE stars IS NOT NULL"
        for table, time in (("repo_history", "start_date"), ("search_hits", "loaded_at"),
                            ("staging_cleaned", "loaded_at"), (_PARSED, "loaded_at")))


_READINGS = f"SELECT repo_id, read_at, max(stars) AS stars FROM ({_readings()}) GROUP BY repo_id, read_at"

MOMENTUM_START_SQL = f"""
WITH r AS ({_READINGS}),
s AS (SELECT *, lag(stars) OVER (PARTITION BY repo_id ORDER BY read_at) AS before FROM r),
rise AS (SELECT s.* FROM s WHERE NOT EXISTS (
  SELECT 1 FROM s f WHERE f.repo_id = s.repo_id AND f.stars < f.before AND f.read_at > s.read_at))
SELECT repo_id, min(read_at) FILTER (stars > before) AS started_at,
  max(read_at) FILTER (stars > before) AS last_gain_at, arg_min(stars, read_at) AS base_stars,
  arg_max(stars, read_at) AS current_stars, arg_max(stars, read_at) - arg_min(stars, read_at) AS gained
FROM rise GROUP BY repo_id HAVING arg_max(stars, read_at) > arg_min(stars, read_at)
"""

WEEKLY_GROWTH_SQL = f"""
WITH r AS ({_READINGS}),
w AS (SELECT DISTINCT repo_id, CAST(date_trunc('week', read_at) AS DATE) AS week_start FROM r),
g AS (SELECT week_start, repo_id,
    (SELECT arg_max(stars, read_at) FROM r WHERE r.repo_id = w.repo_id
       AND read_at < week_start + INTERVAL 7 DAY) AS stars,
    (SELECT arg_max(stars, read_at) FROM r WHERE r.repo_id = w.repo_id AND read_at < week_start) AS prev_stars
  FROM w)
SELECT week_start, repo_id, stars, prev_stars, stars - prev_stars AS star_growth,
  {_growth_pct('stars', 'prev_stars')} AS growth_pct,
  CAST(row_number() OVER (PARTITION BY week_start ORDER BY stars - prev_stars DESC NULLS LAST, repo_id)
    AS INTEGER) AS growth_rank
FROM g
"""

CATEGORY_MOMENTUM_SQL = f"""
WITH r AS (SELECT repo_id, read_at, arg_max(stars, rank) AS stars, arg_max(label, rank) AS label FROM (
    SELECT repo_id, read_at, stars, topic_reclassified AS label,
      stars * 4 - CASE topic_reclassified WHEN 'AI' THEN 1 WHEN 'DE' THEN 2 ELSE 3 END AS rank
    FROM ({_labelled('(' + _readings('name', 'description', 'language') + ')')})) GROUP BY repo_id, read_at),
w AS (SELECT DISTINCT CAST(date_trunc('week', read_at) AS DATE) AS week_start FROM r),
s AS (SELECT week_start, repo_id, arg_max(stars, read_at) AS stars, arg_max(label, read_at) AS label,
    arg_max(stars, read_at) FILTER (read_at < week_start) AS before
  FROM w JOIN r ON read_at < week_start + INTERVAL 7 DAY GROUP BY week_start, repo_id)
SELECT week_start, label AS topic_reclassified, count(*) AS repos, CAST(sum(stars) AS BIGINT) AS total_stars,
  CAST(coalesce(sum(stars - before), 0) AS BIGINT) AS star_growth, count(*) FILTER (stars > before) AS rising_repos
FROM s GROUP BY week_start, label
"""

_SIGHTINGS = f"""
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY repo_id, loaded_at
  ORDER BY query_id, source_order, payload_id) AS pick FROM (
  SELECT repo_id, loaded_at, name, description, language, stars, topic, query_id, 0 AS source_order,
    NULL AS payload_id FROM search_hits
  UNION ALL SELECT repo_id, loaded_at, name, description, language, stars, topic, query_id, 1, payload_id
  FROM {_PARSED})) WHERE pick = 1
"""

_KEYWORDS = ("dbt", "pipeline", "etl", "elt", "ingestion", "data engineer", "orchestration", "data stack",
             "data quality", "warehousing", "analytics database", "workflow engine", "business intelligence",
             "compare tables", "data-engineering", "airflow", "prefect", "dag", "spark", "bigquery", "warehouse",
             "llm", "gpt", "transformer", "langchain", "llama", "huggingface", "autogpt", "ollama", "webui",
             "agent", "claude", "codex", "embedding", "vector", "rag", "machine learning", "deep learning",
             "neural", "tensorflow", "pytorch", "scikit", "automl", "mlops", "ai-driven", "scrape", "jupyterlab")

KEYWORD_TRENDS_SQL = f"""
WITH s AS ({_SIGHTINGS}),
w AS (SELECT DISTINCT ON (repo_id, week_start) *, lower(coalesce(name, '') || ' ' || coalesce(description, '')) AS txt
  FROM (SELECT *, CAST(date_trunc('week', loaded_at) AS DATE) AS week_start FROM s)
  ORDER BY repo_id, week_start, loaded_at DESC),
r AS (SELECT w.*, coalesce(stars > lag(stars) OVER (PARTITION BY repo_id ORDER BY week_start), false) AS rising FROM w),
k AS (SELECT unnest([{', '.join(f"'{k}'" for k in _KEYWORDS)}]) AS keyword),
c AS (SELECT week_start, keyword, count(*) AS repos, count(*) FILTER (rising) AS rising_repos FROM r JOIN k
  ON CASE keyword WHEN 'data-engineering' THEN contains(lower(name), keyword) ELSE contains(txt, keyword) END
  GROUP BY week_start, keyword)
SELECT *, CAST(row_number() OVER (PARTITION BY week_start ORDER BY rising_repos DESC, keyword) AS INTEGER)
  AS keyword_rank FROM c
"""

LABEL_CHANGES_SQL = f"""
SELECT repo_id, loaded_at AS changed_at, name, old_label, topic_reclassified AS new_label FROM (
  SELECT *, lag(topic_reclassified) OVER (PARTITION BY repo_id ORDER BY loaded_at) AS old_label
  FROM ({_labelled('(' + _SIGHTINGS + ')')})) WHERE old_label <> topic_reclassified
"""

_CLAIMS = """
SELECT *, start_date AS loaded_at FROM repo_history
QUALIFY row_number() OVER (PARTITION BY repo_id, start_date ORDER BY stars DESC NULLS LAST, topic DESC NULLS LAST,
  language DESC NULLS LAST, description DESC NULLS LAST, name DESC NULLS LAST) = 1
"""

REPAIRED_HISTORY_SQL = (f"SELECT {_HISTORY_COLS} FROM ("
                        f"{_rebuilt('SELECT * EXCLUDE (fingerprint, start_date, end_date, is_current) FROM (' + _CLAIMS + ')')})")

_LAST_SIGHTINGS = f"(SELECT DISTINCT ON (repo_id) * FROM ({_SIGHTINGS}) ORDER BY repo_id, loaded_at DESC)"

# Every repository is labelled once for each keyword, with that keyword taken out of the text tests.
KEYWORD_IMPACT_SQL = f"""
WITH r AS ({_labelled(_LAST_SIGHTINGS)}),
k AS (SELECT * FROM (VALUES {', '.join(f"('{k}', {n})" for n, k in enumerate(_KEYWORDS, 1))}) AS v (keyword, place)),
w AS (SELECT keyword, CASE WHEN place <= 1 THEN 'dbt' WHEN place <= 15 THEN 'pipeline' WHEN place <= 18 THEN 'orchestration'
  WHEN place <= 21 THEN 'sql' WHEN place <= 24 THEN 'llm' WHEN place <= 33 THEN 'frameworks' WHEN place <= 36 THEN 'embeddings'
  ELSE 'ml' END AS flag FROM k),
m AS (SELECT repo_id, keyword, flag FROM r JOIN w
  ON CASE keyword WHEN 'data-engineering' THEN contains(lower(name), keyword) ELSE contains(txt, keyword) END),
e AS (SELECT * FROM m UNION ALL SELECT repo_id, NULL, 'sql' FROM r WHERE language = 'SQL'),
f AS (SELECT DISTINCT m.repo_id, m.keyword, e.flag FROM m LEFT JOIN e
  ON e.repo_id = m.repo_id AND e.keyword IS DISTINCT FROM m.keyword),
s AS (SELECT repo_id, keyword,
    coalesce(sum(CASE flag WHEN 'dbt' THEN 3 WHEN 'pipeline' THEN 2 WHEN 'orchestration' THEN 2 WHEN 'sql' THEN 1 END), 0) AS de,
    coalesce(sum(CASE flag WHEN 'llm' THEN 3 WHEN 'frameworks' THEN 2 WHEN 'embeddings' THEN 2 WHEN 'ml' THEN 2 END), 0) AS ai
  FROM f GROUP BY repo_id, keyword),
l AS (SELECT s.keyword, r.topic, r.topic_reclassified AS old,
    CASE WHEN ai > de THEN 'AI' WHEN de >= 2 THEN 'DE' ELSE 'OTHER' END AS new FROM s JOIN r USING (repo_id))
SELECT k.keyword, count(l.old) AS repos, count(*) FILTER (old <> new) AS decided,
  count(*) FILTER (old <> new AND old = topic) AS right_with, count(*) FILTER (old <> new AND new = topic) AS right_without
FROM k LEFT JOIN l USING (keyword) GROUP BY k.keyword
"""
