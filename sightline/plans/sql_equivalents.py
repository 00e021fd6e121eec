"""Plain SQL statements of what the landing-folder jobs compute, written for DuckDB over the landed
tables registered as views under their names. The tests run them next to the Spark jobs and
compare results; they are independent restatements, not used by the jobs themselves."""

from __future__ import annotations

_LOADED = """
loaded_obs AS (
  SELECT observation_id, created_at, CAST(CAST(taxon_id AS DECIMAL(38,0)) AS BIGINT) AS taxon_id,
         taxon_name, observed_on, latitude, longitude, user_id, username, raw_json, batch_id
  FROM (SELECT *, row_number() OVER (PARTITION BY observation_id ORDER BY batch_id DESC, line_no DESC) AS rn
        FROM observations) WHERE rn = 1),
loaded_taxa AS (
  SELECT taxon_id, name, rank, iconic_taxon_id, iconic_taxon_name, batch_id
  FROM (SELECT *, row_number() OVER (PARTITION BY taxon_id ORDER BY batch_id DESC, line_no DESC) AS rn
        FROM taxa) WHERE rn = 1),
loaded_users AS (
  SELECT user_id, login, icon_url, batch_id
  FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY batch_id DESC, line_no DESC) AS rn
        FROM observers) WHERE rn = 1),
stg_obs AS (
  SELECT observation_id, user_id, taxon_id, CAST(NULLIF(observed_on, '') AS TIMESTAMP) AS observed_at,
         latitude, longitude FROM loaded_obs),
stg_taxa AS (SELECT taxon_id, name AS taxon_name, rank, iconic_taxon_name FROM loaded_taxa),
stg_users AS (SELECT user_id, login AS username FROM loaded_users),
enriched AS (
  SELECT o.observation_id, o.user_id, o.taxon_id, o.observed_at, t.iconic_taxon_name, o.latitude, o.longitude
  FROM stg_obs o LEFT JOIN stg_taxa t ON o.taxon_id = t.taxon_id),
flagged AS (
  SELECT *,
    CASE WHEN iconic_taxon_name = 'Insecta' THEN 1 ELSE 0 END AS is_insecta,
    CASE WHEN iconic_taxon_name = 'Aves' THEN 1 ELSE 0 END AS is_aves,
    CASE WHEN iconic_taxon_name = 'Plantae' THEN 1 ELSE 0 END AS is_plants,
    CASE WHEN iconic_taxon_name = 'Fungi' THEN 1 ELSE 0 END AS is_fungi,
    CASE WHEN iconic_taxon_name = 'Mammalia' THEN 1 ELSE 0 END AS is_mammals,
    CASE WHEN iconic_taxon_name = 'Reptilia' THEN 1 ELSE 0 END AS is_reptiles,
    CASE WHEN iconic_taxon_name = 'Amphibia' THEN 1 ELSE 0 END AS is_amphibians
  FROM enriched),
features AS (
  SELECT observation_id, user_id, taxon_id, observed_at, iconic_taxon_name,
    is_insecta, is_aves, is_plants, is_fungi, is_mammals, is_reptiles, is_amphibians,
    CAST(SUM(is_insecta) OVER w AS BIGINT) AS rolling_insecta_30,
    CAST(SUM(is_aves) OVER w AS BIGINT) AS rolling_aves_30,
    latitude, longitude
  FROM flagged
  WINDOW w AS (PARTITION BY user_id ORDER BY observed_at ASC NULLS LAST, observation_id ASC, taxon_id ASC NULLS FIRST
               ROWS BETWEEN 30 PRECEDING AND CURRENT ROW)),
slice_all AS (
  SELECT f.* FROM features f
  WHERE f.user_id IS NOT NULL
    AND f.observed_at BETWEEN TIMESTAMP '2023-01-01 00:00:00' AND TIMESTAMP '2023-12-31 00:00:00'
    AND f.user_id IN (SELECT user_id FROM stg_users)),
slice_one AS (
  SELECT f.* FROM slice_all f JOIN stg_users u ON f.user_id = u.user_id WHERE u.username = 'fernwick_owl')
"""

_FEATURE_COLS = """observation_id, user_id, taxon_id, observed_at, iconic_taxon_name,
  is_insecta, is_aves, is_plants, is_fungi, is_mammals, is_reptiles, is_amphibians,
  rolling_insecta_30, rolling_aves_30"""

LOADED_OBSERVATIONS_SQL = f"WITH {_LOADED} SELECT * FROM loaded_obs"
LOADED_TAXA_SQL = f"WITH {_LOADED} SELECT * FROM loaded_taxa"
LOADED_USERS_SQL = f"WITH {_LOADED} SELECT * FROM loaded_users"
STAGED_OBSERVATIONS_SQL = f"WITH {_LOADED} SELECT * FROM stg_obs"
STAGED_TAXA_SQL = f"WITH {_LOADED} SELECT * FROM stg_taxa"
STAGED_USERS_SQL = f"WITH {_LOADED} SELECT * FROM stg_users"
ENRICHED_OBSERVATIONS_SQL = (
    f"WITH {_LOADED} SELECT observation_id, user_id, taxon_id, observed_at, iconic_taxon_name FROM enriched"
)
TAXON_FLAGS_SQL = f"""WITH {_LOADED} SELECT observation_id, iconic_taxon_name, is_insecta, is_aves,
  is_plants, is_fungi, is_mammals, is_reptiles, is_amphibians FROM flagged"""
FEATURE_MART_SQL = f"WITH {_LOADED} SELECT {_FEATURE_COLS} FROM features"
ROLLING_31_ROWS_SQL = f"""WITH {_LOADED}
SELECT observation_id, user_id, observed_at, rolling_insecta_30, rolling_aves_30 FROM features"""
ROLLING_30_DAYS_SQL = f"""WITH {_LOADED}
SELECT a.observation_id, a.user_id, a.observed_at,
  CASE WHEN a.observed_at IS NULL THEN NULL ELSE
    CAST((SELECT SUM(b.is_insecta) FROM flagged b
     WHERE b.user_id IS NOT DISTINCT FROM a.user_id AND b.observed_at IS NOT NULL
       AND CAST(b.observed_at AS DATE) BETWEEN CAST(a.observed_at AS DATE) - 29 AND CAST(a.observed_at AS DATE)) AS BIGINT) END
    AS rolling_obs_insecta_30d,
  CASE WHEN a.observed_at IS NULL THEN NULL ELSE
    CAST((SELECT SUM(b.is_aves) FROM flagged b
     WHERE b.user_id IS NOT DISTINCT FROM a.user_id AND b.observed_at IS NOT NULL
       AND CAST(b.observed_at AS DATE) BETWEEN CAST(a.observed_at AS DATE) - 29 AND CAST(a.observed_at AS DATE)) AS BIGINT) END
    AS rolling_obs_aves_30d
FROM flagged a"""
FILTER_OBSERVED_BETWEEN_SQL = f"""WITH {_LOADED} SELECT {_FEATURE_COLS} FROM features
WHERE observed_at BETWEEN TIMESTAMP '2023-01-01 00:00:00' AND TIMESTAMP '2023-12-31 00:00:00'"""
FILTER_USER_SQL = f"WITH {_LOADED} SELECT * FROM loaded_obs WHERE username = 'fernwick_owl'"
ATTACH_COORDINATES_SQL = f"""WITH {_LOADED} SELECT f.observation_id, f.user_id, f.taxon_id, f.observed_at,
  f.iconic_taxon_name, f.is_insecta, f.is_aves, f.is_plants, f.is_fungi, f.is_mammals, f.is_reptiles,
  f.is_amphibians, f.rolling_insecta_30, f.rolling_aves_30, o.latitude, o.longitude
FROM features f JOIN stg_obs o ON f.observation_id = o.observation_id AND f.user_id = o.user_id"""
RESTRICT_TO_USER_SQL = f"""WITH {_LOADED} SELECT f.observation_id, f.user_id, f.taxon_id, f.observed_at,
  f.iconic_taxon_name, f.is_insecta, f.is_aves, f.is_plants, f.is_fungi, f.is_mammals, f.is_reptiles,
  f.is_amphibians, f.rolling_insecta_30, f.rolling_aves_30
FROM features f JOIN stg_users u ON f.user_id = u.user_id WHERE u.username = 'fernwick_owl'"""
EXPLORER_SLICE_SQL = f"""WITH {_LOADED} SELECT * FROM slice_one ORDER BY observed_at DESC, observation_id DESC"""
EXPLORER_SLICE_ALL_USERS_SQL = f"WITH {_LOADED} SELECT * FROM slice_all"
OBSERVED_RANGE_SQL = f"""WITH {_LOADED}
SELECT CAST(MIN(observed_at) AS DATE) AS min_date, CAST(MAX(observed_at) AS DATE) AS max_date FROM slice_one"""
TOTAL_OBSERVATIONS_SQL = f"""WITH {_LOADED}
SELECT CAST(COUNT(DISTINCT observation_id) AS BIGINT) AS total_observations FROM slice_one"""
TAXON_COUNT_SQL = f"""WITH {_LOADED}
SELECT CAST(COUNT(*) FILTER (WHERE iconic_taxon_name = 'Aves') AS BIGINT) AS taxon_observations FROM slice_one"""
_NULL_CELLS = """(CASE WHEN observation_id IS NULL THEN 1 ELSE 0 END + CASE WHEN user_id IS NULL THEN 1 ELSE 0 END
  + CASE WHEN taxon_id IS NULL THEN 1 ELSE 0 END + 2 * CASE WHEN observed_at IS NULL THEN 1 ELSE 0 END
  + CASE WHEN iconic_taxon_name IS NULL THEN 1 ELSE 0 END + CASE WHEN latitude IS NULL THEN 1 ELSE 0 END
  + CASE WHEN longitude IS NULL THEN 1 ELSE 0 END)"""
COMPLETENESS_SQL = f"""WITH {_LOADED}
SELECT CASE WHEN COUNT(*) = 0 THEN NULL ELSE
  (1.0 - SUM({_NULL_CELLS})::DOUBLE / (COUNT(*) * 17)) * 100.0 END AS completeness_pct FROM slice_one"""
EXPLORER_KPIS_SQL = f"""WITH {_LOADED}
SELECT CAST(MIN(observed_at) AS DATE) AS min_date, CAST(MAX(observed_at) AS DATE) AS max_date,
  CAST(COUNT(DISTINCT observation_id) AS BIGINT) AS total_observations,
  CAST(COUNT(*) FILTER (WHERE iconic_taxon_name = 'Aves') AS BIGINT) AS taxon_observations,
  CASE WHEN COUNT(*) = 0 THEN NULL ELSE
  (1.0 - SUM({_NULL_CELLS})::DOUBLE / (COUNT(*) * 17)) * 100.0 END AS completeness_pct
FROM slice_one"""
KPIS_BY_USER_SQL = f"""WITH {_LOADED}
SELECT user_id, CAST(MIN(observed_at) AS DATE) AS min_date, CAST(MAX(observed_at) AS DATE) AS max_date,
  CAST(COUNT(DISTINCT observation_id) AS BIGINT) AS total_observations,
  CAST(COUNT(*) FILTER (WHERE iconic_taxon_name = 'Aves') AS BIGINT) AS taxon_observations,
  (1.0 - SUM({_NULL_CELLS})::DOUBLE / (COUNT(*) * 17)) * 100.0 AS completeness_pct
FROM slice_all GROUP BY user_id"""
SEASONAL_AVERAGE_SQL = f"""WITH {_LOADED}
SELECT strftime(observed_at, '%m-%d') AS month_day, AVG(rolling_aves_30) AS avg_rolling_aves_30,
  AVG(rolling_insecta_30) AS avg_rolling_insecta_30,
  CAST(strptime('2000-' || strftime(observed_at, '%m-%d'), '%Y-%m-%d') AS DATE) AS date
FROM slice_one GROUP BY 1, 4 ORDER BY 1"""
SEASONAL_AVERAGE_BY_USER_SQL = f"""WITH {_LOADED}
SELECT user_id, strftime(observed_at, '%m-%d') AS month_day, AVG(rolling_aves_30) AS avg_rolling_aves_30,
  AVG(rolling_insecta_30) AS avg_rolling_insecta_30,
  CAST(strptime('2000-' || strftime(observed_at, '%m-%d'), '%Y-%m-%d') AS DATE) AS date
FROM slice_all GROUP BY 1, 2, 5"""
TAXON_SHARE_SQL = f"""WITH {_LOADED}, c AS (
  SELECT iconic_taxon_name AS taxon, COUNT(*) AS n FROM slice_one WHERE iconic_taxon_name IS NOT NULL GROUP BY 1)
SELECT taxon, n::DOUBLE / SUM(n) OVER () * 100.0 AS percentage FROM c ORDER BY percentage DESC, taxon"""
TAXON_SHARE_BY_USER_SQL = f"""WITH {_LOADED}, c AS (
  SELECT user_id, iconic_taxon_name AS taxon, COUNT(*) AS n FROM slice_all
  WHERE iconic_taxon_name IS NOT NULL GROUP BY 1, 2)
SELECT user_id, taxon, n::DOUBLE / SUM(n) OVER (PARTITION BY user_id) * 100.0 AS percentage FROM c"""
SELECTED_TAXON_SHARE_SQL = f"""WITH {_LOADED}, c AS (
  SELECT iconic_taxon_name AS taxon, COUNT(*) AS n FROM slice_one WHERE iconic_taxon_name IS NOT NULL GROUP BY 1),
s AS (SELECT taxon, n::DOUBLE / SUM(n) OVER () * 100.0 AS percentage FROM c)
SELECT taxon, percentage, printf('%.2f', percentage) || '%' AS label FROM s WHERE taxon = 'Aves'"""
LIST_USERNAMES_SQL = f"""WITH {_LOADED} SELECT DISTINCT username FROM stg_users ORDER BY username NULLS LAST"""
CHECK_NOT_NULL_SQL = f"""WITH {_LOADED}
SELECT observation_id, user_id, observed_at FROM stg_obs WHERE taxon_id IS NULL"""
CHECK_UNIQUE_SQL = """SELECT observation_id AS value, COUNT(*) AS n FROM observations
WHERE observation_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1"""
CHECK_ACCEPTED_VALUES_SQL = f"""WITH {_LOADED}
SELECT rank AS value, COUNT(*) AS n FROM stg_taxa
WHERE rank IS NOT NULL AND rank NOT IN ('kingdom', 'phylum', 'class', 'order', 'family', 'genus', 'species')
GROUP BY 1"""
CHECK_RELATIONSHIPS_SQL = f"""WITH {_LOADED}
SELECT observation_id, taxon_id FROM stg_obs o
WHERE taxon_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_taxa t WHERE t.taxon_id = o.taxon_id)"""
CHECK_EXPRESSION_SQL = f"""WITH {_LOADED}
SELECT observation_id, rolling_insecta_30, rolling_aves_30 FROM features
WHERE NOT (rolling_insecta_30 >= 0) OR NOT (rolling_aves_30 >= 0)"""
_OBS_COLS = ("observation_id, created_at, taxon_id, taxon_name, observed_on, latitude, longitude, "
             "user_id, username, raw_json, batch_id, line_no")
DUPLICATE_LANDED_ROWS_SQL = f"""
SELECT table_name, batch_id, CAST(SUM(n - 1) AS BIGINT) AS extra_rows FROM (
  SELECT 'observations' AS table_name, batch_id, COUNT(*) AS n FROM observations
    GROUP BY {_OBS_COLS} HAVING COUNT(*) > 1
  UNION ALL
  SELECT 'taxa', batch_id, COUNT(*) FROM taxa
    GROUP BY taxon_id, name, rank, iconic_taxon_id, iconic_taxon_name, batch_id, line_no HAVING COUNT(*) > 1
  UNION ALL
  SELECT 'observers', batch_id, COUNT(*) FROM observers
    GROUP BY user_id, login, icon_url, batch_id, line_no HAVING COUNT(*) > 1)
GROUP BY 1, 2"""
OBSERVER_LIFE_LIST_SQL = f"""WITH {_LOADED}
SELECT o.user_id, o.taxon_id, t.taxon_name, t.iconic_taxon_name,
  CAST(MIN(o.observed_at) AS DATE) AS first_observed_on, CAST(MAX(o.observed_at) AS DATE) AS last_observed_on,
  CAST(COUNT(*) AS BIGINT) AS n_observations
FROM stg_obs o LEFT JOIN stg_taxa t ON o.taxon_id = t.taxon_id
WHERE o.user_id IS NOT NULL AND o.taxon_id IS NOT NULL
GROUP BY 1, 2, 3, 4"""
MONTHLY_OBSERVER_ACTIVITY_SQL = f"""WITH {_LOADED}
SELECT user_id, strftime(CAST(observed_on AS DATE), '%Y-%m') AS month, CAST(COUNT(*) AS BIGINT) AS n_observations,
  CAST(COUNT(DISTINCT taxon_id) AS BIGINT) AS n_taxa,
  COUNT(*) FILTER (WHERE json_extract_string(raw_json, '$.quality_grade') = 'research')::DOUBLE / COUNT(*) * 100.0
    AS research_grade_pct
FROM loaded_obs WHERE user_id IS NOT NULL AND observed_on IS NOT NULL AND observed_on <> ''
GROUP BY 1, 2"""

# -- pages, marks and audits --------------------------------------------------------------------

_DOCS = """
docs AS (
  SELECT source_file, username, page, CAST(generate_subscripts(results, 1) - 1 AS INTEGER) AS pos, fetched_at,
         unnest(results) AS raw_json
  FROM obs_pages),
objs AS (SELECT * FROM docs WHERE CASE WHEN json_valid(raw_json) THEN json_type(raw_json) = 'OBJECT' ELSE false END),
marks AS (SELECT username, MAX(CAST(last_created_at AS TIMESTAMPTZ)) AS mark FROM ingest_marks GROUP BY 1),
since AS (
  SELECT o.*, TRY_CAST(json_extract_string(o.raw_json, '$.created_at') AS TIMESTAMPTZ) AS ts
  FROM objs o LEFT JOIN marks m ON o.username = m.username
  WHERE m.mark IS NULL
     OR TRY_CAST(json_extract_string(o.raw_json, '$.created_at') AS TIMESTAMPTZ) >= m.mark + INTERVAL 1 SECOND),
capped AS (
  SELECT * FROM (SELECT *, rank() OVER (PARTITION BY username ORDER BY ts) AS rk FROM since)
  WHERE rk <= 10000 OR ts IS NULL)
"""

SCAN_PAGES_SQL = f"WITH {_DOCS} SELECT source_file, username, page, pos, fetched_at, raw_json FROM docs"
READ_CHECKPOINTS_SQL = """SELECT username, MAX(CAST(last_created_at AS TIMESTAMPTZ)) AT TIME ZONE 'UTC' AS last_created_at
FROM ingest_marks GROUP BY 1"""
FILTER_SINCE_SQL = f"WITH {_DOCS} SELECT source_file, username, page, pos, fetched_at, raw_json FROM since"
CAP_PER_USER_SQL = f"WITH {_DOCS} SELECT source_file, username, page, pos, fetched_at, raw_json FROM capped"
HIGH_WATER_MARK_SQL = f"""WITH {_DOCS}
SELECT username, MAX(ts) AT TIME ZONE 'UTC' AS last_created_at FROM capped GROUP BY 1 HAVING MAX(ts) IS NOT NULL"""
EXTRACT_USERS_SQL = f"""WITH {_DOCS}, u AS (
  SELECT TRY_CAST(json_extract(raw_json, '$.user.id') AS BIGINT) AS user_id,
         json_extract_string(raw_json, '$.user.login') AS login,
         json_extract_string(raw_json, '$.user.icon_url') AS icon_url, fetched_at, source_file, pos
  FROM objs)
SELECT user_id, login, icon_url FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY fetched_at DESC, source_file DESC, pos DESC) AS rn
  FROM u WHERE user_id IS NOT NULL AND user_id <> 0) WHERE rn = 1"""
FETCH_CAP_REPORT_SQL = """SELECT regexp_extract(source_file, '^(.*)/[^/]*$', 1) AS fetch, MAX(username) AS username,
  CAST(COUNT(*) AS BIGINT) AS n_pages, CAST(SUM(len(results)) AS BIGINT) AS n_documents,
  CAST(COUNT(*) FILTER (WHERE len(results) = 0) AS BIGINT) AS empty_pages,
  COUNT(*) = 50 AND COUNT(*) FILTER (WHERE len(results) = 0) = 0 AS hit_cap
FROM obs_pages GROUP BY 1"""
USERS_TOUCHED_BY_LATE_ROWS_SQL = """WITH r AS (
  SELECT batch_id, user_id, CAST(NULLIF(observed_on, '') AS DATE) AS d FROM observations WHERE user_id IS NOT NULL)
SELECT a.batch_id, a.user_id, CAST(COUNT(*) AS BIGINT) AS n_late, MIN(a.d) AS earliest_observed_on
FROM r a
WHERE a.d < (SELECT MAX(b.d) FROM r b WHERE b.user_id = a.user_id AND b.batch_id < a.batch_id)
GROUP BY 1, 2"""
CHECKPOINT_AUDIT_SQL = """WITH m AS (
  SELECT username, MAX(CAST(last_created_at AS TIMESTAMPTZ)) AS mark, MAX(last_created_at) AS text_mark
  FROM ingest_marks GROUP BY 1),
l AS (
  SELECT username, MAX(CAST(created_at AS TIMESTAMPTZ)) AS landed_max FROM observations
  WHERE username IS NOT NULL GROUP BY 1)
SELECT COALESCE(m.username, l.username) AS username, m.mark AT TIME ZONE 'UTC' AS mark, m.text_mark,
  l.landed_max AT TIME ZONE 'UTC' AS landed_max,
  CASE WHEN m.mark IS NULL THEN 'missing' WHEN l.landed_max > m.mark THEN 'behind' ELSE 'ok' END AS status,
  COALESCE(CAST(m.text_mark AS TIMESTAMPTZ) <> m.mark, false) AS text_differs
FROM m FULL OUTER JOIN l ON m.username = l.username"""
VALIDATE_PAGES_SQL = f"""WITH {_DOCS}, r AS (
  SELECT source_file, page, pos, raw_json,
    CASE
      WHEN NOT CASE WHEN json_valid(raw_json) THEN json_type(raw_json) = 'OBJECT' ELSE false END THEN 'invalid_json'
      WHEN json_type(raw_json, '$.id') IS DISTINCT FROM 'BIGINT' AND json_type(raw_json, '$.id') IS DISTINCT FROM 'UBIGINT'
        THEN 'missing_id'
      WHEN NOT coalesce(regexp_matches(json_extract_string(raw_json, '$.created_at'),
             '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}}([.][0-9]+)?)?(Z|[+-][0-9]{{2}}:?[0-9]{{2}})$'), false)
        THEN 'missing_created_at'
    END AS reason
  FROM docs)
SELECT source_file, page, pos, reason, raw_json AS raw_text FROM r WHERE reason IS NOT NULL"""
SKIPPED_UNLANDED_DOCUMENTS_SQL = f"""WITH {_DOCS}, d AS (
  SELECT o.fetched_at, o.source_file, o.pos, o.username,
    TRY_CAST(json_extract(o.raw_json, '$.id') AS BIGINT) AS id,
    json_extract_string(o.raw_json, '$.created_at') AS created_at,
    TRY_CAST(json_extract_string(o.raw_json, '$.created_at') AS TIMESTAMPTZ) AS ts, m.mark
  FROM objs o JOIN marks m ON o.username = m.username),
dd AS (SELECT * FROM d WHERE id IS NOT NULL AND created_at IS NOT NULL),
per AS (SELECT id, bool_or(coalesce(ts < mark + INTERVAL 1 SECOND, false)) AS any_before FROM dd GROUP BY id),
last AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, source_file DESC, pos DESC) AS rn FROM dd)
  WHERE rn = 1)
SELECT l.id AS observation_id, l.username, l.created_at,
  CAST(floor((epoch_us(l.mark) - epoch_us(l.ts)) / 1000000.0) AS BIGINT) AS seconds_before_mark
FROM last l JOIN per p ON l.id = p.id
WHERE p.any_before AND l.id NOT IN (SELECT observation_id FROM observations WHERE observation_id IS NOT NULL)"""
OBSERVER_STREAKS_SQL = f"""WITH {_LOADED}, days AS (
  SELECT DISTINCT user_id, CAST(observed_at AS DATE) AS day FROM stg_obs
  WHERE user_id IS NOT NULL AND observed_at IS NOT NULL),
runs AS (
  SELECT a.user_id, a.day AS start_day,
    (SELECT MIN(b.day) FROM days b WHERE b.user_id = a.user_id AND b.day >= a.day
       AND NOT EXISTS (SELECT 1 FROM days c WHERE c.user_id = a.user_id AND c.day = b.day + 1)) AS end_day
  FROM days a
  WHERE NOT EXISTS (SELECT 1 FROM days p WHERE p.user_id = a.user_id AND p.day = a.day - 1)),
ranked AS (
  SELECT user_id, start_day, CAST(end_day - start_day + 1 AS BIGINT) AS len,
    row_number() OVER (PARTITION BY user_id ORDER BY end_day - start_day DESC, start_day ASC) AS rn
  FROM runs)
SELECT r.user_id, r.len AS longest_streak_days, r.start_day AS streak_start,
  (SELECT CAST(COUNT(*) AS BIGINT) FROM days d WHERE d.user_id = r.user_id) AS active_days
FROM ranked r WHERE rn = 1"""

def _nn(table: str, src: str, col: str) -> str:
    return f"SELECT '{table}', 'not_null', '{col}', CAST(COUNT(*) FILTER (WHERE {col} IS NULL) AS BIGINT) FROM {src}"


def _uq(table: str, src: str, col: str) -> str:
    return (f"SELECT '{table}', 'unique', '{col}', CAST(COUNT(*) AS BIGINT) FROM "
            f"(SELECT {col} FROM {src} WHERE {col} IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)")


def _rel(table: str, src: str, col: str, parent: str, pcol: str) -> str:
    return (f"SELECT '{table}', 'relationships', '{col}', CAST(COUNT(*) AS BIGINT) FROM {src} c "
            f"WHERE c.{col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{pcol} = c.{col})")


_QUALITY_PARTS = [
    _nn("observations", "loaded_obs", "observation_id"), _uq("observations", "loaded_obs", "observation_id"),
    _nn("taxa", "loaded_taxa", "taxon_id"), _uq("taxa", "loaded_taxa", "taxon_id"),
    _nn("users", "loaded_users", "user_id"), _uq("users", "loaded_users", "user_id"),
    _nn("stg_observations", "stg_obs", "observation_id"), _uq("stg_observations", "stg_obs", "observation_id"),
    _nn("stg_observations", "stg_obs", "user_id"), _rel("stg_observations", "stg_obs", "user_id", "stg_users", "user_id"),
    _nn("stg_observations", "stg_obs", "taxon_id"), _rel("stg_observations", "stg_obs", "taxon_id", "stg_taxa", "taxon_id"),
    _nn("stg_taxa", "stg_taxa", "taxon_id"), _uq("stg_taxa", "stg_taxa", "taxon_id"),
    _nn("stg_users", "stg_users", "user_id"), _uq("stg_users", "stg_users", "user_id"),
    _nn("dim_taxa", "stg_taxa", "taxon_id"), _uq("dim_taxa", "stg_taxa", "taxon_id"),
    _nn("dim_taxa", "stg_taxa", "taxon_name"),
    "SELECT 'dim_taxa', 'accepted_values', 'rank', CAST(COUNT(*) FILTER (WHERE rank IS NOT NULL AND rank NOT IN "
    "('kingdom', 'phylum', 'class', 'order', 'family', 'genus', 'species')) AS BIGINT) FROM stg_taxa",
    _nn("dim_users", "stg_users", "user_id"), _uq("dim_users", "stg_users", "user_id"),
    _nn("fct_observations", "stg_obs", "observation_id"), _uq("fct_observations", "stg_obs", "observation_id"),
    _rel("fct_observations", "stg_obs", "user_id", "stg_users", "user_id"),
    _rel("fct_observations", "stg_obs", "taxon_id", "stg_taxa", "taxon_id"),
    _nn("fct_observations", "stg_obs", "observed_at"),
    _nn("fct_observation_features", "features", "rolling_insecta_30"),
    "SELECT 'fct_observation_features', 'expression_is_true', 'rolling_insecta_30', "
    "CAST(COUNT(*) FILTER (WHERE NOT (rolling_insecta_30 >= 0)) AS BIGINT) FROM features",
    _nn("fct_observation_features", "features", "rolling_aves_30"),
    "SELECT 'fct_observation_features', 'expression_is_true', 'rolling_aves_30', "
    "CAST(COUNT(*) FILTER (WHERE NOT (rolling_aves_30 >= 0)) AS BIGINT) FROM features",
]
QUALITY_REPORT_SQL = (
    f"WITH {_LOADED}, report(table_name, check_name, column_name, failures) AS (\n"
    + "\nUNION ALL\n".join(_QUALITY_PARTS)
    + ")\nSELECT table_name, check_name, column_name, failures, failures = 0 AS passed FROM report"
)
