"""Plain SQL statements of what the report jobs compute, for DuckDB over the landed tables registered
as views under their names. The tests compare the jobs with them."""

from __future__ import annotations

_LATEST = """
latest AS (
  SELECT * REPLACE (CAST(CAST(taxon_id AS DECIMAL(38, 0)) AS BIGINT) AS taxon_id), CAST(NULLIF(observed_on, '') AS DATE) AS day
  FROM observations QUALIFY row_number() OVER (PARTITION BY observation_id ORDER BY batch_id DESC, line_no DESC) = 1),
latest_taxa AS (
  SELECT * FROM taxa QUALIFY row_number() OVER (PARTITION BY taxon_id ORDER BY batch_id DESC, line_no DESC) = 1),
latest_users AS (
  SELECT * FROM observers QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY batch_id DESC, line_no DESC) = 1)"""

YEARLY_GROUP_DIVERSITY_SQL = f"""WITH {_LATEST},
dated AS (
  SELECT o.user_id, CAST(year(day) AS INT) AS year, o.taxon_id, t.iconic_taxon_name
  FROM latest o LEFT JOIN latest_taxa t ON o.taxon_id = t.taxon_id WHERE o.user_id IS NOT NULL AND day IS NOT NULL),
shares AS (
  SELECT user_id, year, COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY user_id, year) AS p
  FROM dated WHERE iconic_taxon_name IS NOT NULL GROUP BY user_id, year, iconic_taxon_name),
indices AS (SELECT user_id, year, abs(SUM(p * ln(p))) AS diversity FROM shares GROUP BY user_id, year)
SELECT user_id, year, COUNT(DISTINCT taxon_id) FILTER (WHERE taxon_id <> 0) AS distinct_taxa, any_value(diversity) AS diversity
FROM dated LEFT JOIN indices USING (user_id, year) GROUP BY user_id, year"""

IDENTIFIER_AGREEMENT_SQL = f"""WITH {_LATEST},
given AS (
  SELECT user_id, taxon_id, unnest(from_json(json_extract(raw_json, '$.identifications'),
    '[{{"current": "BOOLEAN", "taxon_id": "BIGINT", "user": {{"id": "BIGINT"}}}}]')) AS i
  FROM latest WHERE user_id IS NOT NULL AND taxon_id <> 0)
SELECT i.user.id AS identifier_id, iconic_taxon_name, COUNT(*) AS n_identifications,
  COUNT(*) FILTER (WHERE i.taxon_id = g.taxon_id) AS n_agreeing,
  100.0 * COUNT(*) FILTER (WHERE i.taxon_id = g.taxon_id) / COUNT(*) AS agreement_pct
FROM given g LEFT JOIN latest_taxa t ON g.taxon_id = t.taxon_id
WHERE i.current AND i.taxon_id IS NOT NULL AND i.user.id <> user_id GROUP BY 1, 2"""

IDENTIFICATION_CHANGES_SQL = f"""WITH {_LATEST},
copies AS (
  SELECT batch_id, observation_id, CAST(CAST(taxon_id AS DECIMAL(38, 0)) AS BIGINT) AS taxon_id
  FROM observations QUALIFY row_number() OVER (PARTITION BY batch_id, observation_id ORDER BY line_no DESC) = 1),
compared AS (
  SELECT *, lag(taxon_id) OVER w AS old_taxon_id, row_number() OVER w AS copy
  FROM copies WINDOW w AS (PARTITION BY observation_id ORDER BY batch_id))
SELECT c.batch_id, observation_id, old_taxon_id, c.taxon_id AS new_taxon_id, o.iconic_taxon_name, n.iconic_taxon_name
FROM compared c LEFT JOIN latest_taxa o ON o.taxon_id = old_taxon_id LEFT JOIN latest_taxa n ON n.taxon_id = c.taxon_id
WHERE copy > 1 AND old_taxon_id IS DISTINCT FROM c.taxon_id"""

TAXA_HISTORY_SQL = """WITH once AS (
  SELECT * FROM taxa QUALIFY row_number() OVER (PARTITION BY taxon_id, batch_id ORDER BY line_no DESC) = 1),
begun AS (
  SELECT * FROM once WINDOW w AS (PARTITION BY taxon_id ORDER BY batch_id)
  QUALIFY row_number() OVER w = 1 OR name IS DISTINCT FROM lag(name) OVER w OR rank IS DISTINCT FROM lag(rank) OVER w
    OR iconic_taxon_name IS DISTINCT FROM lag(iconic_taxon_name) OVER w)
SELECT taxon_id, row_number() OVER w AS version, name, rank, iconic_taxon_name, batch_id, lead(batch_id) OVER w
FROM begun WINDOW w AS (PARTITION BY taxon_id ORDER BY batch_id)"""

PLACE_CHECKLISTS_SQL = f"""WITH {_LATEST},
placed AS (
  SELECT unnest(list_distinct(from_json(json_extract(raw_json, '$.place_ids'), '["BIGINT"]'))) AS place_id, taxon_id, user_id, day
  FROM latest WHERE taxon_id <> 0)
SELECT place_id, p.taxon_id, any_value(name), COUNT(*), COUNT(DISTINCT user_id), MIN(day), MAX(day)
FROM placed p LEFT JOIN latest_taxa t ON p.taxon_id = t.taxon_id WHERE place_id IS NOT NULL GROUP BY place_id, p.taxon_id"""

MAP_TILES_SQL = f"""WITH {_LATEST},
located AS (
  SELECT zoom, pow(2, zoom) AS n, longitude AS lon, radians(latitude) AS lat, iconic_taxon_name
  FROM latest o LEFT JOIN latest_taxa t ON o.taxon_id = t.taxon_id, range(11) zooms(zoom)
  WHERE longitude BETWEEN -180 AND 180 AND latitude BETWEEN -85.0511 AND 85.0511)
SELECT zoom, least(floor(n * (lon + 180) / 360), n - 1)::INT AS x,
  floor(n * (1 - ln(tan(lat) + 1 / cos(lat)) / pi()) / 2)::INT AS y, iconic_taxon_name, COUNT(*)
FROM located GROUP BY ALL"""

OCCURRENCE_EXPORT_SQL = f"""WITH {_LATEST}
SELECT observation_id, raw_json ->> '$.uri', 'HumanObservation', day, t.name, t.rank, u.login,
  CASE WHEN longitude IS NOT NULL THEN latitude END, CASE WHEN latitude IS NOT NULL THEN longitude END,
  CAST(raw_json ->> '$.positional_accuracy' AS BIGINT), raw_json ->> '$.quality_grade'
FROM latest o JOIN latest_taxa t ON o.taxon_id = t.taxon_id LEFT JOIN latest_users u ON o.user_id = u.user_id
WHERE day IS NOT NULL"""

TARGET_TAXA_SQL = f"""WITH {_LATEST},
seen AS (
  SELECT observation_id, user_id, taxon_id, from_json(json_extract(raw_json, '$.place_ids'), '["BIGINT"]') AS places
  FROM latest WHERE user_id IS NOT NULL AND taxon_id <> 0),
placed AS (SELECT * EXCLUDE (places), unnest(places) AS place_id FROM seen),
visited AS (SELECT DISTINCT user_id, place_id FROM placed),
candidates AS (
  SELECT v.user_id, p.taxon_id, COUNT(DISTINCT observation_id) AS n
  FROM visited v JOIN placed p ON v.place_id = p.place_id AND v.user_id <> p.user_id
  WHERE (v.user_id, p.taxon_id) NOT IN (SELECT (user_id, taxon_id) FROM seen) GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, taxon_id) AS position FROM candidates)
SELECT user_id, position, r.taxon_id, name, n FROM ranked r LEFT JOIN latest_taxa t ON r.taxon_id = t.taxon_id WHERE position <= 10"""
