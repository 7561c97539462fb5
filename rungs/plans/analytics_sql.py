"""Reference SQL for the reports and checks, used to test them (DuckDB)."""

from rungs.plans.warehouse_sql import (
    CURRENT_CATALOG_CTE,
    VALID_LOADS_CTE,
)

DEFINING_CTE = VALID_LOADS_CTE + """,
latest AS (SELECT period, max(load_id) AS load_id FROM vl GROUP BY period),
d AS (SELECT s.* FROM capability_stage s JOIN latest l
      ON s.period = l.period AND s.load_id = l.load_id)"""

CHAPTER_CAPABILITY_LEVELS_SQL = "WITH " + DEFINING_CTE + """
SELECT period, chapter, capability, count(*) AS ratings, count(DISTINCT person_id) AS persons,
       avg(level) AS mean_level
FROM d WHERE chapter IS NOT NULL AND capability IS NOT NULL AND level BETWEEN 0 AND 5
GROUP BY period, chapter, capability"""

RATER_WORKLOAD_SQL = "WITH " + DEFINING_CTE + """
SELECT period, rater_id, count(*) AS ratings, count(DISTINCT person_id) AS persons,
       count(*) FILTER (WHERE person_id = rater_id) AS self_ratings
FROM d WHERE chapter IS NOT NULL AND capability IS NOT NULL AND rater_id IS NOT NULL
GROUP BY period, rater_id"""

SELF_VS_PEER_GAP_SQL = """
SELECT load_id, person_id, capability,
       avg(level) FILTER (WHERE rater_id = person_id) AS self_level,
       avg(level) FILTER (WHERE rater_id <> person_id) AS peer_mean,
       avg(level) FILTER (WHERE rater_id = person_id)
         - avg(level) FILTER (WHERE rater_id <> person_id) AS gap
FROM capability_stage
WHERE person_id IS NOT NULL AND rater_id IS NOT NULL AND capability IS NOT NULL
  AND level BETWEEN 0 AND 5
GROUP BY load_id, person_id, capability
HAVING count(*) FILTER (WHERE rater_id = person_id) > 0
   AND count(*) FILTER (WHERE rater_id <> person_id) > 0"""

RATER_AGREEMENT_SQL = """
SELECT load_id, person_id, capability, count(DISTINCT rater_id) AS raters,
       min(level) AS min_level, max(level) AS max_level, max(level) - min(level) AS spread
FROM capability_stage
WHERE person_id IS NOT NULL AND rater_id IS NOT NULL AND capability IS NOT NULL
  AND level BETWEEN 0 AND 5
GROUP BY load_id, person_id, capability HAVING count(DISTINCT rater_id) >= 2"""

MULTI_ROLE_PEOPLE_SQL = """
SELECT load_id, person_id, count(DISTINCT (role, chapter)) AS pairs,
       count(DISTINCT role) AS roles, count(DISTINCT chapter) AS chapters
FROM capability_stage
WHERE person_id IS NOT NULL AND role IS NOT NULL AND chapter IS NOT NULL
GROUP BY load_id, person_id HAVING count(DISTINCT (role, chapter)) >= 2"""

UNRATED_REQUIRED_CAPABILITIES_SQL = "WITH " + CURRENT_CATALOG_CTE + """,
p AS (SELECT DISTINCT load_id, person_id, chapter, role FROM capability_stage
      WHERE load_id IS NOT NULL AND person_id IS NOT NULL AND chapter IS NOT NULL
        AND role IS NOT NULL),
req AS (SELECT chapter, role, capability, min(category) AS category FROM now
        WHERE capability IS NOT NULL GROUP BY chapter, role, capability)
SELECT p.load_id, p.person_id, p.chapter, p.role, req.capability, req.category
FROM p JOIN req ON p.chapter = req.chapter AND p.role = req.role
WHERE NOT EXISTS (SELECT 1 FROM capability_stage s
                  WHERE s.load_id = p.load_id AND s.person_id = p.person_id
                    AND s.chapter = p.chapter AND s.role = p.role
                    AND s.capability = req.capability)"""

UNKNOWN_NAMES_REPORT_SQL = """
SELECT 'capability_stage' AS table_name, 'chapter' AS column_name, chapter AS value,
       count(*) AS rows, count(DISTINCT load_id) AS loads
FROM capability_stage WHERE chapter IS NOT NULL
  AND chapter NOT IN (SELECT description FROM chapter_dim) GROUP BY chapter
UNION ALL
SELECT 'capability_stage', 'capability', capability, count(*), count(DISTINCT load_id)
FROM capability_stage WHERE capability IS NOT NULL
  AND capability NOT IN (SELECT description FROM capability_dim) GROUP BY capability
UNION ALL
SELECT 'behaviour_stage', 'chapter', chapter, count(*), count(DISTINCT load_id)
FROM behaviour_stage WHERE chapter IS NOT NULL
  AND chapter NOT IN (SELECT description FROM chapter_dim) GROUP BY chapter
UNION ALL
SELECT 'behaviour_stage', 'behaviour', behaviour, count(*), count(DISTINCT load_id)
FROM behaviour_stage WHERE behaviour IS NOT NULL
  AND behaviour NOT IN (SELECT description FROM behaviour_dim) GROUP BY behaviour"""

CATALOG_CONFLICTS_SQL = """
SELECT chapter_key, role, capability_key, count(*) AS rows,
       count(DISTINCT category) AS categories
FROM capability_catalog WHERE valid_to IS NULL
GROUP BY chapter_key, role, capability_key HAVING count(*) >= 2"""

DUPLICATE_STAGE_ROWS_SQL = """
SELECT load_id, person_id, rater_id, capability, level, copies FROM (
  SELECT load_id, period, person_id, role, rater_id, rater_role, chapter, capability, level,
         knowledge_flag, rater_comment, count(*) AS copies
  FROM capability_stage GROUP BY ALL HAVING count(*) >= 2)"""

STAGE_QUARANTINE_SQL = """
SELECT * FROM (
  SELECT load_id, period, person_id, chapter, capability, level,
    CASE
      WHEN person_id IS NULL THEN 'null_person'
      WHEN period IS NULL THEN 'null_period'
      WHEN level IS NULL THEN 'null_level'
      WHEN level < 0 OR level > 5 THEN 'level_range'
      WHEN chapter IS NULL OR chapter NOT IN (SELECT description FROM chapter_dim)
        THEN 'unknown_chapter'
      WHEN capability IS NULL OR capability NOT IN (SELECT description FROM capability_dim)
        THEN 'unknown_capability'
    END AS reason
  FROM capability_stage) WHERE reason IS NOT NULL"""

APPROX_TOP_RATERS_SQL = """
SELECT period, rater_id, share FROM (
  SELECT period, rater_id,
         count(*) / sum(count(*)) OVER (PARTITION BY period) AS share
  FROM capability_stage WHERE period IS NOT NULL AND rater_id IS NOT NULL
  GROUP BY period, rater_id) WHERE share >= 0.01"""

# Brute-force reachability: every node paired with every node it can reach.
RATER_NETWORK_COMPONENTS_SQL = """
WITH RECURSIVE
pairs AS (SELECT person_id AS a, rater_id AS b FROM capability_stage
          WHERE person_id IS NOT NULL AND rater_id IS NOT NULL
          UNION SELECT person_id, rater_id FROM behaviour_stage
          WHERE person_id IS NOT NULL AND rater_id IS NOT NULL),
e AS (SELECT a, b FROM pairs UNION SELECT b, a FROM pairs),
nodes AS (SELECT person_id AS id FROM capability_stage WHERE person_id IS NOT NULL
          UNION SELECT rater_id FROM capability_stage WHERE rater_id IS NOT NULL
          UNION SELECT person_id FROM behaviour_stage WHERE person_id IS NOT NULL
          UNION SELECT rater_id FROM behaviour_stage WHERE rater_id IS NOT NULL),
reach(src, dst) AS (SELECT id, id FROM nodes
                    UNION SELECT r.src, e.b FROM reach r JOIN e ON r.dst = e.a),
comp AS (SELECT src AS node_id, min(dst) AS component FROM reach GROUP BY src)
SELECT node_id, component, count(*) OVER (PARTITION BY component) AS size FROM comp"""
