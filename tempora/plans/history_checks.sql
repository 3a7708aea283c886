-- Counts of change-log rows failing each data-quality check.
WITH h AS (SELECT * FROM profile_history),
dup AS (
  SELECT COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM profile_history)) AS n FROM profile_history
),
conflict AS (
  SELECT COALESCE(SUM(rows), 0) AS n FROM (
    SELECT SUM(c) AS rows
    FROM (SELECT *, COUNT(*) AS c FROM profile_history GROUP BY ALL)
    GROUP BY region, user_id, version
    HAVING COUNT(*) > 1
  )
),
ooo AS (
  SELECT COUNT(*) AS n FROM profile_history h
  WHERE EXISTS (SELECT 1 FROM profile_history p
                WHERE p.region = h.region AND p.user_id = h.user_id AND p.version < h.version AND h.updated_at < p.updated_at)
)
SELECT 'null_updated_at' AS "check", (SELECT COUNT(*) FROM h WHERE updated_at IS NULL) AS rows
UNION ALL SELECT 'repeated_row', (SELECT n FROM dup)
UNION ALL SELECT 'conflicting_key', (SELECT n FROM conflict)
UNION ALL SELECT 'out_of_order', (SELECT n FROM ooo)
UNION ALL SELECT 'future', (SELECT COUNT(*) FROM h WHERE CAST(updated_at AT TIME ZONE 'UTC' AS DATE) > DATE '$as_of')
UNION ALL SELECT 'no_account', (SELECT COUNT(*) FROM h WHERE NOT EXISTS (SELECT 1 FROM user_accounts u WHERE u.region = h.region AND u.id = h.user_id))
UNION ALL SELECT 'unknown_occupation', (SELECT COUNT(*) FROM h WHERE (h.occupation_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM occupation d WHERE d.region = h.region AND d.id = h.occupation_id)))
UNION ALL SELECT 'unknown_speciality', (SELECT COUNT(*) FROM h WHERE (h.aspired_speciality_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM speciality d WHERE d.region = h.region AND d.id = h.aspired_speciality_id)))
UNION ALL SELECT 'unknown_study_objective', (SELECT COUNT(*) FROM h WHERE (h.study_objective_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM study_objective d WHERE d.region = h.region AND d.id = h.study_objective_id)))
UNION ALL SELECT 'unknown_exam', (SELECT COUNT(*) FROM h WHERE (h.exam_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM exam d WHERE d.region = h.region AND d.id = h.exam_id)) OR (h.preclinical_exam_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM exam d WHERE d.region = h.region AND d.id = h.preclinical_exam_id)))
