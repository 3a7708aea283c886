-- Ids used in the change log that their dimension table lacks.
SELECT h.region, 'aspired_speciality_id' AS reference, h.aspired_speciality_id AS id, COUNT(*) AS rows
FROM profile_history h
WHERE h.aspired_speciality_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM speciality d WHERE d.region = h.region AND d.id = h.aspired_speciality_id)
GROUP BY h.region, h.aspired_speciality_id
UNION ALL
SELECT h.region, 'occupation_id' AS reference, h.occupation_id AS id, COUNT(*) AS rows
FROM profile_history h
WHERE h.occupation_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM occupation d WHERE d.region = h.region AND d.id = h.occupation_id)
GROUP BY h.region, h.occupation_id
UNION ALL
SELECT h.region, 'study_objective_id' AS reference, h.study_objective_id AS id, COUNT(*) AS rows
FROM profile_history h
WHERE h.study_objective_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM study_objective d WHERE d.region = h.region AND d.id = h.study_objective_id)
GROUP BY h.region, h.study_objective_id
UNION ALL
SELECT h.region, 'exam_id' AS reference, h.exam_id AS id, COUNT(*) AS rows
FROM profile_history h
WHERE h.exam_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM exam d WHERE d.region = h.region AND d.id = h.exam_id)
GROUP BY h.region, h.exam_id
UNION ALL
SELECT h.region, 'preclinical_exam_id' AS reference, h.preclinical_exam_id AS id, COUNT(*) AS rows
FROM profile_history h
WHERE h.preclinical_exam_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM exam d WHERE d.region = h.region AND d.id = h.preclinical_exam_id)
GROUP BY h.region, h.preclinical_exam_id
