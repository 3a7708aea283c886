-- User days with two or more daily profile rows.
WITH daily AS (
  WITH versions AS (
    SELECT h.*,
           CASE WHEN h.version = 1 THEN CAST(h.created_at AT TIME ZONE 'UTC' AS DATE)
                ELSE CAST(h.updated_at AT TIME ZONE 'UTC' AS DATE) END AS start_date,
           COALESCE(
             CAST(LEAD(h.updated_at) OVER (
                    PARTITION BY h.region, h.user_id
                    ORDER BY h.version, h.loaded_at NULLS FIRST, h.updated_at NULLS FIRST, h.created_at NULLS FIRST,
                             h.aspired_speciality_id NULLS FIRST, h.occupation_id NULLS FIRST,
                             h.study_objective_id NULLS FIRST, h.stage NULLS FIRST, h.profession NULLS FIRST,
                             h.occupation_text NULLS FIRST, h.exam_id NULLS FIRST, h.preclinical_exam_id NULLS FIRST,
                             h.graduation_year NULLS FIRST, h.profession_country_id NULLS FIRST)
                  AT TIME ZONE 'UTC' AS DATE) - 1,
             DATE '$as_of') AS end_date
    FROM profile_history h
    JOIN user_accounts u ON u.region = h.region AND u.id = h.user_id
    WHERE h.user_id NOT IN (23560, 107297, 125100)
  )
  SELECT v.region || '_' || CAST(v.user_id AS VARCHAR) AS user_guid,
         v.region,
         v.user_id,
         CAST(d.date AS DATE) AS date,
         so.label AS study_objective,
         v.stage,
         v.profession,
         sp.name AS speciality,
         sp.speciality_group,
         oc.name AS occupation_name,
         oc.label AS occupation_label,
         v.occupation_text
  FROM versions v
  LEFT JOIN speciality sp ON sp.region = v.region AND sp.id = v.aspired_speciality_id
  LEFT JOIN occupation oc ON oc.region = v.region AND oc.id = v.occupation_id
  LEFT JOIN study_objective so ON so.region = v.region AND so.id = v.study_objective_id
  CROSS JOIN UNNEST(generate_series(CAST(v.start_date AS TIMESTAMP), CAST(v.end_date AS TIMESTAMP), INTERVAL 1 DAY)) AS d(date)
  WHERE v.start_date <= v.end_date
)
SELECT user_guid, date, COUNT(*) AS rows
FROM daily GROUP BY user_guid, date HAVING COUNT(*) > 1
