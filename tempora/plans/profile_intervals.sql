-- Validity interval of every profile version of known users.
SELECT h.region, h.user_id, h.version, h.updated_at,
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
         DATE '$as_of') AS end_date,
       h.aspired_speciality_id, h.occupation_id, h.study_objective_id, h.stage, h.profession, h.occupation_text
FROM profile_history h
WHERE EXISTS (SELECT 1 FROM user_accounts u WHERE u.region = h.region AND u.id = h.user_id)
  AND h.user_id NOT IN (23560, 107297, 125100)
