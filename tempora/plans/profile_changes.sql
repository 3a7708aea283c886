-- Fields each version changed against the user's previous version.
SELECT region, user_id, version, updated_at,
       CASE WHEN ROW_NUMBER() OVER w = 1 THEN NULL
            ELSE list_filter([
           CASE WHEN aspired_speciality_id IS DISTINCT FROM LAG(aspired_speciality_id) OVER w THEN 'aspired_speciality_id' END,
           CASE WHEN occupation_id IS DISTINCT FROM LAG(occupation_id) OVER w THEN 'occupation_id' END,
           CASE WHEN study_objective_id IS DISTINCT FROM LAG(study_objective_id) OVER w THEN 'study_objective_id' END,
           CASE WHEN stage IS DISTINCT FROM LAG(stage) OVER w THEN 'stage' END,
           CASE WHEN profession IS DISTINCT FROM LAG(profession) OVER w THEN 'profession' END,
           CASE WHEN occupation_text IS DISTINCT FROM LAG(occupation_text) OVER w THEN 'occupation_text' END,
           CASE WHEN exam_id IS DISTINCT FROM LAG(exam_id) OVER w THEN 'exam_id' END,
           CASE WHEN preclinical_exam_id IS DISTINCT FROM LAG(preclinical_exam_id) OVER w THEN 'preclinical_exam_id' END,
           CASE WHEN graduation_year IS DISTINCT FROM LAG(graduation_year) OVER w THEN 'graduation_year' END,
           CASE WHEN profession_country_id IS DISTINCT FROM LAG(profession_country_id) OVER w THEN 'profession_country_id' END
       ], lambda x: x IS NOT NULL) END AS changed
FROM profile_history
WINDOW w AS (PARTITION BY region, user_id ORDER BY version, loaded_at NULLS FIRST, updated_at NULLS FIRST, created_at NULLS FIRST, aspired_speciality_id NULLS FIRST, occupation_id NULLS FIRST, study_objective_id NULLS FIRST, stage NULLS FIRST, profession NULLS FIRST, occupation_text NULLS FIRST, exam_id NULLS FIRST, preclinical_exam_id NULLS FIRST, graduation_year NULLS FIRST, profession_country_id NULLS FIRST)
