-- Date and calendar semester of every exam.
WITH starts AS (
  SELECT k, CAST(DATE '2000-04-20' + TO_MONTHS(CAST(6 * (k - 1) AS INTEGER)) AS DATE) AS s
  FROM range(1, 63) AS r(k)
),
cal AS (
  SELECT CAST(k AS BIGINT) AS k, s, LEAD(s) OVER (ORDER BY k) - 1 AS e FROM starts
),
exams AS (
  SELECT region, id,
         CASE WHEN year IS NULL OR month IS NULL THEN NULL
              ELSE make_date(CAST(year AS INTEGER), CAST(month AS INTEGER), CAST(COALESCE(day, '15') AS INTEGER)) END AS exam_date
  FROM exam
)
SELECT x.region, x.id, x.exam_date, (SELECT c.k FROM cal c WHERE x.exam_date >= c.s AND x.exam_date < c.e) AS global_semester
FROM exams x
