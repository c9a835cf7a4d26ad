-- Latest seven assessments of each stay with recorder and mean meal intake.
WITH st AS (SELECT DISTINCT ON (staff_id) staff_id, first_name || ' ' || last_name AS nm FROM staff),
a AS (SELECT *, CAST(row_number() OVER (PARTITION BY admission_id ORDER BY activity_date DESC,
                                        activity_id DESC) AS INTEGER) AS rank
      FROM (SELECT DISTINCT ON (activity_id) * FROM activities) WHERE activity_date IS NOT NULL),
m AS (SELECT *, coalesce(breakfast_percent_consumed, 0) + coalesce(lunch_percent_consumed, 0)
                + coalesce(dinner_percent_consumed, 0) AS ms,
             (breakfast_percent_consumed IS NOT NULL)::INT + (lunch_percent_consumed IS NOT NULL)::INT
                + (dinner_percent_consumed IS NOT NULL)::INT AS mc
      FROM a WHERE rank <= 7)
SELECT m.admission_id, m.rank, m.activity_id, m.activity_date, m.mobility_score, m.self_care_score,
       m.pain_level, m.mood, m.mental_status, m.comments, st.nm AS recorded_by,
       CASE WHEN mc > 0 THEN CAST(sign(ms) * ((2 * abs(ms) + mc) // (2 * mc)) AS DOUBLE) END AS avg_meal_percent
FROM m LEFT JOIN st ON st.staff_id = m.recorded_by_staff_id
