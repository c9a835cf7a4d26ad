-- Silver daily assessments.
WITH sc AS (
  SELECT activity_id, patient_id, admission_id, activity_date, recorded_by_staff_id, recorded_datetime,
         mobility_score, mobility_notes, self_care_score, breakfast_percent_consumed, lunch_percent_consumed,
         dinner_percent_consumed, feeding_assistance_needed, bathroom_independence, continent_bladder,
         continent_bowel, output_notes, mental_status, mood, pain_level, pain_location,
         pain_management_effectiveness, sleep_quality,
         CAST(round(CAST(sleep_hours AS DECIMAL(18, 6)), 1) AS DECIMAL(4, 1)) AS sleep_hours, comments,
         TIMESTAMP '2026-01-01 00:00:00' AS processed_timestamp
  FROM activities WHERE activity_date IS NOT NULL)
SELECT * FROM sc
