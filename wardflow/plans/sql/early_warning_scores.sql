-- National Early Warning Score of every vital-signs reading, gaps filled from earlier readings.
WITH readings AS (
  SELECT DISTINCT ON (vital_id) vital_id, admission_id, recorded_datetime, consciousness_level,
         CASE WHEN respiratory_rate BETWEEN 8 AND 40 THEN respiratory_rate END AS rr,
         CASE WHEN oxygen_saturation BETWEEN 70 AND 100 THEN oxygen_saturation END AS sat,
         CASE WHEN blood_pressure_systolic BETWEEN 70 AND 250 THEN blood_pressure_systolic END AS sys,
         CASE WHEN heart_rate BETWEEN 30 AND 200 THEN heart_rate END AS hr,
         round(CAST(CASE WHEN temperature BETWEEN 32.0 AND 43.0 THEN temperature END AS DECIMAL(18, 6)), 1) AS temp
  FROM vitals WHERE recorded_datetime IS NOT NULL),
filled AS (
  SELECT vital_id, admission_id, recorded_datetime,
         last_value(rr IGNORE NULLS) OVER w AS rr, last_value(sat IGNORE NULLS) OVER w AS sat,
         last_value(sys IGNORE NULLS) OVER w AS sys, last_value(hr IGNORE NULLS) OVER w AS hr,
         last_value(temp IGNORE NULLS) OVER w AS temp,
         last_value(consciousness_level IGNORE NULLS) OVER w AS mind
  FROM readings
  WINDOW w AS (PARTITION BY admission_id ORDER BY recorded_datetime, vital_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
scored AS (
  SELECT *, [CASE WHEN rr <= 8 THEN 3 WHEN rr <= 11 THEN 1 WHEN rr <= 20 THEN 0 WHEN rr <= 24 THEN 2 WHEN rr > 24 THEN 3 END,
             CASE WHEN sat <= 91 THEN 3 WHEN sat <= 93 THEN 2 WHEN sat <= 95 THEN 1 WHEN sat > 95 THEN 0 END,
             CASE WHEN sys <= 90 THEN 3 WHEN sys <= 100 THEN 2 WHEN sys <= 110 THEN 1 WHEN sys <= 219 THEN 0 WHEN sys > 219 THEN 3 END,
             CASE WHEN hr <= 40 THEN 3 WHEN hr <= 50 THEN 1 WHEN hr <= 90 THEN 0 WHEN hr <= 110 THEN 1 WHEN hr <= 130 THEN 2 WHEN hr > 130 THEN 3 END,
             CASE WHEN temp <= 35.0 THEN 3 WHEN temp <= 36.0 THEN 1 WHEN temp <= 38.0 THEN 0 WHEN temp <= 39.0 THEN 1 WHEN temp > 39.0 THEN 2 END,
             CASE WHEN upper(trim(mind)) = 'ALERT' THEN 0 WHEN mind IS NOT NULL THEN 3 END] AS p
  FROM filled),
summed AS (
  SELECT *, CAST(p[1] + p[2] + p[3] + p[4] + p[5] + p[6] AS INTEGER) AS score FROM scored)
SELECT vital_id, admission_id, recorded_datetime, score,
       CASE WHEN score >= 7 THEN 'high' WHEN score >= 5 THEN 'medium'
            WHEN score IS NOT NULL AND list_max(p) = 3 THEN 'low-medium' WHEN score IS NOT NULL THEN 'low' END AS risk
FROM summed
