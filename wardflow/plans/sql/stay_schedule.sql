-- Planned care slots: three dose rounds, four observation rounds, one assessment per stay day.
WITH s AS (
  SELECT * FROM admissions WHERE admission_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY created_at DESC) = 1),
st AS (SELECT * FROM s WHERE admission_datetime IS NOT NULL AND length_of_stay >= 1),
r AS (SELECT * FROM (VALUES ('dose', 0, 0), ('dose', 1, 8), ('dose', 2, 16), ('vital', 0, 0), ('vital', 1, 6),
                            ('vital', 2, 12), ('vital', 3, 18), ('assessment', 0, 0)) r(kind, slot, h))
SELECT st.admission_id, r.kind, CAST(d.day_index AS INTEGER) AS day_index, r.slot,
       st.admission_datetime + to_hours(CAST(d.day_index * 24 + r.h AS BIGINT)) AS slot_time
FROM st, range(0, st.length_of_stay) d(day_index), r
