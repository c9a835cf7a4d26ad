-- Twenty procedures with the highest charges over ninety days.
WITH p AS (SELECT DISTINCT ON (procedure_event_id) * FROM procedures
           WHERE actual_datetime >= TIMESTAMP '2025-10-02 00:00:00'),
g AS (SELECT c.procedure_id, c.procedure_name, c.procedure_type, count(*) AS n,
             sum(CAST(round(CAST(p.procedure_charges AS DECIMAL(18, 4)), 2) * 100 AS BIGINT)) AS cents,
             count(p.procedure_charges) AS cc, sum(p.duration_minutes) AS mins,
             count(p.duration_minutes) AS mc
      FROM p JOIN procedure_catalog c ON c.procedure_id = p.procedure_id GROUP BY 1, 2, 3)
SELECT procedure_id, procedure_name, procedure_type, n AS performed,
       CAST(cents / 100 AS DECIMAL(22, 2)) AS total_charges,
       CASE WHEN cc > 0 THEN CAST(sign(cents) * ((2 * abs(cents) + cc) // (2 * cc)) / 100 AS DECIMAL(14, 2)) END
         AS avg_charge,
       CASE WHEN mc > 0 THEN CAST(sign(mins) * ((2 * abs(mins) + mc) // (2 * mc)) AS DOUBLE) END
         AS avg_duration
FROM g ORDER BY cents DESC NULLS LAST, procedure_id LIMIT 20
