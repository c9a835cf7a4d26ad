-- One row per bed with running ids and ward-derived numbers.
WITH beds AS (SELECT w.ward_id, w.ward_name,
                sum(greatest(w.bed_capacity, 0)) OVER (ORDER BY w.ward_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS off,
                w.bed_capacity FROM wards w),
bed AS (SELECT CAST(coalesce(off, 0) + n AS BIGINT) AS bed_id, ward_id,
               upper(substr(ward_name, 1, 3)) || '-' || lpad(CAST(n AS VARCHAR), 3, '0') AS bed_number,
               ward_name
        FROM beds, range(1, greatest(bed_capacity, 0) + 1) t(n))
SELECT bed.bed_id, bed.ward_id, bed.bed_number,
       CASE WHEN bed.ward_name LIKE '%ICU%' THEN 'ICU' ELSE 'Standard' END AS bed_type,
       bed.ward_name LIKE '%ICU%' AS has_ventilator, true AS has_monitor, true AS is_available
FROM bed
