-- Silver lab results: numbers read from text, and the stored flag checked against the limits.
WITH parts AS (
  SELECT DISTINCT ON (lab_id) lab_id, admission_id, test_name, upper(trim(abnormal_flag)) AS stored_flag,
         regexp_extract(trim(test_value), '^([<>]?)(-?[0-9]+([.,][0-9]+)?)$', ['sign', 'number']) AS v,
         regexp_extract(reference_range, '^(-?[0-9]+([.,][0-9]+)?)-(-?[0-9]+([.,][0-9]+)?)', ['low', 'x', 'high']) AS r,
         regexp_extract(reference_range, '^<(-?[0-9]+([.,][0-9]+)?)', 1) AS below,
         regexp_extract(reference_range, '^>(-?[0-9]+([.,][0-9]+)?)', 1) AS above
  FROM lab_results),
numbers AS (
  SELECT lab_id, admission_id, test_name, nullif(v.sign, '') AS comparator,
         CAST(nullif(replace(v.number, ',', '.'), '') AS DOUBLE) AS value,
         CAST(nullif(replace(coalesce(nullif(r.low, ''), above), ',', '.'), '') AS DOUBLE) AS range_low,
         CAST(nullif(replace(coalesce(nullif(r.high, ''), below), ',', '.'), '') AS DOUBLE) AS range_high, stored_flag
  FROM parts),
flagged AS (
  SELECT *, CASE WHEN value IS NULL OR comparator IS NOT NULL OR (range_low IS NULL AND range_high IS NULL) THEN NULL
                 WHEN range_high IS NULL THEN CASE WHEN value <= range_low THEN 'Low' ELSE 'Normal' END
                 WHEN range_low IS NULL THEN CASE WHEN value >= range_high THEN 'High' ELSE 'Normal' END
                 WHEN value < range_low THEN 'Low' WHEN value > range_high THEN 'High' ELSE 'Normal' END AS flag
  FROM numbers)
SELECT lab_id, admission_id, test_name, comparator, value, range_low, range_high, flag, stored_flag,
       CASE WHEN flag IS NULL OR stored_flag IS NULL THEN NULL
            ELSE upper(flag) = stored_flag OR (stored_flag = 'CRITICAL' AND flag IN ('Low', 'High')) END AS agrees
FROM flagged
