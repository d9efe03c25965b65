-- Adjusted residential floor area of each lot.
SELECT lot_id, CAST(CASE
  WHEN res_area = 0 AND units_res IS NOT NULL AND units_res <> 0
    THEN bldg_area * units_res / nullif(units_total, 0) + res_area
  WHEN res_area > 0 THEN res_area
  ELSE 0 END AS DOUBLE) AS ara
FROM tax_lots
