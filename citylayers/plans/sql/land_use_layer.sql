-- Parcels labelled by land-use code.
SELECT parcel_id,
  CASE land_use_code WHEN 1 THEN 'Residential' WHEN 2 THEN 'Commercial' WHEN 3 THEN 'Industrial'
    WHEN 4 THEN 'Civic/Institution' WHEN 5 THEN 'Transportation' WHEN 6 THEN 'Culture/Amusement'
    WHEN 7 THEN 'Park/Open Space' WHEN 8 THEN 'Water' WHEN 9 THEN 'Vacant' END AS land_use,
  geom
FROM parcels
