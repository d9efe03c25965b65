-- Shoelace area of each parcel (shells minus holes, over parts) in acres.
SELECT parcel_id,
  coalesce(list_sum(list_transform(geom.parts, lambda p:
    abs(coalesce(list_sum(list_transform(range(1, len(p[1])), lambda i: p[1][i].x * p[1][i + 1].y - p[1][i + 1].x * p[1][i].y)), 0))
    - coalesce(list_sum(list_transform(p[2:], lambda h: abs(coalesce(list_sum(list_transform(range(1, len(h)), lambda i: h[i].x * h[i + 1].y - h[i + 1].x * h[i].y)), 0)))), 0)
  )), 0) / 2 / 43560.0 AS acres
FROM parcels
