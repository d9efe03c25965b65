-- Tax lots of borough BK with a shape.
SELECT * FROM tax_lots WHERE borough = 'BK' AND geom IS NOT NULL
