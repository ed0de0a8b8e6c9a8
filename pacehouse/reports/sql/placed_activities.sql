-- The activities with a usable start point.
SELECT * FROM activities WHERE abs(lat) <= 90 AND abs(lng) <= 180 AND NOT (lat = 0 AND lng = 0)
