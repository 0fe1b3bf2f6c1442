-- The first candidate of each geocoding request.
SELECT request_id, query, cand_pos, name, country, coord.lat AS lat, coord.lon AS lon
FROM (@candidates@) WHERE cand_pos = 0
