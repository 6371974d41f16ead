-- DuckDB's edit distance counts bytes, so each pair is first spelt in single-byte letters.
WITH unlisted AS (
    SELECT city, count(*) AS incidents
    FROM crime_incidents ANTI JOIN cities USING (city)
    WHERE city NOT IN ('Unknown', '')
    GROUP BY city
), distances AS (
    SELECT unlisted.city, cities.city AS suggested_city,
           list_distinct(split(lower(unlisted.city || cities.city), '')) AS letters,
           array_to_string(letters, '') AS wide,
           array_to_string([chr(i::INT) FOR i IN range(1, len(letters) + 1)], '') AS narrow,
           levenshtein(translate(lower(unlisted.city), wide, narrow),
                       translate(lower(cities.city), wide, narrow))::INT AS edits
    FROM unlisted, cities
), closest AS (
    SELECT * FROM distances
    WHERE edits <= 2
    QUALIFY row_number() OVER (PARTITION BY city ORDER BY edits, suggested_city) = 1
)
SELECT city, incidents, suggested_city, edits FROM unlisted LEFT JOIN closest USING (city)
