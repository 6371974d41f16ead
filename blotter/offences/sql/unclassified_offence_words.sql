WITH words AS (
    SELECT lower(crime_name1) AS name, severity = 'UNKNOWN' AS is_unknown,
           unnest(list_distinct(regexp_extract_all(lower(crime_name1), '\pL+'))) AS word
    FROM ({{labelled}})
), weighed AS (
    SELECT *, count(*) OVER (PARTITION BY word, name) AS uses FROM words
)
SELECT word, count(*) FILTER (is_unknown) AS unknown_incidents,
       count(*) FILTER (NOT is_unknown) AS classified_incidents,
       first(name ORDER BY uses DESC, name) FILTER (is_unknown) AS top_name
FROM weighed
GROUP BY word
HAVING unknown_incidents > 0
