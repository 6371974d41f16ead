WITH written AS (
    UNPIVOT (SELECT batch_no, dispatch_date_time, start_date_time, end_date_time
             FROM ({{export_text}}))
    ON COLUMNS(* EXCLUDE batch_no) INTO NAME column_name VALUE value
), dates AS (
    SELECT batch_no, column_name,
           regexp_extract(value, '^(\d+/\d+/\d+|\d+\.\d+\.\d+|\d+-\d+-\d+)([ T]|$)', 1) AS text,
           nullif(regexp_extract(text, '\D'), '') AS separator,
           regexp_replace(text, '\D', '/', 'g') AS slashed
    FROM written
), counts AS (
    SELECT batch_no, column_name, separator, count(*) AS input_values, name, preference,
           count(*) FILTER (regexp_full_match(slashed, shape) AND NOT contains(slashed, '0000')
               AND try_cast(regexp_replace(slashed, shape, year_first) AS DATE) IS NOT NULL) AS n
    FROM dates, (VALUES (1, 'MDY', '^(\d\d?)/(\d\d?)/(\d{4})$', '\3-\1-\2'),
                        (2, 'DMY', '^(\d\d?)/(\d\d?)/(\d{4})$', '\3-\2-\1'),
                        (3, 'YMD', '^(\d{4})/(\d\d?)/(\d\d?)$', '\1-\2-\3')
                ) AS orders(preference, name, shape, year_first)
    GROUP BY ALL
)
SELECT batch_no, column_name, separator, input_values,
       if(max(n) > 0, first(name ORDER BY n DESC, preference), NULL) AS field_order,
       max(n) AS readable_values,
       max(n) > 0 AND list(n ORDER BY n DESC)[2] = max(n) AS ambiguous
FROM counts
GROUP BY batch_no, column_name, separator, input_values
