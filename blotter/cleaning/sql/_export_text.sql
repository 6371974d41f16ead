-- The export with missing values as null.
SELECT row_no, batch_no, received_at,
       CASE WHEN COLUMNS(* EXCLUDE (row_no, batch_no, received_at)) NOT IN ({{missing_tokens}})
            THEN COLUMNS(* EXCLUDE (row_no, batch_no, received_at)) END
FROM incident_export
