SELECT version_id, row_number() OVER (ORDER BY version_id DESC)::INT AS list_pos,
       created_at, run_kind, note
FROM analysis_version
QUALIFY list_pos <= 10
