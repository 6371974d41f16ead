WITH RECURSIVE links AS MATERIALIZED (
    SELECT unnest([record_no, other_no]) AS record_no, unnest([other_no, record_no]) AS neighbour
    FROM ({{near_pairs}})
    WHERE is_alike
), reached(record_no, origin) AS (
    SELECT record_no, record_no FROM links GROUP BY record_no HAVING record_no = min(neighbour)
    UNION
    SELECT neighbour, origin FROM reached JOIN links USING (record_no)
), members AS (
    SELECT record_no, min(origin) AS chain_id FROM reached GROUP BY record_no
)
SELECT record_no, severity, chain_id, count(*) OVER series AS chain_size,
       min(start_ts) OVER series AS chain_start, max(start_ts) OVER series AS chain_end
FROM members JOIN ({{located}}) USING (record_no)
WINDOW series AS (PARTITION BY chain_id)
QUALIFY chain_size >= 2
