-- The labelled incidents that were dispatched at or after their start.
SELECT *, (epoch_us(dispatch_ts) - epoch_us(start_ts)) // 1000000 AS delay_seconds
FROM ({{labelled}})
WHERE dispatch_ts >= start_ts
