-- The list of a raw row's dispatch, start and end as times.
list_transform([dispatch_date_time, start_date_time, end_date_time], lambda t: CASE
    WHEN regexp_full_match(t, '\d\d?/\d\d?/\d{4} \d\d?:\d\d:\d\d [AP]M')
        THEN try_strptime(t, '%m/%d/%Y %I:%M:%S %p')
    WHEN regexp_full_match(t, '\d\d?/\d\d?/\d{4}( \d\d?:\d\d(:\d\d)?)?')
        THEN try_strptime(t, ['%m/%d/%Y %H:%M:%S', '%m/%d/%Y %H:%M', '%m/%d/%Y'])
    WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d(\.\d+)?)?')
        THEN try_strptime(replace(t[1:19], 'T', ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d'])
END)
