SELECT row_no, start_ts, end_ts, date_valid FROM ({{export_rows}})
