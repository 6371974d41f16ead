-- Each archived file with its records, header first, each a list of its fields.
SELECT file_no, csv_text, list_transform(
    regexp_extract_all(ltrim(csv_text, chr(65279)), '(?:"[^"]*"|[^"\r\n])+'),
    lambda record: list_transform(
        regexp_extract_all(record || ',', '((?:"[^"]*"|[^",])*),', 1),
        lambda field: if(field[1] = '"', replace(field[2:-2], '""', '"'), field))) AS records
FROM export_files
