CASE WHEN city = '' THEN '' ELSE array_to_string(list_transform(
    regexp_extract_all(city, '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'),
    lambda run: upper(run[1]) || lower(run[2:])), '') END
