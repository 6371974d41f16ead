-- The list of a raw row's latitude and longitude as numbers.
list_transform([latitude, longitude], lambda t: CASE
    WHEN regexp_full_match(lower(t), ' *[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity) *')
    THEN try_cast(trim(t) AS DOUBLE)
END)
