-- The keywords of each built-in severity, from the highest tier to the lowest.
CASE
    WHEN regexp_matches(lower(crime_name1), 'homicide|murder|manslaughter|rape|sexual assault|'
        || 'robbery|armed robbery|aggravated assault|kidnapping|abduction') THEN 'SEVERE'
    WHEN regexp_matches(lower(crime_name1), 'burglary|theft|larceny|auto theft|'
        || 'motor vehicle theft|arson|vandalism|criminal mischief|drug|narcotic|weapon')
        THEN 'MODERATE'
    WHEN regexp_matches(lower(crime_name1), 'trespassing|disorderly conduct|loitering|'
        || 'public intoxication|traffic|driving under the influence|dui|misdemeanor') THEN 'MINOR'
    ELSE 'UNKNOWN'
END
