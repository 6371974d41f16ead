"""Data dictionary with column descriptions for the incident tables."""

COLUMN_DESCRIPTIONS = {
    "record_no": "Unique number that the row was given when it was loaded.",
    "incident_id": "The source system's id of the incident, as exact text; may be missing.",
    "dispatch_ts": "Wall-clock time at which a unit was sent; null if missing or unreadable.",
    "start_ts": "Wall-clock time at which the offence began; null if missing or unreadable.",
    "end_ts": "Wall-clock time at which the offence ended; null if missing or unreadable.",
    "crime_name1": "Name of the offence as delivered, from which its severity is judged.",
    "city": "City, trimmed and in title case; Unknown if missing, empty if only white space.",
    "state": "State as delivered; MD if missing.",
    "latitude": "Degrees north, not checked for range; null if there is no position.",
    "longitude": "Degrees east, not checked for range; null if there is no position.",
    "place": "Kind of premises at which the offence happened.",
    "block_address": "Street block, which is meaningful only together with the city.",
    "remarks": "Free text from the report.",
    "date_valid": "True if both start and end are known and the end is not before the start.",
    "start_year": "Year of the start, by which the table is partitioned; null without a start.",
    "loaded_at": "Wall-clock time of the load that added the row.",
    "load_id": "The job or run that added the row; null if it was taken over from an older table.",
    "batch_no": "The delivery of the export that held the row; null for rows from elsewhere.",
    "row_no": "The row's position in the export; null for rows from elsewhere.",
    "file": "Address of the CSV file that held the row; null for rows from elsewhere.",
    "file_no": "The number that starts the name of that file, if any.",
}
