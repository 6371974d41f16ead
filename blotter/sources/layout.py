"""Column definitions for raw incident records from the source system."""

# Maps each raw column to its source system header, in the usual column order.
HEADERS = {
    "incident_id": "Incident ID",
    "dispatch_date_time": "Dispatch Date / Time",
    "start_date_time": "Start_Date_Time",
    "end_date_time": "End_Date_Time",
    "crime_name1": "Crime Name1",
    "city": "City",
    "state": "State",
    "latitude": "Latitude",
    "longitude": "Longitude",
    "place": "Place",
    "block_address": "Block Address",
    "remarks": "Remarks",
}
OPTIONAL_COLUMNS = ("crime_name1", "place", "block_address", "remarks")
REQUIRED_COLUMNS = tuple(column for column in HEADERS if column not in OPTIONAL_COLUMNS)
