SELECT * FROM crime_incidents
