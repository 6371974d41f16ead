-- The stream ends with the same table as the batch cleaner.
{{clean_incidents}}
