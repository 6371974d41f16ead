-- Every row of the export, cleaned and labelled.
WITH raw AS ({{export_text}})
{{cleaned_values}}
