-- Passing through canonical text changes no time.
{{parse_timestamps}}
