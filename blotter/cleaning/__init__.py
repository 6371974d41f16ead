"""Convert raw, all-string incident records into typed, deduplicated rows."""
