"""Statistics over the stored incidents: districts, time, dispatch delays and addresses.

Every stored row is counted, without deduplicating by incident id.
"""
