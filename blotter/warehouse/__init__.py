"""The incident warehouse: table layouts, published versions, refreshes, merges and maintenance."""
