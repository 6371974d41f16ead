"""Multi-stage batch pipelines, from reading inputs to writing results."""
