"""Structured Streaming jobs that keep stored tables up to date as rows and files arrive.

Incidents are reported years late, and some starts lie decades ahead. A watermark would drop the
first kind and be thrown forward by the second, so none of these jobs uses one. They keep their
state in batch tables, which a replayed micro-batch leaves unchanged.
"""
