"""Keeping the daily summary current as trip files arrive.

``daily_stream`` is a Structured Streaming query over landing files;
``upsert`` merges batches of whole files into a persistent per-year table,
replacing the contribution of any file delivered again.
"""
