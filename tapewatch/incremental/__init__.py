"""Incrementally maintained tables that accept arbitrarily late messages.

Their state grows with the history, so it is stored in Parquet, partitioned by log date, rather
than in the streaming state store. Each batch reads only the affected dates and writes only the
changed rows. Update them from a scheduler, or from a stream with `streaming.maintain`.
"""
