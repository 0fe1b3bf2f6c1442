"""Continuous versions of the loads: landed reply files read with Structured Streaming.

Every stream writes through ``foreachBatch`` into the same stored tables as the batch jobs.
Progress lives in the query's checkpoint folder, and every micro-batch write is idempotent
(order-based upserts, per-series marks, or anti-joins on the row key), so a replayed
micro-batch or a restart at any point neither repeats nor loses rows.
"""
