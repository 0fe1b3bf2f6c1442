"""Jobs: each module turns one kind of landed replies into stored tables.

Every public function named like a table takes ``(spark, data_dir)``, reads the landed
tables under ``data_dir`` and returns the resulting DataFrame; load jobs write their stored
tables under the session's shared folder (see :mod:`wirelake.session`).
"""
