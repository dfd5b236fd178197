"""Jobs of the form ``job(spark, folder)`` over a folder of landed ``<table>.parquet`` feeds.

Modules: ``catalogue`` (stored tables and gates), ``titles``, ``people``, ``credits``
(reports), ``audits`` (feed quality), ``changes`` (the daily rating-change feed),
``feeds`` (raw feed lines), ``tables`` (exports and stored versions), ``graphs``
(co-credit graph), ``estimates`` (sketches, samples, models) and ``basics`` (single
building blocks). Most modules also hold SQL constants restating their jobs.
"""
