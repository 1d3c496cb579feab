"""Streaming versions of the staging, daily, completeness, episode and anomaly models.

Raw files are read as Structured Streaming file sources with explicit schemas. Each micro-batch is
landed, the partitions it affects are recomputed with the same batch models, and the results are
appended to a change log (:mod:`gamepulse.streaming.changelog`); readers keep the newest version of
each partition. Progress is kept in the query's checkpoint, so a restarted query resumes after the
last committed batch; re-running a batch writes the same partitions again, which readers collapse.
"""
