"""Reports kept current from event logs read as streams or as arriving batches.

All jobs here use Structured Streaming with ``foreachBatch``. Spark's
checkpoint (offset and commit logs, plus the state store of stateful
aggregations) records which micro-batches are applied, so a restart resumes
exactly where the last committed batch ended. Every write a batch makes is
keyed by its batch id and overwrites that id's folder, so re-running a batch
after a failure rewrites identical files instead of adding to them.
"""
