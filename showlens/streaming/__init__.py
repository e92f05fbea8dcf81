"""Structured Streaming jobs for the rating feed and incoming dumps.

Checkpoints are stored in the job's warehouse, so a job restarted on the same warehouse resumes
where it stopped.

Readings can arrive days late and must not be dropped, so no job uses a watermark. State is kept
on disk, either in the RocksDB state store or in stored tables that each micro-batch appends to.
"""
