"""Structured Streaming jobs.

Ticks can arrive days late and must still be processed, so no job sets a watermark. To avoid
unbounded state store growth, accumulating state is kept in each job's output tables instead. These
are partitioned by day, and a micro-batch reads and rewrites only the affected partitions.

Every job can be stopped at any point and restarted with the same folder.
"""
