"""Structured Streaming jobs. Each stores its checkpoint in the warehouse and resumes from it.

No job sets a watermark, because flight reports and readings can arrive months late and must still be
processed. Streaming state holds only small aggregates; anything that grows with the data is stored in
warehouse tables, where each micro-batch reads only the affected dates. Replaying a micro-batch after a
failure is idempotent. Some of those tables are keyed by batch ID, so a stream's checkpoint and tables
must stay in sync: never reset one without the other.
"""
