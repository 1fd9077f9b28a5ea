"""Tables maintained incrementally from streams.

Every job resumes from its checkpoint without losing or duplicating rows, and produces the same table
regardless of arrival order and micro-batch boundaries.

Audit events can arrive days late and must still be counted. A watermark would drop them, and without one Spark's
state store would grow without bound. The streaming queries are therefore stateless, and jobs keep their state in
stored tables partitioned by event week. A batch reads only the affected weeks. Totals, sessions and permissions
append each batch as a delta layer, so the amount written is roughly proportional to the batch size.
"""
