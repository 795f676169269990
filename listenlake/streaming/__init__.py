"""Structured Streaming jobs that turn app records into live metrics.

None of the jobs uses a watermark. Events can arrive weeks late or be dated far in the future by
clock skew, so any watermark would drop valid events. Without one, Spark's state store would grow
unbounded, so the jobs keep state in their own tables and look up only the rows a batch affects.
"""
