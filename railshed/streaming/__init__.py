"""Structured Streaming jobs that update results incrementally as files arrive.

Each ``start_...`` function takes a streaming DataFrame and an output directory, which also holds
its checkpoint. Restarting a job on the same directory neither loses nor duplicates rows.
Agencies publish rows weeks late and none may be dropped, so no job uses a watermark.
"""
