"""Streaming jobs that update their outputs incrementally as files and rows arrive.

Each has three parts. `start_*` takes a streaming DataFrame and an output folder and returns the
running query, which resumes if restarted on the same folder. `read_*` returns the current output.
The `(spark, data_dir)` entry point runs both on the new data in a table or folder.

A glider may be offline for days, so late rows are never dropped. In streams that use a watermark,
rows that arrive after their state has been evicted are applied as corrections to the output.
"""
