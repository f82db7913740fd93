"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Records can arrive years late and must still be counted, so no job sets a watermark. Each job writes
its tables and checkpoint to one output folder; rerun it with the same folder to resume. By default
a job processes the available files and returns; see `feeds.TriggerConfig`.
"""
