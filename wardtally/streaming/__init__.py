"""Structured Streaming jobs.

Each job streams the files of its input tables and keeps an output table up to date. By default,
a job processes all available data and returns that table. Rerunning it with the same ``out_dir``
processes only new data. With a trigger interval such as ``every="5 minutes"``, it runs until
stopped.

Rows can arrive months late and must not be dropped, so the jobs use no watermarks. State is
either bounded by the size of a report or stored on disk, in RocksDB or an output table.
"""
