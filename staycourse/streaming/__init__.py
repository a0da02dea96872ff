"""Structured Streaming jobs that incrementally update stored tables.

Each job stores its checkpoint, state and tables in one folder. Commits are numbered by micro-batch
ID, so replaying a batch after a restart neither loses nor duplicates rows. There are no
watermarks: days are relative to each course's start date, and late data is never dropped.
"""
