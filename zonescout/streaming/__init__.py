"""Structured Streaming versions of the cleaning and aggregation steps.

Each function takes a stream from any source and an output folder, which also holds its
checkpoints. Restarting on the same folder resumes without losing or duplicating rows. If ``every``
is set to a trigger interval such as '1 minute', the query runs until stopped. Otherwise it
processes all available data and returns the stored result. Malformed messages are stored with a
rejection reason.
"""
