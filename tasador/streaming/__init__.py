"""Scoring listings that arrive as files.

The cleaning recipes and price pipelines are fitted in batch; their fitted state
(lookup tables, fences, models) is then applied unchanged to new listings.  This package
wires that scoring to Structured Streaming: each micro-batch of new listing files is
scored and appended to a predictions table, with progress kept in a checkpoint folder
so that a restarted query resumes where it stopped.
"""
