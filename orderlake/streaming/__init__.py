"""Structured Streaming jobs over the raw order feeds.

Every job reads its feeds as file streams, keeps its progress in a
checkpoint folder and writes through an exactly-once sink, so a stop and a
restart on the same checkpoint neither lose nor double-count rows. Each job
function starts the stream, runs it until the input present now is
processed, and returns; a ``read_*`` function gives the current result.
"""
