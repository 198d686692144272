"""Structured Streaming jobs over landed candles and feed responses.

Every job reads files with a declared schema, keeps its progress in a checkpoint folder and
writes sinks whose rows are keyed, so a micro-batch replayed after a failure changes nothing.
"""
