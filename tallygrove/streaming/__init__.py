"""Streaming jobs that incrementally update results, fitted stages and models.

Each job stores its state and results in one directory and commits them atomically with the
micro-batch ID, so it can be stopped at any point and resumed without losing or double-counting
rows. No watermark is used to drop data: rows are counted however late they arrive. Jobs that train
chunk by chunk reopen their last chunk to include late rows.
"""
