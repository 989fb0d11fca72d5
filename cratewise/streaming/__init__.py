"""Structured Streaming jobs that incrementally update catalog tables as files arrive.

The jobs set no watermarks because they never drop late data. Their results are independent of
micro-batch boundaries and arrival order. All jobs accept ``runner.StreamOptions``.
"""
