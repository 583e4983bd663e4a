"""Structured Streaming jobs.

The jobs use no watermark because trades and candles can arrive months late and must still be processed. State is
stored in RocksDB and each micro-batch is committed exactly once, so a job can resume from its ``output_dir``.
"""
