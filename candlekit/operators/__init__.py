"""DataFrame -> DataFrame operators over candles, feed rows, offsets and metrics."""
