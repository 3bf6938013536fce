"""Streaming jobs that incrementally update stored tables as files and corrections arrive."""
