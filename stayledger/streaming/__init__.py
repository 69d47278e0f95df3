"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Each job processes all available files and then returns; rerunning it on the same store
resumes from its checkpoint. No job uses a watermark, because late rows must never be dropped.
"""
