"""Structured Streaming jobs fed by landed stock report files."""
