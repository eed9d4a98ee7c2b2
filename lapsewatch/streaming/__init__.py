"""Streaming jobs that incrementally update tables as files arrive and can be stopped and restarted at any point."""
