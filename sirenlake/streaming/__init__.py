"""Streaming jobs that incrementally update stored tables as files arrive.

Records can arrive weeks late and must still be processed, so no job uses a watermark. Each job needs its
own store, and can be stopped and restarted at any point without losing or duplicating input.
"""
