"""Structured Streaming jobs that keep warehouse tables current as files land in a folder.

The jobs accept arbitrarily late data, so none uses a watermark. Each can be stopped at any time and
restarted from its checkpoint without losing or duplicating rows.
"""
