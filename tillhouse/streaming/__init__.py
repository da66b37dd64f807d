"""Structured Streaming jobs that keep warehouse tables current as files arrive.

Duplicates and corrections can arrive years late, so a watermark cannot bound the streaming state. The jobs
store state in warehouse tables instead, and write each micro-batch idempotently.
"""
