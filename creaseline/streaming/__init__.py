"""Structured Streaming jobs over the live feeds.

Deliveries can arrive months late and must still be counted, so no job uses a watermark. Every job
resumes from its checkpoint, and micro-batch writes are idempotent.
"""
