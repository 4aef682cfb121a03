"""The order and sales jobs as Structured Streaming queries.

No query uses a watermark, so late-arriving orders are never dropped. Each keeps its checkpoint in a
``state_dir`` on shared storage and can be stopped and restarted at any point without data loss or
duplicates. Writes are idempotent: a retry either overwrites the earlier attempt or is skipped.
"""
