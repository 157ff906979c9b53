"""Streams that monitor a migration and keep the target in sync until cutover.

Each stream stores its checkpoint and tables in one directory, and resumes from the checkpoint
when restarted on that directory. No stream uses a watermark, so late records are never dropped.
"""
