"""Streaming checks that run while the target is still being loaded.

Allowed lateness is unbounded, so a watermark could never evict state. Instead of using an
unbounded state store, each consumer persists its state in stored tables, with micro-batch IDs as
step numbers. Replaying a batch after a restart is idempotent, as committed steps are skipped.
"""
