"""Structured Streaming versions of the feed jobs.

Each job reads its feed with the declared schema, keeps its results in
stored tables through ``foreachBatch``, and records progress in a checkpoint
folder, so a stopped job resumes where it left off. Every batch ``b`` builds
its output from the stored state as of batch ``b - 1`` and writes it as
version ``b + 1`` (see ``tablewright.sources.snapshots``); a retried batch
therefore rewrites the same version from the same input, and no row is lost
or counted twice.
"""

from tablewright.streaming.runner import run_to_end

__all__ = ["run_to_end"]
