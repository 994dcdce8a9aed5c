"""Structured Streaming forms of the quota, ingest, estimate, plan and audit jobs.

Every stream reads landed files as they arrive, keeps its progress in a
checkpoint under the shared folder, and writes per micro-batch in a way that
a retried batch cannot duplicate. Running with ``availableNow`` processes
what has landed and stops; restarting with the same folders continues.
"""
