"""Structured Streaming jobs: purchases, monitors, Wi-Fi visits and user registration.

Every stream keeps its progress (and its aggregation or visit state) in a
checkpoint folder, so a stopped query restarts where it left off.  Sinks are
versioned tables written from ``foreachBatch`` with the batch id as version,
which makes a replayed batch rewrite, not duplicate, its output.  The purchase
fact keeps its dedupe state as a key log in its checkpoint folder: a batch
only adds transaction ids that no earlier committed batch logged.
"""
