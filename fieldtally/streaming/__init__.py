"""Structured Streaming versions of the batch jobs.

Each function starts a query that reads a :class:`~fieldtally.streaming.feed.Feed` and updates tables in
a store. Progress is checkpointed in the store and all writes are idempotent, so a restart neither loses
nor duplicates rows. Disclosures can arrive years late, so no watermark is used to drop late data.
"""
