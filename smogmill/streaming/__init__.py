"""Structured Streaming jobs that incrementally update warehouse tables.

Data can arrive arbitrarily late, so no job uses a watermark or keeps history in the state store,
where it could never be evicted. Instead, each micro-batch is reduced and appended under its batch
ID to a date-partitioned table, from which the affected dates are recomputed. A retried batch
overwrites its earlier output, giving exactly-once results. Unaffected dates are not reprocessed.

Every job returns its active query. With an `interval` such as "30 minutes" it runs until stopped;
without one it processes all available data and exits. On restart it resumes from its checkpoint.
"""
