"""ticketlake: supermarket-receipt analytics on Spark.

Receipts arrive as JSON messages on a topic (or as an export of it), as
photos that an extraction model reads, and as an older table with items
stored as JSON text.  The package turns them into a typed receipt table
(silver), a spend summary (gold) and the reports a dashboard shows, in
batch or as Structured Streaming queries.

Layout:

- ``functions``: Column-level helpers (strict JSON checks, amount and date
  parsing, category validation, text rendering).
- ``sources``: readers and writers for topics, tables and upload folders.
- ``operators``: DataFrame-to-DataFrame transforms shared by batch and
  streaming.
- ``plans``: end-to-end batch jobs over a folder of tables.
- ``streaming``: the streaming jobs.
"""

__all__ = ["schemas"]
