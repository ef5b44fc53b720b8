"""dockline: a Spark warehouse for bike-share feed data.

Raw feed documents land in an append-only bronze log, are reduced to typed
current-state (silver) tables and loaded into a star schema (gold) with
station history, availability measures and rebalancing advice.  Side jobs
profile, validate and reconcile the documents of two feed sources, and a
set of Structured Streaming jobs consume the live station message stream.

Layout:
    functions/   column expressions (JSON access, strict casts, calendar, measures, geo)
    operators/   reusable DataFrame operators (latest per key, upsert, SCD2, keys, ...)
    sources/     table access, bronze landing, landing directories, CSV export
    plans/       the jobs: silver and gold loaders, analytics, reconciliation
    streaming/   Structured Streaming jobs over the live message stream
"""

__version__ = "0.1.0"
