"""DataFrame -> DataFrame transformations of the lake.

* ``flatten``       -- Bronze envelopes to element rows and typed Silver rows.
* ``gold``          -- required-column checks, hourly and daily aggregates, snapshots.
* ``ingest``        -- captured responses to Bronze envelopes, receipts, failures; watchlists; top-n.
* ``timing``        -- event-time resolution and scheduler hour selection.
* ``analytics``     -- time-series and market analytics over Silver and Gold.
* ``quality``       -- data-quality and reconciliation reports.
* ``joins``         -- size-checked broadcast helper.
* ``reference_sql`` -- DuckDB statements of what the reports return (with ``sql_snippets``).
"""
