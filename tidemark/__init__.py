"""tidemark: current-state snapshots from dated change journals, on Spark.

A journal holds one full row image per customer and day. tidemark enriches
journal rows from a plan catalog, keeps the newest row per customer and
publishes dated snapshots, either rebuilt from the whole journal or upserted
on top of the previous snapshot. Around that core it offers journal intake
(raw JSON lines, quarantine, typed Parquet), history views (type-2 history,
as-of states, transitions), quality and reconciliation reports, table
comparison for tables with map columns, a reproducible journal generator and
Structured Streaming versions of the intake and the state table.

Every job is a DataFrame plan: it takes DataFrames or paths and returns a
DataFrame, and the heavy work runs in Spark.
"""
