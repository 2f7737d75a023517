"""Runnable jobs: each takes a session and a source folder of tables and
returns the result DataFrame (lazily, except where a job writes tables)."""
