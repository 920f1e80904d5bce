"""Runnable jobs: each function takes a session and a folder of tables.

A plan reads the pipeline's tables from the folder with explicit schemas,
picks its parameters (documented on each function) and returns the job's
result as a DataFrame.  Plans that write (stores, quarantine, archives) write
under the session's shared checkpoint folder and return what they wrote.
Where a plan's result can be stated in SQL, the SQL sits beside it as a
constant, written for DuckDB over the same tables.
"""
