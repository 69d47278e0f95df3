"""The jobs, grouped by what they are for.

A job is a function of a session and a data folder that returns a DataFrame. The ``.sql`` file of the same
name beside it states the expected result in DuckDB's SQL; the tests hold the job to it.
"""
