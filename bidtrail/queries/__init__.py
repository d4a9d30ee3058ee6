"""Every job and report as a function of a session and a data folder.

The folder holds landed input and an export of the store (see ``sources.folders.Dataset``) and is
only read. Jobs that write do so in a scratch store that starts from that export, which makes these
functions a safe way to see what a job would do.

The ``*_SQL`` constants state the same results in DuckDB's SQL. They are written for clarity, not
for speed, and the tests compare each function with its constant.
"""
