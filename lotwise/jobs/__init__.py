"""Runnable jobs: each function takes a session and the folder holding the tables, and returns its result.

These are the entry points a scheduler calls. They read the tables they need from ``data_dir``, hand them to the
DataFrame operators, and write new snapshots where the job's purpose is to change a stored table.
"""
