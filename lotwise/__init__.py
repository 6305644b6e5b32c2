"""lotwise: vehicle-listing analytics on Spark.

Turns captured marketplace pages and stored listing tables into clean, conformed listing data: result cards and
listings per source, build sheets, VIN decoding, vehicle profiles, repost linking, upserts and sold sweeps. Every job
is a DataFrame-to-DataFrame function; the modules in :mod:`lotwise.jobs` wire them to tables on disk.
"""

__version__ = "0.1.0"
