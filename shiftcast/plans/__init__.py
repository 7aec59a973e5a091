"""End-to-end jobs.

Each job takes a session and the folder holding the raw tables (one Parquet
path per table, named after it) and returns its result as a DataFrame.  Jobs
that publish tables write them under an output folder, by default a
``shiftcast`` folder inside the session's shared checkpoint folder.
"""
