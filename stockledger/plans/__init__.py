"""End-to-end jobs: read the tables under a data folder, run operators, write and return results.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that change tables write
each new state to a fresh folder (``out_dir``, or a new folder under the session's shared
checkpoint folder) and return a DataFrame read back from what they wrote.
"""
