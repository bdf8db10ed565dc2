"""The batch jobs.

A job takes a session and ``data_dir``, the folder of the input tables, and returns its result as a
DataFrame. A job that stores something also takes ``output_dir``. Run again with the same folder, it
replaces or resumes what is there; run without one, it makes a new one in the cluster's shared folder.
Jobs that declare tables take the name of a catalog ``database``, and jobs that feed a dashboard take a
``serving`` database, which is that catalog database unless a relational one is given.

A module named ``*_sql`` states the results of its neighbour in plain DuckDB SQL, for the tests.
"""
