"""End-to-end batch jobs.

Each job takes the session and the folder of input tables, reads what it
needs, and returns a DataFrame.  Jobs that maintain a table write it (under
the given path, or a fresh folder under ``spark.checkpoint.dir``) and return
the table as read back, so the result is what a reader of the table sees.
"""
