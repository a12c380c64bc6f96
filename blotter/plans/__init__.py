"""Jobs that read the stored tables from a folder and run one report each.

Every job takes the session and the folder holding ``code_lines``,
``incident_lines`` and ``incident_archive`` as Parquet, and returns a
DataFrame. Jobs that must write (loaded tables, quarantines, text reports)
write under a new folder of the shared root named by ``spark.checkpoint.dir``
and return what they read back.
"""
