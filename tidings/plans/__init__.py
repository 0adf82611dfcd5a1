"""Named jobs. Each takes ``(spark, base_dir)``, reads the tables it needs from ``base_dir`` and returns the
result DataFrame; jobs that write (index loads, streams, deliveries) write under the session's shared folder
and return what they wrote.
"""
