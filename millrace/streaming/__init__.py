"""Streaming jobs.

Every job returns its ``StreamingQuery``, so that it can be awaited or stopped, and takes:

* ``progress``: a dedicated checkpoint location, from which the job resumes after a restart.
* ``every``: a trigger interval such as ``"5 seconds"``. If omitted, the job processes all
  available data and terminates. The database job has a fixed interval and takes ``continuous``.
"""
