"""End-to-end jobs.  Each job takes ``(spark, data_dir)`` and returns a DataFrame;
jobs that store tables take an optional :class:`~marketframe.sources.workspace.Workspace`."""
