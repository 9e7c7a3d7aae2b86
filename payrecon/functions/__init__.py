"""Column-expression builders and run-parameter parsing shared by the jobs."""
