"""DataFrame-to-DataFrame operators of the load and report jobs."""
