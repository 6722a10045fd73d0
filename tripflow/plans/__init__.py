"""End-to-end jobs: the load pipelines, the report and the per-table jobs that
take a folder of input tables."""
