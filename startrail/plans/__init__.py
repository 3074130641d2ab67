"""Jobs and pipelines composed from the operators: named jobs, the daily
ingest, the nightly model build and the dashboard refresh."""
