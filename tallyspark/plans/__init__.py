"""End-to-end jobs over a data folder, and the incremental refresh of the published table."""
