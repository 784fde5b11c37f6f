"""Reports and jobs, one module per domain."""
