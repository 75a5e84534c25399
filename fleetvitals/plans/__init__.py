"""Jobs that chain sources and operators and persist the results. Each is safe to rerun, including after an interruption."""
