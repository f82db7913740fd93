"""Station coverage analysis: distance, workload and siting."""
