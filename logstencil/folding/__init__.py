"""Order-dependent clustering, parallelized across tasks with the same result as a serial run."""
