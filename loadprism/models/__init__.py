"""Statistical models fitted to a load test run."""
