"""Statistical models of load, failures and processing time, fitted with Spark jobs."""
