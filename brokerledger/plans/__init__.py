"""End-to-end plans: statement loads, incremental refreshes and the named jobs."""
