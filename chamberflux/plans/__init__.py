"""The assembled chain, reports and named jobs."""
