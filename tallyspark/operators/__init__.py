"""DataFrame operators: cleaning, profiling, audit, reports and analytics."""
