"""DataFrame-to-DataFrame operators: cleaning, profiling, detection, reports."""
