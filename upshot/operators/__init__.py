"""DataFrame operators: cleaning, ranking, sampling, diagnostics, metrics and policy."""
