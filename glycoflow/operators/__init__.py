"""DataFrame operators: statistics, preparation, splits, network, metrics and run logs."""
