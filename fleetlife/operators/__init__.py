"""DataFrame operators of the fleet model: features, windows, evaluation and profiles."""
