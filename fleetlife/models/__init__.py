"""Window-to-remaining-life models: a fixed-weight reference, MLlib regressors and a recurrent network."""
