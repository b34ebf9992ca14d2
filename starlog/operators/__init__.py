"""DataFrame operators: joins, features, summaries, top-k, sampling, effects,
smoothing, the model ladder and penalty tuning."""
