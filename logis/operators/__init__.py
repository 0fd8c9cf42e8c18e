"""DataFrame-to-DataFrame operators: price statistics, rates, yields, forecasts, merges."""
