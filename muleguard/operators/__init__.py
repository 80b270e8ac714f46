"""DataFrame operators: cleaning, aggregates, features, accounts, sampling, models, evaluation."""
