"""DataFrame -> DataFrame operators: facts, series, features, reports, statistics,
customers, evaluation and models."""
