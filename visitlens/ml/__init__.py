"""MLlib model jobs: preparation, training, evaluation, clustering, recommendation, forecasting."""
