"""Distributed regressors that run each pass over the training data as a Spark job."""
