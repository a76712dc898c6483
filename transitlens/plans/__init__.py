"""Marts, dashboard queries and the batch jobs that chain the models."""
