"""Explainable fatty-liver risk analytics on Spark.

Survey cohorts and labels, splits and imputation, model training and
packaging, tree scoring with Shapley explanations, request validation and
scoring in batch or streams, and guideline retrieval with citations.
"""
