"""Generic DataFrame operators and ``pyspark.ml`` stages.

Operators take column names as arguments and know nothing of the credit
domain; ``creditflow.plans`` composes them into the feature and model jobs.
"""
