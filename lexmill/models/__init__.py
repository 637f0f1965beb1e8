"""Trainable models: ``pyspark.ml`` stages, text classifiers and data-parallel networks."""
