"""Alternating least squares, with regularization weighted by each user's and movie's number of ratings.

``pyspark.ml``'s ALS, exposed through :mod:`.builtin`, supports only 32-bit ids, always initializes randomly and fits
one hyperparameter set per run. The jobs here need 64-bit ids, deterministic initialization, warm starts, and
hyperparameter grids fitted in shared passes over the ratings; :mod:`.fitting` provides those.
"""
