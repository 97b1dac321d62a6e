"""paramjoin: join a table of model parameters to a table of data on Spark.

The core pattern: key both sides with column expressions, prepare each model
once, join by broadcast or by shuffle, apply a column function to every
matching (model, datum) pair, and combine the results per datum. Ready jobs
built on it cover linear-regression gradients, Gaussian-mixture imputation
and membership, topic assignment for documents, and seeded, repeatable
samplers keyed by table rows.
"""

__version__ = "0.1.0"
