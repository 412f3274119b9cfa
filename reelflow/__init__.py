"""reelflow: film-catalogue analytics on Spark.

Loads exported film catalogues and landed API payloads, scores review text
with a rule-based lexicon, engineers model features, computes genre, ROI and
peer statistics, and trains, compares and applies revenue regressors -- all
as DataFrame plans and Spark ML pipelines.
"""

__version__ = "0.1.0"
