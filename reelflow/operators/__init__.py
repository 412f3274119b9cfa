"""DataFrame-to-DataFrame operators.  They take DataFrames and column names,
never paths, so they run the same on batch and streaming inputs where the
semantics allow."""
