"""Jobs: loading, warehouse models, analytical questions, data-quality
checks and landed-file checks, each a function over DataFrames."""
