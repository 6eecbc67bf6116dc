"""Table operators: ranking, baskets, matrices, layout profiles, sketches."""
