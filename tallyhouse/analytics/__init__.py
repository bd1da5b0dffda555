"""Population statistics: segments, incomes, survey weights, sketches and disclosure control."""
