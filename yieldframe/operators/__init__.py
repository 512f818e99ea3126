"""Domain-agnostic DataFrame operators, parameterized by keys, measures and model terms."""
