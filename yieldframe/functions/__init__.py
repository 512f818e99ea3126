"""Column functions: text parsing, unit conversions, distributions and batched linear algebra."""
