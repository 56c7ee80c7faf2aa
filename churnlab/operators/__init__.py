"""DataFrame operators: table shaping, profiling, encoding, models and evaluation."""
