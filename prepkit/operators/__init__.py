"""DataFrame operators: profiling, cleaning, encoding, training, evaluation and importance."""
