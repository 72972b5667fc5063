"""Column helpers that stay inside the JVM, plus small vectorized kernels."""
