"""Array kernels that each task runs on a bounded chunk of the corpus."""
