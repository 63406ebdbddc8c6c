"""Array kernels that each task runs on its partition of the corpus."""
