"""Reports composed from the operators, and the jobs that store them."""
