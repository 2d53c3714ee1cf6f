"""Reports and report jobs composed from the operators."""
