"""Training-data operators: filtering, de-duplication, search and token files."""
