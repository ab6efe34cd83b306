"""DataFrame-to-DataFrame jobs: flatten, explode, dedupe, validate, user models."""
