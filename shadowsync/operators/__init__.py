"""DataFrame operators: decoding, applying, checking and comparing tables."""
