"""Greyscale image jobs: parsing, filtering, expression classification and face PCA."""
