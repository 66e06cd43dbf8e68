"""Point set jobs: nearest neighbours, local spectra and intrinsic dimension estimation."""
