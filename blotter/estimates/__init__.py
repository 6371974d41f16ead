"""Approximate analytics: sketches, quantiles, a Bloom filter of ids and stratified samples."""
