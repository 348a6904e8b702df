"""Distributed algorithms that stay balanced under key skew."""
