"""Brute-force reference implementations in pure Python. They share no code with the library."""
