"""Small deterministic models for running the jobs without external model files.

These are stand-ins that make every job runnable end to end: a hashed bag-of-words sentence
encoder, an echo generator and a word-piece-free tokenizer. Callers pass their own encoder,
generator or tokenizer factories for real use.
"""
