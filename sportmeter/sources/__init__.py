"""Readers, decoders and writers of the inputs and outputs."""
