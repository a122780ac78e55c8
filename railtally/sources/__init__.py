"""Inputs: positional CSV readers, stored-table readers, the batched HTTP lookup."""
