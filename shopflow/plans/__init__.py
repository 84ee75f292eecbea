"""End-to-end jobs over a folder of input tables, with reference SQL of their results."""
