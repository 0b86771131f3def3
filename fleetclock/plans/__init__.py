"""The jobs: one function per report, each over a folder of input tables."""
