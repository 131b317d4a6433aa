"""Composed jobs: the bar load, the research run and one function per named query."""
