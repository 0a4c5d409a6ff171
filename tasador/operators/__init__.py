"""Reusable DataFrame -> DataFrame steps.  Column names are parameters; only the
listing recipes in ``tasador.plans`` know the listing columns."""
