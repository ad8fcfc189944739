"""Sources: the deployment's tables, the landing folder and progress marks."""
