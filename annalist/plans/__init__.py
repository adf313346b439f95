"""Jobs: each reads the stored tables of a folder, runs the operators and, for loads, stores checked tables."""
